"""Erase customers from the raw store and from the stored customers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import erasure
from paystream.plans.common import dimension, messages, prepare, work_dir
from paystream.schemas import HOUR_COLUMNS, POSITION
from paystream.sources import raw_store, runs

RECEIPT_SCHEMA = "topic string, partition int, offset bigint, customer_id int, body string"


def _touched_runs(rows: DataFrame) -> list[int]:
    return [run for (run,) in rows.select("stored_run").distinct().collect()]


def erase_messages(spark: SparkSession, store: str, customer_ids: DataFrame, receipt: str) -> DataFrame:
    """Rewrite every message in the raw store that names one of the customers, and the snapshot hours that show them.

    Returns the rewritten messages that the table ``receipt`` holds. It tells who made which payment, so keep it apart
    from the store and drop it when it is no longer needed. A stopped erasure is completed by the next one with the same
    receipt, and a repeated one finds nothing. No landing may run meanwhile. Tables that streams derived from the store
    must be built again.
    """
    prepare(spark)
    path = f"{store}/log"

    def show(changed: DataFrame) -> None:
        erased = changed.where("erased_customer is not null")
        raw_store.rebuild_hours(spark, store, raw_store.touched_hours(erased))
        number = erased.select("receipt_run").first()[0]
        runs.add(spark, receipt, number, lambda: erased.select(*POSITION, F.col("erased_customer").alias("customer_id"), F.col("raw_json").alias("body")))

    runs.finish_exchange(spark, path, show)
    log = runs.read_numbered(spark, path, raw_store.STORED_LOG_SCHEMA)
    if log is not None:
        # Stored first, so that their size is known: few ids go to every task, and no message is moved to meet them.
        ids = erasure.distinct_ids(customer_ids).persist()
        try:
            ids.count()
            touched = _touched_runs(erasure.with_erased_customer(log, ids, "inner"))
            if touched:
                changed = erasure.without_person(erasure.with_erased_customer(log.where(F.col("stored_run").isin(touched)), ids))
                # Tasks follow the files of the log, so the new ones are like them in size, and each is sorted by hour.
                changed = changed.sortWithinPartitions("stored_run", *HOUR_COLUMNS)
                runs.exchange(spark, path, changed.withColumn("receipt_run", F.lit(runs.next_run(spark, receipt))), show)
        finally:
            ids.unpersist()
    found = runs.read(spark, receipt)
    return spark.createDataFrame([], RECEIPT_SCHEMA) if found is None else found


def erase_names(spark: SparkSession, table: str, customer_ids: DataFrame) -> None:
    """Set name, e-mail and city of the customers to NULL in a stored customers table; their rows stay."""
    runs.finish_exchange(spark, table)
    stored = runs.read_numbered(spark, table)
    known = F.coalesce(*[F.col(c) for c in erasure.PERSONAL_COLUMNS]).isNotNull()
    touched = _touched_runs(stored.where(known).join(customer_ids, "customer_id", "left_semi"))
    if touched:
        runs.exchange(spark, table, erasure.without_names(stored.where(F.col("stored_run").isin(touched)), customer_ids))


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic, store the customers, and erase those whose accounts are all closed from both."""
    out = work_dir(spark, "erasure")
    raw_store.land(spark, messages(spark, root), f"{out}/store")
    runs.add(spark, f"{out}/customers", 0, lambda: dimension(spark, root, "customers"))
    departed = erasure.departed_customers(dimension(spark, root, "customers"), dimension(spark, root, "accounts"))
    erase_names(spark, f"{out}/customers", departed)
    return erase_messages(spark, f"{out}/store", departed, f"{out}/receipt").select("topic", "partition", "offset", "customer_id", "body")
