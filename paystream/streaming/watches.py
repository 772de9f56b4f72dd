"""Reports that a stream gives once, when their time has come: payments that stay pending, and merchant windows.

Each micro-batch is added to the message log, which knows messages that come again, and meets the rows that earlier ones
left open. What is due goes to the report as a run of its own, and only what is still open is carried on. Broker times
are the clock, so messages must arrive in their order, apart from those within one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions import json_body
from paystream.operators import silver, waits
from paystream.sources import raw_store, runs
from paystream.streaming import windows
from paystream.streaming.topic import run_batches


class Watch(NamedTuple):
    """``collect`` picks what matters from typed messages. ``judge`` takes that with the open rows and the clock, and adds
    ``due`` and ``open`` to the rows it returns. ``report`` makes the report's rows from due ones."""

    collect: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame, int], DataFrame]
    report: Callable[[DataFrame], DataFrame]


def unsettled_payments(hours: int = 24) -> Watch:
    """Payments pending for more than ``hours``; one that settled is forgotten."""

    def judge(messages: DataFrame, clock: int) -> DataFrame:
        late = waits.longer_than(hours, clock)
        found = waits.pending_waits(messages).withColumn("due", late & ~F.col("reported"))
        return found.withColumn("reported", late).withColumn("open", F.col("settled_at").isNull()).drop("settled_at")

    return Watch(waits.wait_messages, judge, lambda due: due.select("transaction_id", F.col("timestamp").alias("pending_since"), *waits.PAYMENT))


def merchant_windows(minutes: int = 5) -> Watch:
    """Totals of merchant windows once no further message can count in them."""

    def judge(payments: DataFrame, clock: int) -> DataFrame:
        closed = F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {windows.WINDOW_LATENESS}")) < clock
        return payments.dropDuplicates(windows.PAYMENT_KEY).withColumn("due", closed).withColumn("open", ~closed)

    return Watch(lambda typed: windows.window_payments(typed, minutes), judge, windows.window_totals)


def _advance(spark: SparkSession, watch: Watch, root: str, run: int) -> None:
    """Take the report and the open rows from where the last run left them to ``run``."""
    before, last = runs.carried(spark, f"{root}/open", run)
    log = raw_store.read_log(spark, f"{root}/store", last + 1, run)
    clock = log.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    rows = watch.collect(silver.typed_messages(log.where(F.col("reject_reason").isNull())))
    if before is not None:
        clock = max(clock, before.agg(F.max("clock")).first()[0])
        rows = rows.unionByName(before.where("clock is null").drop("clock"))
    rows = rows.persist()
    judged = watch.judge(rows, clock).persist()
    try:
        runs.add(spark, f"{root}/report", run, lambda: watch.report(judged.where("due")))
        now = spark.range(1).select(F.lit(clock).cast("long").alias("clock"))
        runs.carry(judged.where("open").drop("due", "open").unionByName(now, allowMissingColumns=True), f"{root}/open", run)
    finally:
        judged.unpersist()
        rows.unpersist()


def run_watch(spark: SparkSession, stream: DataFrame, root: str, watch: Watch, available_now: bool = True) -> None:
    """Keep the report under ``root`` current with a stream of broker records."""
    json_body.prepare_session(spark)

    def handle(batch: DataFrame, run: int) -> None:
        raw_store.append_log(spark, batch, f"{root}/store", run)
        _advance(spark, watch, root, run)

    run_batches(stream, handle, f"{root}/checkpoint", available_now=available_now)


def reported(spark: SparkSession, root: str, watch: Watch) -> DataFrame:
    """What has been reported so far."""
    found = runs.read(spark, f"{root}/report")
    return watch.report(still_open(spark, root).where("false")) if found is None else found


def still_open(spark: SparkSession, root: str) -> DataFrame:
    """The rows that wait for their time; a stream must have run before."""
    state, _ = runs.carried(spark, f"{root}/open", 1 << 62)
    return state.where("clock is null").drop("clock")
