"""Tables on shared storage that grow run by run: each run is a partition ``run=N`` of an ordinary Parquet table.

Spark replaces exactly that partition, so a run repeated after a stop changes nothing, and its work follows the size of
its own input. The partition appears by one folder rename; where storage can't do that at once, such as in an object
store, use a committer that can.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _table(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    # Runs of one table may have columns that others lack.
    reader = spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(StructType([*schema.fields, StructField("run", LongType())]))
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _stored_runs(spark: SparkSession, root: str) -> set[int]:
    table = _table(spark, root, StructType())
    return {int(run) for file in (table.inputFiles() if table is not None else []) for run in re.findall(r"/run=(\d+)/", file)}


def next_run(spark: SparkSession, root: str) -> int:
    """The number after the last run that wrote rows; 0 for a new table."""
    return max(_stored_runs(spark, root), default=-1) + 1


def is_single(spark: SparkSession, root: str) -> bool:
    """Whether one run alone wrote all rows of the table."""
    return len(_stored_runs(spark, root)) == 1


def read_numbered(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """All rows with the number of their run in ``stored_run``; None for a new table."""
    table = _table(spark, root, schema)
    return None if table is None else table.withColumnRenamed("run", "stored_run")


def read(spark: SparkSession, root: str, first: int = 0, last: int | None = None, schema: StructType | None = None) -> DataFrame | None:
    """Rows of runs ``first`` to ``last`` (default: all); None for a new table."""
    table = _table(spark, root, schema)
    if table is None:
        return None
    return table.where((F.col("run") >= first) & (F.lit(last is None) | (F.col("run") <= (last or 0)))).drop("run")


def _write(rows: DataFrame, root: str, run: int) -> None:
    _write_numbered(rows.withColumn("run", F.lit(run).cast("long")), root)


def _write_numbered(numbered: DataFrame, root: str) -> None:
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("run").parquet(root)


def add(spark: SparkSession, root: str, run: int, rows: Callable[[], DataFrame]) -> None:
    """Write ``rows()`` as run ``run``, unless the table holds that run."""
    if run not in _stored_runs(spark, root):
        _write(rows(), root, run)


def rewrite(spark: SparkSession, root: str, target: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a copy of a table to a new folder ``target`` with the rows of all its runs merged into the last one.

    Use it now and then for tables of many small runs; later runs go on in the copy.
    """
    _write(merge(read(spark, root)), target, next_run(spark, root) - 1)


def carry(rows: DataFrame, root: str, run: int) -> None:
    """Keep ``rows``, of which there must be one at least, as the state after ``run``, in place of the last but one."""
    _write(rows.withColumn("after", F.lit(run).cast("long")), root, run % 2)


def carried(spark: SparkSession, root: str, run: int) -> tuple[DataFrame | None, int]:
    """The newest state from before ``run`` and the run that left it; None and -1 if there is none.

    The state that a stopped run had started from is still there when the run is repeated.
    """
    states = read(spark, root)
    after = None if states is None else states.where(F.col("after") < run).agg(F.max("after")).first()[0]
    return (None, -1) if after is None else (states.where(F.col("after") == after).drop("after"), after)


def exchange(spark: SparkSession, root: str, rows: DataFrame, then: Callable[[DataFrame], None] | None = None) -> None:
    """Put ``rows`` in the place of all stored rows of the runs that they name in ``stored_run``, then call ``then`` with them.

    They are first written whole to a table beside the stored one, so a stop at any point loses nothing:
    ``finish_exchange`` completes what was begun. Nothing else may write to those runs meanwhile.
    """
    _write(rows, f"{root}-exchange", 0)
    finish_exchange(spark, root, then)


def finish_exchange(spark: SparkSession, root: str, then: Callable[[DataFrame], None] | None = None) -> None:
    """Complete an exchange that a stop left half done; without one, nothing happens."""
    aside = f"{root}-exchange"
    waiting = read(spark, aside)
    waiting = None if waiting is None else waiting.where("stored_run is not null")
    if waiting is None or waiting.isEmpty():
        return
    columns = [c for c in _table(spark, root).columns if c != "run"]
    _write_numbered(waiting.select(*columns, F.col("stored_run").alias("run")), root)
    if then is not None:
        then(waiting)
    _write(spark.range(1).select(F.lit(None).cast("long").alias("stored_run")), aside, 0)
