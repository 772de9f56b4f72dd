"""Streaming sources of broker records and the common way to run a micro-batch job to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystream.schemas import MESSAGE_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STORE = "HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table_files(
    spark: SparkSession, folder: str, name: str, schema=MESSAGE_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one table in a folder as they appear, oldest first; an offline stand-in for a
    topic subscription. ``<name>.parquet`` may be a file or a folder of part files, and further ``<name>*.parquet``
    may lie beside it."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let new streaming queries of the session keep their state on disk, unless the session names a way of its own."""
    if spark.conf.get(STATE_STORE_CONF, MEMORY_STORE).endswith(MEMORY_STORE):
        spark.conf.set(STATE_STORE_CONF, DISK_STORE)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch, with progress kept in ``checkpoint`` so a restart resumes after the
    last committed batch. With ``available_now`` the query processes what is there and stops; otherwise it looks for more ``every`` so often (default: 30 seconds)."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every or "30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_sink(stream: DataFrame, options: dict[str, str], checkpoint: str, fmt: str = "parquet") -> None:
    """Write a streaming result to the sink that ``options`` name until the available input is processed."""
    query = (
        stream.writeStream.format(fmt)
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
