"""Readers for the broker topic and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.schemas import MESSAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder."""
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str, name: str = "txn_messages") -> DataFrame:
    """Topic records captured as a table with the broker's columns (key, value, topic, partition, offset,
    timestamp)."""
    return read_table(spark, root, name).select(*MESSAGE_SCHEMA.fieldNames())


def read_topic(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """Read a topic as a batch from its earliest offset through a Spark source, such as ``kafka``."""
    reader = spark.read.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    return reader.options(**options).load().select(*MESSAGE_SCHEMA.fieldNames())


def stream_topic(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """Subscribe to a topic as a stream from its earliest offset; progress is kept by the query's checkpoint."""
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    return reader.options(**options).load().select(*MESSAGE_SCHEMA.fieldNames())


def stream_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files that hold broker records, as an offline stand-in for a topic subscription."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_topic(messages: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Send (key, value) messages to a topic through a Spark sink; a failed send fails the job."""
    messages.write.format(fmt).options(**options).save()
