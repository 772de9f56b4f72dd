"""Shared steps of the jobs: session settings, table reads and the landed-transactions plan."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystream.functions import json_body
from paystream.operators import bronze
from paystream.sources.tables import read_messages, read_table


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs rely on: repeated JSON keys keep their last value."""
    json_body.prepare_session(spark)


def messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_messages(spark, root)


def landed(spark: SparkSession, root: str, fields: Sequence[str] = ()) -> DataFrame:
    """Landed transactions of the topic captured under ``root``: one typed row per hour and record id.

    Jobs that name the event ``fields`` they need get these alone, which takes much less work.
    """
    found = messages(spark, root)
    return bronze.landed_fields(found, fields) if fields else bronze.landed_transactions(found)


def dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, which the cluster names in ``spark.checkpoint.dir``.

    Only a session within one process may lack it and then gets a fresh temporary folder; on a cluster such a
    folder would lie on one machine's disk, so the job stops with a message instead.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.match(r"local(\[|$)", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = tempfile.mkdtemp(prefix="paystream-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A path of its own for a job's stored output, under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
