"""Steps written to the shared checkpoint folder, so that a lost executor doesn't repeat what came before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.plans.common import work_dir


class Steps:
    """Stores the steps of one run under a folder of its own and reads them back."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.root, self.count = spark, work_dir(spark, name), 0

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
