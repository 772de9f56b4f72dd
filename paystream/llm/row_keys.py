"""A key for every row of a table whose own ids may be missing or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.plans.common import work_dir

ROW_KEY = "_row_key"


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW_KEY, F.struct("_metadata.file_path", "_metadata.row_index"))


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds ROW_KEY, which no two rows share and which is the same whenever the rows are read.

    It is the row's file and place in there. Rows that don't come straight from Parquet files are stored first, as a
    join or union before may have repeated them.
    """
    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return _numbered(docs)
        except AnalysisException:  # no files, or of a kind without row numbers
            pass
    path = f"{work_dir(spark, 'rows')}/stored"
    docs.write.parquet(path)
    return _numbered(spark.read.parquet(path))
