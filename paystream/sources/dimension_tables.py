"""The three dimension tables as catalog tables: creation, reading and appending.

Column lengths are declared in the DDL and Spark enforces them on insert; keys and the foreign key are enforced
by the checks in ``operators.dimensions`` before any write, since catalog tables do not enforce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column definitions of the dimension tables, with their declared lengths.
DDL = {
    "customers": (
        "customer_id BIGINT, first_name VARCHAR(100), last_name VARCHAR(100), email VARCHAR(255), "
        "city VARCHAR(100), country VARCHAR(100), customer_segment VARCHAR(50), risk_score INT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "accounts": (
        "account_id BIGINT, customer_id BIGINT, account_type VARCHAR(50), currency VARCHAR(10), "
        "status VARCHAR(50), opened_at TIMESTAMP_NTZ"
    ),
    "merchants": (
        "merchant_id BIGINT, merchant_name VARCHAR(255), merchant_category VARCHAR(100), city VARCHAR(100), "
        "country VARCHAR(100)"
    ),
}


def create_dimension_tables(spark: SparkSession, database: str = "default") -> None:
    """Create the three tables in ``database`` unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, columns in DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")


def read_dimension(spark: SparkSession, table: str, columns: list[str] | None = None, jdbc: dict | None = None) -> DataFrame:
    """A dimension from the catalog, or from a database over JDBC when ``jdbc`` gives its url and properties;
    only the named columns are read."""
    df = spark.read.jdbc(table=table, **jdbc) if jdbc else spark.table(table)
    return df.select(*columns) if columns else df


def write_dimension(df: DataFrame, table: str, jdbc: dict | None = None) -> None:
    """Append rows to a dimension table in the catalog, or over JDBC."""
    if jdbc:
        df.write.mode("append").jdbc(table=table, **jdbc)
    else:
        df.write.mode("append").insertInto(table)
