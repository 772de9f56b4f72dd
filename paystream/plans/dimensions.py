"""Dimension jobs: checks over the stored tables, the initial load and the incremental batch loader.

A load writes its rows for all three tables and its report as one run (see ``sources.runs``), so it becomes
visible whole or not at all, and a rerun over the same batches finds them applied and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import dimensions
from paystream.plans.common import dimension, work_dir
from paystream.schemas import DIMENSIONS
from paystream.sources import dimension_tables, runs

BATCH_TABLES = {"customers": "customer_batches", "accounts": "account_batches", "merchants": "merchant_batches"}


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: dimension(spark, root, n) for n in dimensions.TABLE_ORDER}


def batch_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: dimension(spark, root, BATCH_TABLES[n]) for n in dimensions.TABLE_ORDER}


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.table_counts(stored_tables(spark, root))


def next_dimension_ids(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.next_ids(stored_tables(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    t = stored_tables(spark, root)
    return dimensions.orphan_accounts(t["accounts"], t["customers"])


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.constraint_violations(stored_tables(spark, root))


def check_dimension_contract(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.contract_violations(stored_tables(spark, root))


def ignored_dimension_updates(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.changed_columns(stored_tables(spark, root), batch_tables(spark, root))


def number_new_customers(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.number_rows_after(dimension(spark, root, "customers"), dimension(spark, root, "customer_batches"), "customer_id")


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Append to a copy of the stored table the first batch row of each id it lacks, and return those rows."""
    target = work_dir(spark, "customers")
    runs.add(spark, target, 0, lambda: dimension(spark, root, "customers"))
    run = merge_new_customers(spark, dimension(spark, root, "customer_batches"), target)
    return runs.read(spark, target, run, run)


def merge_new_customers(spark: SparkSession, batch: DataFrame, target: str) -> int:
    """Append the new batch customers to the table at ``target``, whose stored rows stay; returns the run's number."""
    key, columns, _ = DIMENSIONS["customers"]
    run = runs.next_run(spark, target)
    stored = runs.read(spark, target)
    runs.add(spark, target, run, lambda: dimensions.first_new_rows(stored, batch, key, columns))
    return run


def assign_parent(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.draw_parent(dimension(spark, root, "account_batches"), dimension(spark, root, "customers"))


def assign_parent_within_limit(spark: SparkSession, root: str) -> DataFrame:
    """An owner for each batch account that lacks one, so that no customer gets more than three accounts."""
    return dimensions.draw_parent_within(dimension(spark, root, "account_batches"), dimension(spark, root, "customers"), dimension(spark, root, "accounts"), limit=3)


REPORT_SCHEMA = (
    "batch_id bigint, outcome string, customers_added bigint, accounts_added bigint, merchants_added bigint, "
    "customers_total bigint, accounts_total bigint, merchants_total bigint"
)
REPORT_COLUMNS = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]


def commit_load(spark: SparkSession, target: str, rows: dict[str, DataFrame]) -> None:
    """Append rows of several tables to the dimension store at ``target`` in a single write."""
    union = None
    for name, part in rows.items():
        part = part.withColumn("table_name", F.lit(name))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    runs.add(spark, target, runs.next_run(spark, target), lambda: union)


def loaded_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table of the dimension store, with the batch that supplied each row; None before the first load."""
    store = runs.read(spark, target)
    if store is None:
        return None
    return store.where(F.col("table_name") == name).select(*DIMENSIONS[name][1], "source_batch_id")


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """One row per batch applied or rejected so far."""
    store = runs.read(spark, target)
    if store is None or "outcome" not in store.columns:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return store.where(F.col("table_name") == "report").select(*REPORT_COLUMNS)


def _without_batch(table: DataFrame, name: str) -> DataFrame:
    return table.select(*DIMENSIONS[name][1]).withColumn("source_batch_id", F.lit(None).cast("bigint"))


def initial_load(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Load the source tables into an empty dimension store as one unit.

    Skipped when its customers already hold rows; rejected, writing nothing, when a row breaks a constraint (see
    ``dimensions.initial_load_violations``). Returns one report row per table.
    """
    names = dimensions.TABLE_ORDER

    def counts() -> dict[str, int]:
        tables = {n: loaded_table(spark, target, n) for n in names}
        return {n: 0 if t is None else t.count() for n, t in tables.items()}

    before = counts()
    if before["customers"] > 0:
        outcome = "skipped"
    elif not dimensions.initial_load_violations(sources).isEmpty():
        outcome = "rejected"
    else:
        outcome = "loaded"
        first = {n: dimensions.first_row_per_key(sources[n], DIMENSIONS[n][0], DIMENSIONS[n][1]) for n in names}
        commit_load(spark, target, {n: _without_batch(first[n], n) for n in names})
    after = counts()
    rows = [(n, outcome, after[n] - before[n], after[n]) for n in names]
    return spark.createDataFrame(rows, "table_name string, outcome string, rows_loaded bigint, row_count bigint")


def initial_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    return initial_load(spark, stored_tables(spark, root), work_dir(spark, "dimension-targets"))


def start_store(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> None:
    """Fill an empty dimension store with tables as they are; a store that holds a load stays."""
    if runs.next_run(spark, target) == 0:
        commit_load(spark, target, {n: _without_batch(tables[n], n) for n in dimensions.TABLE_ORDER})


def load_batches(spark: SparkSession, batches: dict[str, DataFrame], target: str) -> None:
    """Apply the batches after the last one in the load report to the dimension store at ``target``."""
    done = load_report(spark, target).agg(F.max("batch_id")).first()[0]
    pending = {n: b if done is None else b.where(F.col("batch_id") > done) for n, b in batches.items()}
    if all(b.isEmpty() for b in pending.values()):
        return
    result = dimensions.apply_batches({n: loaded_table(spark, target, n) for n in dimensions.TABLE_ORDER}, pending)
    commit_load(spark, target, {**result.added, "report": result.report})


def load_all(spark: SparkSession, root: str) -> str:
    """Apply all load batches to a copy of the stored tables and return where that store lies."""
    target = work_dir(spark, "dimension-load")
    start_store(spark, stored_tables(spark, root), target)
    load_batches(spark, batch_tables(spark, root), target)
    return target


def incremental_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    return load_report(spark, load_all(spark, root))


def customers_after_load(spark: SparkSession, root: str) -> DataFrame:
    return loaded_table(spark, load_all(spark, root), "customers")


def accounts_after_load(spark: SparkSession, root: str) -> DataFrame:
    return loaded_table(spark, load_all(spark, root), "accounts")


def merchants_after_load(spark: SparkSession, root: str) -> DataFrame:
    return loaded_table(spark, load_all(spark, root), "merchants")


def load_declared(spark: SparkSession, sources: dict[str, DataFrame], database: str, quarantine: str) -> DataFrame:
    """Load the fit rows of each source table into the declared tables of ``database``, customers before accounts, and
    write the others whole to ``quarantine``, each with its unfit columns.

    Rows whose key a table or the quarantine already holds are left out, so a second run adds nothing. Returns one row
    per source row.
    """
    dimension_tables.create_dimension_tables(spark, database)
    report = None
    for name in dimensions.TABLE_ORDER:
        key, columns, _ = DIMENSIONS[name]
        table, aside = f"{database}.{name}", f"{quarantine}/{name}"
        owners = dimension_tables.read_dimension(spark, f"{database}.customers") if name == "accounts" else None
        judged = dimensions.unfit_columns(sources[name], name, owners)
        fit = F.size("unfit_columns") == 0
        held = dimension_tables.read_dimension(spark, table, [key])
        dimension_tables.write_dimension(judged.where(fit).select(*columns).join(held, key, "left_anti").select(*columns), table)

        run, held = runs.next_run(spark, aside), runs.read(spark, aside)
        new = unfit = judged.where(~fit)
        if held is not None:
            held = held.select(F.col(key).alias("_held"))
            new = unfit.join(held, unfit[key].eqNullSafe(held["_held"]), "left_anti")
        runs.add(spark, aside, run, lambda: new)
        part = judged.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), fit.alias("loaded"), "unfit_columns")
        report = part if report is None else report.union(part)
    return report


def load_declared_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Fill a new database, kept in the shared folder, with the stored tables' fit rows."""
    store = work_dir(spark, "declared")
    database = store.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{store}/tables'")
    return load_declared(spark, stored_tables(spark, root), database, f"{store}/quarantine")


# Reference SQL of the simpler dimension jobs, over views named after the tables; the tests run it with DuckDB
# and compare its rows with the Spark jobs.
TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'merchants', COUNT(*) FROM merchants
"""

NEXT_DIMENSION_IDS_SQL = """
SELECT 'customers' AS table_name, COALESCE(MAX(customer_id), 0) + 1 AS next_id FROM customers
UNION ALL SELECT 'accounts', COALESCE(MAX(account_id), 0) + 1 FROM accounts
UNION ALL SELECT 'merchants', COALESCE(MAX(merchant_id), 0) + 1 FROM merchants
"""

ORPHAN_ACCOUNTS_SQL = """
SELECT a.account_id, a.customer_id
FROM accounts a
WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
"""

NEW_BATCH_CUSTOMERS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM customer_batches WHERE customer_id IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY batch_id, batch_row) AS rn FROM rows
)
SELECT customer_id, first_name, last_name, email, city, country, customer_segment, risk_score, created_at
FROM ranked
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = ranked.customer_id)
"""

NUMBERED_NEW_CUSTOMERS_SQL = """
WITH rows AS (SELECT DISTINCT batch_id, batch_row FROM customer_batches WHERE customer_id IS NULL)
SELECT batch_id, batch_row,
       (SELECT COALESCE(MAX(customer_id), 0) FROM customers) + ROW_NUMBER() OVER (ORDER BY batch_id, batch_row)
         AS customer_id
FROM rows
"""

DRAWN_PARENTS_SQL = """
WITH rows AS (SELECT DISTINCT batch_id, batch_row FROM account_batches WHERE customer_id IS NULL),
parents AS (
  SELECT customer_id, ROW_NUMBER() OVER (ORDER BY customer_id) AS k
  FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
),
n AS (SELECT COUNT(*) AS n FROM parents)
SELECT r.batch_id, r.batch_row, p.customer_id
FROM rows r, n
JOIN parents p
  ON p.k = ('0x' || SUBSTR(MD5('parent:' || r.batch_id || ':' || r.batch_row), 1, 8))::UBIGINT % n.n + 1
WHERE n.n > 0
"""
