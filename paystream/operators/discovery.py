"""Keys and references that tables hold, told from their values alone.

Two rows that agree in some columns prove that no set of these columns is a key. So every key must hold a column of each
such proof's rest, and the smallest sets that do are the only ones worth a look. Spark looks at them; a set that isn't a
key gives new proofs, until all sets left are keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REFERENCES = "kind string, table_name string, column_names string, target_table string, target_column string, found_share double, used_share double"
INTEGERS = ("tinyint", "smallint", "int", "bigint")
#: Column sets that one job looks at.
SETS_AT_ONCE = 16


def smallest(sets: Iterable[int]) -> list[int]:
    """The sets (of bits) that hold no other one."""
    kept: list[int] = []
    for one in sorted(set(sets), key=int.bit_count):
        if all(other & one != other for other in kept):
            kept.append(one)
    return kept


def hitting(sets: list[int], rest: int) -> list[int]:
    """The smallest sets that hold one of ``sets`` and a column of ``rest``."""
    columns = [1 << i for i in range(rest.bit_length()) if rest >> i & 1]
    return smallest([s for s in sets if s & rest] + [s | c for s in sets if not s & rest for c in columns])


def _agreements(rows: DataFrame, names: list[str], sets: list[int]) -> dict[int, set[int]]:
    """For each set that isn't a key, column sets in which different rows agree: the largest one, and the largest
    without each column."""
    same = [F.when(F.min(f"hash{i}") == F.max(f"hash{i}"), F.lit(1 << i)).otherwise(0).cast("long") for i in range(len(names))]
    chosen = [[F.col(name) for i, name in enumerate(names) if one >> i & 1] for one in sets]
    held = [(1 - F.grouping(name).cast("long")) * (1 << i) for i, name in enumerate(names)]
    groups = rows.groupingSets(chosen, *map(F.col, names)).agg(F.count(F.lit(1)).alias("n"), sum(same[1:], same[0]).alias("same"), sum(held[1:], held[0]).alias("columns"))
    found = groups.where("n > 1").select("columns", "same")
    size = F.struct(F.bit_count("same"), "same")
    without = [F.max(F.when(F.col("same").bitwiseAND(F.lit(1 << i).cast("long")) == 0, size))["same"] for i in range(len(names))]
    proofs = found.groupBy("columns").agg(F.array_compact(F.array(F.max(size)["same"], *without)).alias("proofs"))
    return {row["columns"]: set(row["proofs"]) for row in proofs.collect()}


def smallest_keys(rows: DataFrame) -> list[list[str]]:
    """All sets of columns without NULLs in which no two rows agree and from which no column can be left out.

    ``rows`` is read many times, so store it first; at most 62 columns may be free of NULLs. An empty table has no keys.
    """
    count, *filled = rows.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in rows.columns]).first()
    names = [c for c, n in zip(rows.columns, filled) if n == count]
    if not count or not names:
        return []
    # Rows are grouped by their values; hashes only tell whether the rows of a group agree elsewhere, too.
    hashed = rows.select(*names, *[F.xxhash64(F.col(c)).alias(f"hash{i}") for i, c in enumerate(names)])
    every = (1 << len(names)) - 1
    sets, keys = hitting([0], every), set()
    while open_sets := [one for one in sets if one not in keys][:SETS_AT_ONCE]:
        proofs = _agreements(hashed, names, open_sets)
        keys.update(set(open_sets) - set(proofs))
        for agreed in set().union(*proofs.values()):
            sets = hitting(sets, every & ~agreed)
    return [[name for i, name in enumerate(names) if one >> i & 1] for one in sets]


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How often each integer occurs in each integer column: table_name, column_name, value and n."""
    counts = None
    for table, rows in tables.items():
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c, kind in rows.dtypes if kind in INTEGERS]
        if columns:
            held = rows.select(F.lit(table).alias("table_name"), F.explode(F.array(*columns)).alias("v")).select("table_name", "v.*").where("value is not null")
            counts = held if counts is None else counts.union(held)
    return counts.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def keys_and_references(tables: dict[str, DataFrame], least_found: float = 0.95) -> DataFrame:
    """The smallest keys of each table, and the integer columns of which at least ``least_found`` of the values occur in
    an integer key of another table. ``tables`` are read many times, so store costly ones first."""
    spark = next(iter(tables.values())).sparkSession
    keys = [(table, columns) for table, rows in tables.items() for columns in smallest_keys(rows)]
    listed = spark.createDataFrame([("key", table, ",".join(columns), None, None, None, None) for table, columns in keys], REFERENCES)
    single = spark.createDataFrame([(table, columns[0]) for table, columns in keys if len(columns) == 1], "table_name string, column_name string")
    counts = value_counts(tables).persist()
    totals = counts.groupBy("table_name", "column_name").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values"))
    targets = counts.join(single, ["table_name", "column_name"]).select(F.col("table_name").alias("target_table"), F.col("column_name").alias("target_column"), "value")
    met = (
        counts.join(targets, "value")
        .where(F.col("table_name") != F.col("target_table"))
        .groupBy("table_name", "column_name", "target_table", "target_column")
        .agg(F.sum("n").alias("found"), F.count(F.lit(1)).alias("used"))
    )
    sizes = totals.select(F.col("table_name").alias("target_table"), F.col("column_name").alias("target_column"), F.col("values").alias("size"))
    shares = met.join(totals, ["table_name", "column_name"]).join(sizes, ["target_table", "target_column"])
    references = shares.where(F.col("found") >= least_found * F.col("total")).select(
        F.lit("reference").alias("kind"),
        "table_name",
        F.col("column_name").alias("column_names"),
        "target_table",
        "target_column",
        (F.col("found") / F.col("total")).alias("found_share"),
        (F.col("used") / F.col("size")).alias("used_share"),
    )
    return listed.union(references)
