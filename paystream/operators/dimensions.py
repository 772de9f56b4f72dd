"""Dimension tables (customers, accounts, merchants): constraint checks, value-rule checks and the batch loader.

The loader applies load batches in ascending batch_id order. Per table, in batch_row order, an id that is
already stored or given earlier in the batch is skipped, and rows without an id are numbered n, n+1, ... where n
is one more than the largest id stored or given in the batch. A batch is all or nothing: it is rejected when a
row has text over its column limit, an id beyond 32 bits, or an inserted account names a customer that does not
exist once the batch's customers are in.

Applying batches one at a time would take one Spark job per batch. Instead the whole sequence is solved at once:

- The largest stored id after batch k follows ``M_k = max(M_{k-1}, g_k) + c_k`` for an applied batch (``g_k``
  the largest id given in it, ``c_k`` its rows without id) and ``M_k = M_{k-1}`` for a rejected one. These steps
  compose like max-plus affine maps, so every ``M_k`` is a running sum and a running maximum over the batches:
  one window pass over a summary with one row per batch.
- Whether a batch is applied depends only on earlier batches. Starting from "every batch that passes its own row
  checks is applied", each round recomputes ids and reference checks for all batches in parallel; the outcome of
  the earliest batch whose guess was wrong is then settled for good, and rounds stop once nothing changes. Most
  data needs one or two rounds, since accounts seldom refer to customers created by earlier batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.operators.ordering import ROWS_PER_BUCKET, batch_bucket, in_sequence
from paystream.schemas import (
    ACCOUNT_CURRENCIES,
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    CUSTOMER_SEGMENTS,
    DIMENSION_COUNTRY,
    DIMENSIONS,
    MERCHANT_CATEGORIES,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TABLE_ORDER = ["customers", "accounts", "merchants"]
BATCH_KEY = ["batch_id", "batch_row"]
# Integer columns that must fit in 32 bits, per table.
INT_COLUMNS = {
    "customers": ["customer_id", "risk_score"],
    "accounts": ["account_id", "customer_id"],
    "merchants": ["merchant_id"],
}


def _out_of_int(c: Column) -> Column:
    return F.coalesce((c.cast("bigint") < INT_MIN) | (c.cast("bigint") > INT_MAX), F.lit(False))


def _too_long(c: Column, limit: int) -> Column:
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each dimension table, rows with NULL columns included."""
    parts = [tables[n].select(F.lit(n).alias("table_name"), F.lit(1).alias("_one")) for n in TABLE_ORDER]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counted = union.groupBy("table_name").agg(F.count("_one").alias("row_count"))
    names = union.sparkSession.createDataFrame([(n,) for n in TABLE_ORDER], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def next_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Next free id of each table: largest key plus one, 1 when the table holds no key."""
    parts = [
        tables[n].select(F.lit(n).alias("table_name"), F.col(DIMENSIONS[n][0]).cast("bigint").alias("_k"))
        for n in TABLE_ORDER
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    best = union.groupBy("table_name").agg(F.max("_k").alias("_m"))
    names = union.sparkSession.createDataFrame([(n,) for n in TABLE_ORDER], "table_name string")
    return names.join(best, "table_name", "left").select(
        "table_name", (F.coalesce(F.col("_m"), F.lit(0)) + 1).cast("bigint").alias("next_id")
    )


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts whose non-NULL owner is not a stored customer."""
    owners = customers.select(F.col("customer_id").alias("_c")).where(F.col("_c").isNotNull())
    return (
        accounts.where(F.col("customer_id").isNotNull())
        .join(owners, F.col("customer_id") == F.col("_c"), "left_anti")
        .select("account_id", "customer_id")
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, key, column, rule) broken: null_key, repeated_key, too_long, out_of_int_range."""
    out = None
    for name in TABLE_ORDER:
        key, _, lengths = DIMENSIONS[name]
        df = tables[name]
        checks = [F.when(F.col(key).isNull(), F.struct(F.lit(key).alias("c"), F.lit("null_key").alias("r")))]
        checks += [
            F.when(_too_long(F.col(col), limit), F.struct(F.lit(col).alias("c"), F.lit("too_long").alias("r")))
            for col, limit in lengths.items()
        ]
        checks += [
            F.when(_out_of_int(F.col(col)), F.struct(F.lit(col).alias("c"), F.lit("out_of_int_range").alias("r")))
            for col in INT_COLUMNS[name]
        ]
        per_row = df.select(
            F.col(key).cast("bigint").alias("key_value"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v")
        ).select(F.lit(name).alias("table_name"), "key_value", F.col("_v.c").alias("column_name"), F.col("_v.r").alias("rule"))
        repeated = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("bigint").alias("key_value"))
            .count()
            .where(F.col("count") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", F.lit(key).alias("column_name"), F.lit("repeated_key").alias("rule"))
        )
        part = per_row.unionByName(repeated)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _in_list(c: Column, values: list[str]) -> Column:
    return F.coalesce(c.isin(values), F.lit(False))


def _in_window(c: Column, as_of: str, years: int) -> Column:
    end = F.to_timestamp_ntz(F.lit(as_of))
    start = end - F.expr(f"INTERVAL {years} YEARS")
    return F.coalesce((c >= start) & (c <= end), F.lit(False))


def contract_violations(tables: dict[str, DataFrame], as_of: str = "2025-06-01 00:00:00", years: int = 5) -> DataFrame:
    """Per dimension row breaking the loader's value rules, the sorted names of the rules it breaks."""

    def rule(name: str, ok: Column) -> Column:
        return F.when(~ok, F.lit(name))

    customers = tables["customers"]
    normalized = F.lower(F.trim(F.col("email")))
    shared = (
        customers.where(F.col("email").isNotNull())
        .groupBy(normalized.alias("_e"))
        .count()
        .where(F.col("count") > 1)
        .select("_e", F.lit(True).alias("_shared"))
    )
    c = customers.join(shared, normalized == F.col("_e"), "left")
    c_rules = [
        rule("first_name", F.col("first_name").isNotNull()),
        rule("last_name", F.col("last_name").isNotNull()),
        rule("email", F.col("email").isNotNull()),
        rule("city", F.col("city").isNotNull()),
        rule("country", _in_list(F.col("country"), [DIMENSION_COUNTRY])),
        rule("customer_segment", _in_list(F.col("customer_segment"), CUSTOMER_SEGMENTS)),
        rule("risk_score", F.coalesce(F.col("risk_score").between(1, 100), F.lit(False))),
        rule("created_at", _in_window(F.col("created_at"), as_of, years)),
        rule("email_repeated", ~F.coalesce(F.col("_shared"), F.lit(False))),
    ]
    a_rules = [
        rule("account_type", _in_list(F.col("account_type"), ACCOUNT_TYPES)),
        rule("currency", _in_list(F.col("currency"), ACCOUNT_CURRENCIES)),
        rule("status", _in_list(F.col("status"), ACCOUNT_STATUSES)),
        rule("opened_at", _in_window(F.col("opened_at"), as_of, years)),
    ]
    m_rules = [
        rule("merchant_name", F.col("merchant_name").isNotNull()),
        rule("city", F.col("city").isNotNull()),
        rule("merchant_category", _in_list(F.col("merchant_category"), MERCHANT_CATEGORIES)),
        rule("country", _in_list(F.col("country"), [DIMENSION_COUNTRY])),
    ]

    def flagged(df: DataFrame, name: str, rules: list[Column]) -> DataFrame:
        key = DIMENSIONS[name][0]
        return (
            df.select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.array_sort(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("violations"),
            ).where(F.size("violations") > 0)
        )

    return (
        flagged(c, "customers", c_rules)
        .unionByName(flagged(tables["accounts"], "accounts", a_rules))
        .unionByName(flagged(tables["merchants"], "merchants", m_rules))
    )


def changed_columns(tables: dict[str, DataFrame], batches: dict[str, DataFrame]) -> DataFrame:
    """Batch rows naming a stored key whose other columns differ from the stored row (NULL-safe, exact text)."""
    out = None
    for name in TABLE_ORDER:
        key, columns, _ = DIMENSIONS[name]
        others = [c for c in columns if c != key]
        stored = tables[name].select(*[F.col(c).alias(f"_s_{c}") for c in columns])
        b = batches[name].dropDuplicates(BATCH_KEY).where(F.col(key).isNotNull())
        joined = b.join(stored, F.col(key) == F.col(f"_s_{key}"))
        diffs = F.filter(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in others]), lambda x: x.isNotNull()
        )
        part = joined.select(
            F.lit(name).alias("table_name"), "batch_id", "batch_row", F.col(key).cast("bigint").alias("key_value"),
            diffs.alias("changed_columns"),
        ).where(F.size("changed_columns") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def first_new_rows(stored: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per given key absent from ``stored``, the first batch row (by batch_id, batch_row) carrying it."""
    rows = batch.dropDuplicates(BATCH_KEY).where(F.col(key).isNotNull())
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in BATCH_KEY]))
    picked = rows.groupBy(key).agg(first.alias("_r")).select("_r.*")
    known = stored.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    return picked.join(known, F.col(key) == F.col("_k"), "left_anti").select(*columns)


def number_rows_after(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Consecutive new ids for batch rows without an id, after the largest stored id, in (batch_id, batch_row)
    order."""
    rows = batch.dropDuplicates(BATCH_KEY).where(F.col(key).isNull()).select(*BATCH_KEY)
    start = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("_start"))
    return (
        in_sequence(rows, [], batch_bucket(), BATCH_KEY)
        .crossJoin(start)
        .select(*BATCH_KEY, (F.col("_start") + F.col("place")).cast("bigint").alias(key))
    )


def draw_parent(batch: DataFrame, customers: DataFrame, seed: str = "parent") -> DataFrame:
    """For batch accounts without an owner, the k-th smallest distinct customer id with k drawn from the md5 of
    ``seed:batch_id:batch_row``: repeatable, and uniform over the customers."""
    rows = batch.dropDuplicates(BATCH_KEY).where(F.col("customer_id").isNull()).select(*BATCH_KEY)
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ranges = F.floor(F.col("customer_id") / ROWS_PER_BUCKET)
    ranked = in_sequence(ids, [], ranges, ["customer_id"]).select("customer_id", (F.col("place") - 1).alias("_k"))
    n = ids.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("batch_id").cast("string"), F.col("batch_row").cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("decimal(20,0)")
    drawn = rows.crossJoin(n).withColumn("_k", F.pmod(h, F.col("_n")).cast("bigint"))
    return drawn.join(ranked, "_k").select(*BATCH_KEY, F.col("customer_id").cast("bigint").alias("customer_id"))


def draw_parent_within(batch: DataFrame, customers: DataFrame, accounts: DataFrame, limit: int, seed: str = "place") -> DataFrame:
    """For batch accounts without an owner, a customer drawn so that nobody ends up with more than ``limit`` accounts.

    Every customer offers a place for each account that they lack to the limit, counting stored accounts and those of the
    batch that name them. Accounts and places are each put in an order drawn by hash and matched by their rank, so draws
    repeat on any cluster. Accounts beyond the last place get NULL.
    """
    rows = batch.dropDuplicates(BATCH_KEY)
    owned = accounts.select("customer_id").unionByName(rows.select("customer_id")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_owned"))
    free = F.lit(limit) - F.coalesce("_owned", F.lit(0))
    places = (
        customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .join(owned, "customer_id", "left")
        .where(free > 0)
        .select("customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), free)).alias("_nth"))
    )

    def drawn(df: DataFrame, key: list[str]) -> DataFrame:
        # The leading 16 bits of the draw cut the order into buckets of about even size.
        ordered = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key))
        return in_sequence(ordered, [], F.shiftright("_draw", 48), ["_draw", *key])

    homeless = drawn(rows.where(F.col("customer_id").isNull()).select(*BATCH_KEY), BATCH_KEY)
    offered = drawn(places, ["customer_id", "_nth"]).select("place", F.col("customer_id").cast("bigint").alias("customer_id"))
    return homeless.join(offered, "place", "left").select(*BATCH_KEY, "customer_id")


def batch_rule_breaks(batches: dict[str, DataFrame]) -> DataFrame:
    """batch_ids with a row over a text limit or with an id beyond 32 bits, in any of the three batch tables."""
    out = None
    for name in TABLE_ORDER:
        key, _, lengths = DIMENSIONS[name]
        bad = F.lit(False)
        for col, limit in lengths.items():
            bad = bad | _too_long(F.col(col), limit)
        for col in INT_COLUMNS[name]:
            if col != "risk_score":
                bad = bad | _out_of_int(F.col(col))
        part = batches[name].where(bad).select("batch_id")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


@dataclass
class LoadResult:
    report: DataFrame
    added: dict[str, DataFrame]


def _ids_for(batch: DataFrame, key: str, stored_max: Column, outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows a batch would insert, given which earlier batches are applied.

    Returns (would_insert, numbering) where would_insert holds every batch row that its batch inserts if applied,
    with its final id, and numbering the per-batch start n_k.
    """
    rows = batch.dropDuplicates(BATCH_KEY)
    summary = rows.groupBy("batch_id").agg(
        F.count_if(F.col(key).isNull()).alias("_c"), F.max(F.col(key)).alias("_g")
    )
    s = outcome.join(summary, "batch_id", "left").select(
        "batch_id", "applied", F.coalesce("_c", F.lit(0)).alias("_c"), "_g"
    )
    a = F.when(F.col("applied"), F.col("_c")).otherwise(F.lit(0))
    b = F.when(F.col("applied"), F.col("_g") + F.col("_c"))
    ordered = Window.orderBy("batch_id")
    # One row per batch: the running sum and maximum are a single ordered pass over the batch summary.
    scanned = (
        s.withColumn("_a", a.cast("bigint"))
        .withColumn("_b", b.cast("bigint"))
        .withColumn("_A", F.sum("_a").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_bA", F.max(F.col("_b") - F.col("_A")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .crossJoin(stored_max)
        .withColumn("_M", F.col("_A") + F.greatest(F.col("_m0"), F.coalesce(F.col("_bA"), F.col("_m0"))))
        .withColumn("_prev", F.coalesce(F.lag("_M", 1).over(ordered), F.col("_m0")))
        .withColumn("_n", F.greatest(F.col("_prev"), F.coalesce(F.col("_g"), F.col("_prev"))) + 1)
        .select("batch_id", "applied", "_n")
    )
    numbered = (
        in_sequence(rows.where(F.col(key).isNull()), ["batch_id"], batch_bucket(), ["batch_row"])
        .join(scanned, "batch_id")
        .withColumn(key, (F.col("_n") + F.col("place") - 1).cast("bigint"))
        .select(*rows.columns)
    )
    first_in_batch = F.row_number().over(Window.partitionBy("batch_id", key).orderBy("batch_row"))
    given = rows.where(F.col(key).isNotNull()).withColumn("_f", first_in_batch).where(F.col("_f") == 1).drop("_f")
    return given, numbered


def _would_insert(given: DataFrame, numbered: DataFrame, stored_keys: DataFrame, key: str, outcome: DataFrame) -> DataFrame:
    """Rows each batch inserts if applied: its numbered rows, and its first rows of ids that neither the stored
    table nor an earlier applied batch holds."""
    fresh_given = given.join(stored_keys, F.col(key) == F.col("_k"), "left_anti")
    candidates = fresh_given.select("batch_id", key).unionByName(numbered.select("batch_id", key))
    first_applied = (
        candidates.join(outcome.where("applied").select("batch_id"), "batch_id", "left_semi")
        .groupBy(key)
        .agg(F.min("batch_id").alias("_first"))
    )
    kept = fresh_given.join(first_applied, key, "left").where(
        F.col("_first").isNull() | (F.col("_first") >= F.col("batch_id"))
    ).drop("_first")
    return kept.unionByName(numbered)


def apply_batches(tables: dict[str, DataFrame], batches: dict[str, DataFrame]) -> LoadResult:
    """Apply all load batches in batch_id order to the stored tables; see the module notes.

    A batch's outcome depends on earlier batches only, so each round settles at least the first batch that is still
    open, and the rounds end. The batches and the stored keys are written once and read by every round.
    """
    batches = {n: b.dropDuplicates(BATCH_KEY).checkpoint() for n, b in batches.items()}
    batch_ids = (
        batches["customers"].select("batch_id")
        .unionByName(batches["accounts"].select("batch_id"))
        .unionByName(batches["merchants"].select("batch_id"))
        .distinct()
    )
    broken = batch_rule_breaks(batches).withColumn("_broken", F.lit(True))
    base = batch_ids.join(broken, "batch_id", "left").select(
        "batch_id", F.col("_broken").isNull().alias("rules_ok")
    ).checkpoint()
    outcome = base.select("batch_id", F.col("rules_ok").alias("applied"))
    stored_keys = {
        n: tables[n].select(F.col(DIMENSIONS[n][0]).cast("bigint").alias("_k")).where(F.col("_k").isNotNull()).distinct().checkpoint()
        for n in TABLE_ORDER
    }
    stored_max = {n: stored_keys[n].agg(F.coalesce(F.max("_k"), F.lit(0)).alias("_m0")) for n in TABLE_ORDER}

    def solve(outcome: DataFrame) -> dict[str, DataFrame]:
        inserts = {}
        for n in TABLE_ORDER:
            key = DIMENSIONS[n][0]
            given, numbered = _ids_for(batches[n], key, stored_max[n], outcome)
            inserts[n] = _would_insert(given, numbered, stored_keys[n], key, outcome)
        return inserts

    changed = 1
    while changed:
        inserts = solve(outcome)
        customers_in = inserts["customers"].join(outcome.where("applied").select("batch_id"), "batch_id", "left_semi")
        present = (
            stored_keys["customers"].select(F.col("_k").alias("_id"), F.lit(None).cast("bigint").alias("_b"), F.lit("stored").alias("_kind"))
            .unionByName(customers_in.select(F.col("customer_id").alias("_id"), F.col("batch_id").alias("_b"), F.lit("applied").alias("_kind")))
            .unionByName(inserts["customers"].select(F.col("customer_id").alias("_id"), F.col("batch_id").alias("_b"), F.lit("own").alias("_kind")))
        )
        refs = inserts["accounts"].where(F.col("customer_id").isNotNull())
        found = (F.col("customer_id") == F.col("_id")) & (
            (F.col("_kind") == "stored")
            | ((F.col("_kind") == "applied") & (F.col("_b") < F.col("batch_id")))
            | ((F.col("_kind") == "own") & (F.col("_b") == F.col("batch_id")))
        )
        unfit = refs.join(present, found, "left_anti").select("batch_id")
        for n in TABLE_ORDER:
            # Given ids are checked by the rules; this finds newly numbered ones beyond 32 bits.
            unfit = unfit.unionByName(inserts[n].where(_out_of_int(F.col(DIMENSIONS[n][0]))).select("batch_id"))
        revised = (
            base.join(unfit.distinct().withColumn("_unfit", F.lit(True)), "batch_id", "left")
            .select("batch_id", (F.col("rules_ok") & F.col("_unfit").isNull()).alias("applied"))
            .checkpoint()
        )
        changed = revised.join(outcome.withColumnRenamed("applied", "_was"), "batch_id").where(
            F.col("applied") != F.col("_was")
        ).count()
        outcome = revised

    inserts = solve(outcome)
    applied = outcome.where("applied").select("batch_id")
    added = {
        n: inserts[n].join(applied, "batch_id", "left_semi").select(
            *[F.col(c) for c in DIMENSIONS[n][1]], F.col("batch_id").alias("source_batch_id")
        )
        for n in TABLE_ORDER
    }
    counts = outcome
    for n in TABLE_ORDER:
        per = added[n].groupBy(F.col("source_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias(f"{n}_added"))
        counts = counts.join(per, "batch_id", "left").withColumn(f"{n}_added", F.coalesce(F.col(f"{n}_added"), F.lit(0)))
    ordered = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    report = counts
    for n in TABLE_ORDER:
        initial = tables[n].agg(F.count(F.lit(1)).alias(f"_{n}0"))
        report = report.crossJoin(initial).withColumn(
            f"{n}_total", (F.col(f"_{n}0") + F.sum(f"{n}_added").over(ordered)).cast("bigint")
        )
    report = report.select(
        "batch_id",
        F.when(F.col("applied"), F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
        *[F.col(f"{n}_added").cast("bigint").alias(f"{n}_added") for n in TABLE_ORDER],
        *[F.col(f"{n}_total") for n in TABLE_ORDER],
    )
    return LoadResult(report=report, added=added)


def initial_load_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Reasons an initial load is rejected: NULL keys, long text, integers beyond 32 bits, accounts naming a
    customer that is not loaded. Empty when the load may go ahead."""
    v = constraint_violations(tables).where(F.col("rule") != "repeated_key").select("table_name", "rule")
    dangling = orphan_accounts(tables["accounts"], tables["customers"]).select(
        F.lit("accounts").alias("table_name"), F.lit("dangling_customer").alias("rule")
    )
    return v.unionByName(dangling)


def first_row_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL key: the first in file order, which Spark keeps as a row index column."""
    return (
        df.withColumn("_pos", F.monotonically_increasing_id())
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("_pos")).alias("_r"))
        .select("_r.*")
    )


def unfit_columns(table: DataFrame, name: str, customers: DataFrame | None = None) -> DataFrame:
    """The rows of a table with ``unfit_columns``: columns whose text is over its limit or whose integer is beyond
    32 bits, in table order. An account's owner is unfit too if it is not among ``customers``."""
    key, columns, lengths = DIMENSIONS[name]
    unfit = {c: _too_long(F.col(c), limit) for c, limit in lengths.items()}
    unfit |= {c: _out_of_int(F.col(c)) for c in INT_COLUMNS[name]}
    unfit[key] = unfit[key] | F.col(key).isNull()
    if customers is not None:
        owners = customers.select(F.col("customer_id").alias("_owner")).distinct()
        table = table.join(owners, F.col("customer_id") == F.col("_owner"), "left")
        unfit["customer_id"] = unfit["customer_id"] | (F.col("customer_id").isNotNull() & F.col("_owner").isNull())
    names = F.array(*[F.when(unfit[c], F.lit(c)) for c in columns if c in unfit])
    return table.select(*columns, F.filter(names, lambda c: c.isNotNull()).alias("unfit_columns"))
