"""As-of join: the version of a dimension row that was in force at the time of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import hours

# Time span of one key that a task handles together, so a key with very many events is spread over many tasks.
SPAN_SECONDS = 3600


def event_instant() -> Column:
    """When a landed record happened: its written time in UTC, or the broker time if it names none."""
    return F.when(F.col("time_fallback"), F.col("timestamp")).otherwise(hours.written_instant(F.col("event_time")))


def with_version_in_force(events: DataFrame, versions: DataFrame, key: str, instant: str, prefix: str) -> DataFrame:
    """``events`` with the columns of the version in force, named ``prefix`` plus their name, and ``superseded``.

    ``versions`` has ``key``, ``version``, ``valid_from`` and further columns; the one with the greatest number among
    those that had begun counts, NULL in valid_from meaning always. Where none had begun, or an event lacks its key, the
    new columns are NULL. Events and versions are lined up in time; each stretch of time of a key is solved on its own,
    and what held at its start comes from a summary with one row per stretch. Both inputs are read more than once, so store
    costly ones first.
    """
    values = [c for c in versions.columns if c not in (key, "valid_from")]
    state = F.struct("version", *[c for c in values if c != "version"])
    row = F.struct(*events.columns)
    timeline = (
        events.where(F.col(key).isNotNull() & F.col(instant).isNotNull())
        .select(F.col(key).cast("bigint").alias("_key"), F.col(instant).alias("_at"), row.alias("_event"))
        .unionByName(versions.select(F.col(key).cast("bigint").alias("_key"), F.col("valid_from").alias("_at"), state.alias("_state")), allowMissingColumns=True)
        .withColumn("_span", F.coalesce(F.floor(F.unix_seconds("_at") / SPAN_SECONDS), F.lit(-(1 << 62))))
    )
    until_now = Window.partitionBy("_key", "_span").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    each, so_far = Window.partitionBy("_key"), Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        timeline.groupBy("_key", "_span")
        .agg(F.max("_state").alias("_reached"))
        .select("_key", "_span", F.max("_reached").over(so_far).alias("_reached"), F.max("_reached.version").over(each).alias("_newest"))
        .withColumn("_before", F.lag("_reached").over(each.orderBy("_span")))
        .drop("_reached")
    )
    found = timeline.withColumn("_now", F.max("_state").over(until_now)).where(F.col("_event").isNotNull()).join(spans, ["_key", "_span"])
    best = F.greatest("_now", "_before")
    solved = found.select("_event.*", best.alias("_best"), "_newest")
    solved = solved.select(
        *events.columns,
        *[F.col(f"_best.{c}").alias(f"{prefix}{c}") for c in values],
        F.when(F.col("_best").isNotNull(), F.col("_newest") > F.col("_best.version")).alias("superseded"),
    )
    return solved.unionByName(events.where(F.col(key).isNull() | F.col(instant).isNull()), allowMissingColumns=True)
