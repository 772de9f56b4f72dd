"""Landing of raw topic messages: judge each message, give it an hour and a record id, and keep the last write.

The raw store has two parts. The log holds every distinct message once, accepted or not, with its hour, record id
and reject reason. The snapshot holds one body per (hour, record id): a later write to the same hour and id
replaces the earlier one, as an object store replaces an object under the same key. Re-timed versions of one
transaction land in two hours and are both kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions import hours, json_body
from paystream.schemas import EVENT_COLUMNS, EVENT_FIELDS, HOUR_COLUMNS, POSITION

# Order in which writes to one object key happen; the greatest is the last write.
WRITE_ORDER = ["timestamp", "topic", "partition", "offset"]


def position_text() -> Column:
    """topic-partition-offset: the stable id of a message whose body names no transaction id."""
    return F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); a message delivered twice is the same row again."""
    return messages.dropDuplicates(POSITION)


def classify_messages(messages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Add reject_reason, raw_json, record_id, the hour columns and time_fallback to broker messages.

    Accepted messages take their hour from the event_time string they carry; rejects and bodies without a usable
    time take the broker time in UTC. raw_json is kept for accepted, invalid_json and not_object messages, and the
    parsed body of accepted ones in ``_body`` if ``keep_body`` is set.
    """
    staged = (
        messages.withColumn("raw_json", json_body.decoded_text(F.col("value")))
        .withColumn("_parsed", json_body.parse_body(F.col("raw_json")))
        .withColumn("reject_reason", json_body.reject_reason(F.col("value"), F.col("raw_json"), F.col("_parsed")))
        .withColumn("_body", F.when(F.col("reject_reason").isNull(), json_body.parse_fields(F.col("raw_json"), F.col("_parsed"))))
    )
    accepted = F.col("reject_reason").isNull()
    with_time = staged.withColumn("_event_time", json_body.string_field(F.col("_body"), "event_time"))
    return (
        hours.with_hour_columns(with_time, F.col("_event_time"), F.col("timestamp"))
        .withColumn(
            "record_id",
            F.when(accepted, json_body.record_id(F.col("_body"), F.col("raw_json"), position_text())),
        )
        .drop("_parsed", "_event_time", *([] if keep_body else ["_body"]))
    )


def landing_log(messages: DataFrame) -> DataFrame:
    """The append-only log: every distinct message with position, broker time, record id, hour and outcome."""
    return landing_log_with_bytes(messages).drop("value")


def landing_log_with_bytes(messages: DataFrame) -> DataFrame:
    """The log with one more column, ``value``: the original bytes of rejected messages."""
    log = classify_messages(distinct_messages(messages))
    return log.select(
        *POSITION,
        "timestamp",
        "record_id",
        *HOUR_COLUMNS,
        "time_fallback",
        "reject_reason",
        F.when(
            F.col("reject_reason").isNull() | F.col("reject_reason").isin("invalid_json", "not_object"),
            F.col("raw_json"),
        ).alias("raw_json"),
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine rows: each distinct message that cannot land, with its reason and its original bytes."""
    return (
        distinct_messages(messages)
        .withColumn("reject_reason", json_body.reject_reason(F.col("value")))
        .where(F.col("reject_reason").isNotNull())
        .select(*POSITION, "timestamp", "reject_reason", "value")
    )


def _stored_text(raw_json: Column) -> Column:
    """A body as the snapshot holds it, on one line."""
    # translate would look up every character of the body.
    return F.replace(F.replace(raw_json, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def _last_writes(log: DataFrame, values: Sequence[str], keep_body: bool = False) -> DataFrame:
    """For each (hour, record id) of accepted log rows, the values of the last write with its topic and broker time.

    With ``keep_body``, also its parsed body in ``_body``.

    Copies of one message are identical, so no separate de-duplication is needed before this aggregation; the
    aggregation combines map-side, so a hot hour or a shared record id such as ``None`` does not pile up rows.
    """
    order = F.struct(*[F.col(c) for c in WRITE_ORDER])
    winner = F.max_by(F.struct("reject_reason", "time_fallback", "topic", "timestamp", *values), order)
    # Parsed as part of the aggregation, a body is not parsed again by each later filter on one of its fields.
    body = [json_body.parse_fields(_stored_text(winner["raw_json"])).alias("_body")] if keep_body else []
    # Rejects are combined apart and dropped afterwards: a filter before would judge each message twice.
    return (
        log.groupBy(*HOUR_COLUMNS, "record_id", F.col("reject_reason").isNull().alias("_accepted"))
        .agg(winner.alias("_w"), *body)
        .where(F.col("_w.reject_reason").isNull())
        .select(
            *HOUR_COLUMNS,
            "record_id",
            *[F.col(f"_w.{c}").alias(c) for c in ("time_fallback", "topic", "timestamp", *values)],
            *(["_body"] if keep_body else []),
        )
    )


def latest_per_key(log: DataFrame, keep_body: bool = False) -> DataFrame:
    """The snapshot: for each (hour, record id) of accepted log rows, the body of the last write with its topic and
    broker time, and the parsed body in ``_body`` if ``keep_body`` is set."""
    return _last_writes(log, ["raw_json"], keep_body).select(
        *HOUR_COLUMNS,
        "record_id",
        object_key().alias("object_key"),
        _stored_text(F.col("raw_json")).alias("body"),
        "time_fallback",
        "topic",
        "timestamp",
        *(["_body"] if keep_body else []),
    )


def object_key() -> Column:
    """Path of a stored event: transactions/raw/year=Y/month=MM/day=DD/hour=HH/transaction_<id>.json."""
    return F.format_string(
        "transactions/raw/year=%s/month=%s/day=%s/hour=%s/transaction_%s.json",
        F.col("year"),
        F.col("month"),
        F.col("day"),
        F.col("hour"),
        F.col("record_id"),
    )


def with_typed_columns(df: DataFrame, text_column: str, fields: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Append the typed event columns parsed from ``text_column``, parsing each body once.

    A column ``_body`` with the parsed text is used up if there is one.
    """
    staged = df if "_body" in df.columns else df.withColumn("_body", json_body.parse_fields(F.col(text_column)))
    body = F.col("_body")
    text = F.col(text_column)
    cols = []
    for name, spark_type in EVENT_FIELDS:
        if name in fields:
            value = F.when(body.isNotNull(), json_body.typed_field(body, name, spark_type)).otherwise(
                json_body.fallback_field(text, name, spark_type)
            )
            cols.append(value.cast(spark_type).alias(name))
    return staged.select("*", *cols).drop("_body")


def landed_snapshot(messages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Messages to snapshot without writing: classify, keep accepted, last write per (hour, record id).

    Copies of a message are identical rows, so they need no de-duplication shuffle of their own here. The parsed
    body is kept in ``_body`` if ``keep_body`` is set.
    """
    return latest_per_key(classify_messages(messages), keep_body)


def landed_transactions(messages: DataFrame) -> DataFrame:
    """The snapshot with the typed event columns of each stored body."""
    return with_typed_columns(landed_snapshot(messages, keep_body=True), "body")


def landed_fields(messages: DataFrame, fields: Sequence[str], topic: str | None = None) -> DataFrame:
    """The snapshot with the given event columns alone, of one topic if it is named.

    They are read before the last writes are found, so each body is parsed once and none is moved.
    """
    typed = with_typed_columns(classify_messages(messages, keep_body=True), "raw_json", fields)
    if topic is None:
        return _last_writes(typed, fields)
    wanted = typed.withColumns({c: F.when(F.col("topic") == topic, F.col(c)) for c in fields})
    return _last_writes(wanted, fields).where(F.col("topic") == topic)
