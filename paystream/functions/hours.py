"""Hour partition values from an event's own clock text, with the broker time in UTC as fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date, optionally followed by T or a blank, a time, and Z or a +HH:MM offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$"


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as its UTC wall clock, whatever the session time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def written_wall_clock(event_time: Column) -> Column:
    """The date and time written in the text, without zone conversion; NULL unless it names a real instant."""
    # Every part has its place in a text that matches, so it needs no search of its own.
    day, minute = F.substring(event_time, 1, 10), F.substring(event_time, 12, 5)
    second = F.when(F.substring(event_time, 17, 1) == ":", F.substring(event_time, 18, 2)).otherwise("00")
    clock = F.when(F.length(event_time) < 16, F.concat(day, F.lit(" 00:00:00"))).otherwise(F.concat(day, F.lit(" "), minute, F.lit(":"), second))
    return F.when(event_time.rlike(ISO_TIME), clock.try_cast("timestamp_ntz"))


def written_instant(event_time: Column) -> Column:
    """The written date and time as an instant: moved to UTC by its offset, taken as UTC without one."""
    clock = F.unix_micros(F.concat(written_wall_clock(event_time).cast("string"), F.lit("Z")).cast("timestamp"))
    fraction = F.when(F.substring(event_time, 20, 1) == ".", F.rpad(F.regexp_extract(event_time, r"\.(\d+)", 1), 6, "0").try_cast("bigint")).otherwise(0)
    zone = F.regexp_extract(event_time, r"[T ].*([+-]\d{2}:\d{2})$", 1)
    minutes = F.coalesce(F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int"), F.lit(0)).cast("bigint")
    offset = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.timestamp_micros(clock + fraction - offset * 60_000_000)


def _hour_of(clock: Column) -> dict[str, Column]:
    two_digits = lambda part: F.lpad(part.cast("string"), 2, "0")  # date_format would read the clock in the session's zone
    return {
        "year": F.year(clock).cast("string"),
        "month": two_digits(F.month(clock)),
        "day": two_digits(F.dayofmonth(clock)),
        "hour": two_digits(F.hour(clock)),
    }


def with_hour_columns(df: DataFrame, event_time: Column, broker_time: Column) -> DataFrame:
    """``df`` with year (unpadded), month, day, hour (two digits) and time_fallback for each message.

    The event's written clock is used when it names a real instant; otherwise the broker time in UTC. The clock is
    computed once per row as its own column.
    """
    staged = df.withColumn("_written", written_wall_clock(event_time)).withColumn(
        "_clock", F.coalesce(F.col("_written"), utc_wall_clock(broker_time))
    )
    return staged.withColumns(_hour_of(F.col("_clock")) | {"time_fallback": F.col("_written").isNull()}).drop("_written", "_clock")
