"""Made-up messages at the edges of the landing rules, and streams over tables that are folders of part files."""

import json

import pytest
from pyspark.sql import functions as F

from paystream.functions import hours, json_body
from paystream.plans import common


@pytest.mark.parametrize("zone", ["UTC", "Europe/Warsaw"])
def test_written_hour_needs_no_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    rows = session.createDataFrame([("2025-03-30T02:30:00+00:00",), ("2025-02-30T01:00:00",), (None,)], "t string")
    found = [row[0] for row in rows.select(hours.written_wall_clock(F.col("t")).cast("string")).collect()]
    assert found == ["2025-03-30 02:30:00", None, None]


def test_record_id_of_a_body_with_nan(spark):
    common.prepare(spark)
    bodies = ['{"transaction_id": "x", "amount": NaN}', '{"transaction_id": null, "amount": NaN}', '{"amount": NaN}']
    rows = spark.createDataFrame([(b,) for b in bodies], "text string")
    found = rows.select(json_body.record_id(F.try_parse_json("text"), F.col("text"), F.lit("position"))).collect()
    assert [row[0] for row in found] == ["x", "None", "position"]
