"""Days on which the mix of transactions shifted: daily shares cut into periods within which they are steady."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.operators.reports import partition_date
from paystream.schemas import IP_COUNTRY_WEIGHTS, STATUS_WEIGHTS

# Least gain in log-likelihood, doubled, that makes a cut worth while.
LEAST_GAIN = 20.0
SERIES = ["measure", "group_value", "category"]


def daily_shares(landed: DataFrame, keyed_topic: str = "transactions.raw") -> DataFrame:
    """Per expected category and day with records: n records of its group, k of the category.

    Categories are the fraud label, the status per label and the ip country.
    """
    counted = (
        landed.where(F.col("topic") == keyed_topic)
        .groupBy(partition_date().alias("day"), "is_fraud", "status", "ip_country")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    everything, label = F.lit(True), F.col("is_fraud")
    expected = [("is_fraud", None, str(v), everything, label == v) for v in (0, 1)]
    expected += [("status", str(v), s, label == v, F.col("status") == s) for v, shares in STATUS_WEIGHTS.items() for s in shares]
    expected += [("ip_country", None, c, everything, F.col("ip_country") == c) for c in IP_COUNTRY_WEIGHTS]
    series = F.array(
        *[
            F.struct(
                F.lit(measure).alias("measure"),
                F.lit(group).cast("string").alias("group_value"),
                F.lit(category).alias("category"),
                F.when(belongs, F.col("records")).otherwise(0).alias("n"),
                F.when(belongs & counts, F.col("records")).otherwise(0).alias("k"),
            )
            for measure, group, category, belongs, counts in expected
        ]
    )
    return counted.select("day", F.inline(series)).groupBy(*SERIES, "day").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).where("n > 0")


def _likelihood(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    part = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1) / np.maximum(n, 1)), 0.0)
    return part(k) + part(n - k)


def steady_periods(n: np.ndarray, k: np.ndarray, least_gain: float = LEAST_GAIN) -> list[tuple[int, int]]:
    """First and last place of each period of steady share k / n, in order."""
    found, open_periods = [], [(0, len(n))]
    while open_periods:
        start, end = open_periods.pop()
        sum_n, sum_k = np.cumsum(n[start:end]), np.cumsum(k[start:end])
        whole = _likelihood(sum_n[-1:], sum_k[-1:])
        gain = 2 * (_likelihood(sum_n[:-1], sum_k[:-1]) + _likelihood(sum_n[-1] - sum_n[:-1], sum_k[-1] - sum_k[:-1]) - whole)
        best = int(np.flatnonzero(gain >= gain.max() - 1e-9)[0]) if len(gain) else 0
        if len(gain) and gain[best] >= least_gain:
            open_periods += [(start, start + best + 1), (start + best + 1, end)]
        else:
            found.append((start, end - 1))
    return sorted(found)


def mix_shifts(landed: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Per category its periods of steady share; each first day but the earliest is a shift.

    A group holds one row per day of one category, whatever the number of transactions.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        n, k = days["n"].to_numpy(), days["k"].to_numpy()
        periods = steady_periods(n, k, least_gain)
        rows = [(*days.loc[a, SERIES], days.loc[a, "day"], days.loc[b, "day"], n[a : b + 1].sum(), k[a : b + 1].sum() / n[a : b + 1].sum()) for a, b in periods]
        return pd.DataFrame(rows, columns=[*SERIES, "first_day", "last_day", "records", "share"])

    schema = "measure string, group_value string, category string, first_day date, last_day date, records bigint, share double"
    return daily_shares(landed).groupBy(*SERIES).applyInPandas(cut, schema)
