"""The tables of one folder with a plain-Python landing of their messages, for tests that compute results from them."""

import datetime as dt
from collections import defaultdict

from paystream.functions import json_body
from paystream.operators import bronze
from paystream.sources.tables import read_messages, read_table

import brute

HOUR = ["year", "month", "day", "hour"]


class Case:
    """The tables of one folder, and what a plain-Python landing makes of its messages."""

    def __init__(self, spark, root):
        json_body.prepare_session(spark)
        self.messages = read_messages(spark, root)
        self.raw = [r.asDict() for r in self.messages.collect()]
        self.snapshot = brute.snapshot(self.raw)
        self.records = [
            {n: brute.typed(body, n, kind) for n, kind in brute.FIELDS} | {"key": (*hour, record_id), "date": dt.date(*map(int, hour[:3]))}
            for (hour, record_id), (body, _, _) in self.snapshot.items()
        ]
        self.landed = bronze.landed_transactions(self.messages).persist()
        self.tables = {n: read_table(spark, root, n) for n in ("customers", "accounts", "merchants")}
        self.stored = {n: {r[0]: r for r in t.collect()} for n, t in self.tables.items()}

    def grouped(self, *names):
        groups = defaultdict(list)
        for r in self.records:
            groups[tuple(r[n] for n in names)].append(r)
        return groups


def rows(df):
    """The rows as tuples; comparing the sorted list also finds rows that come twice."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, want):
    assert rows(df) == sorted(want, key=repr)
