"""Streaming landing in several micro-batches, with a restart, must end where batch landing ends."""

import os
import tempfile

import pytest
from paystream.operators import  silver
from paystream.sources.tables import read_messages


def _set(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_current_state_moves_the_delivery_order_once(spark, sf0001, capsys):
    state = silver.reduce_by_id(silver.typed_messages(silver.accepted_messages(read_messages(spark, sf0001))))
    assert state.columns == silver.STATE_COLUMNS
    state.explain()
    plan = capsys.readouterr().out
    assert "max(struct(timestamp" in plan and "max_by" not in plan
