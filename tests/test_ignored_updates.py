"""Batch rows that would change a stored dimension row, against a plain-Python comparison."""

import pytest

from paystream.plans import dimensions as jobs
from paystream.schemas import DIMENSIONS


@pytest.mark.parametrize("odd", [False, True])
def test_ignored_updates(spark, sf0001, odd_dir, odd):
    root = odd_dir if odd else sf0001
    want = {}
    for name, batch in jobs.batch_tables(spark, root).items():
        key, columns, _ = DIMENSIONS[name]
        stored = {r[key]: r for r in jobs.stored_tables(spark, root)[name].collect()}
        for row in batch.collect():
            if row[key] in stored:
                changed = [c for c in columns if row[c] != stored[row[key]][c]]
                if changed:
                    want[name, row["batch_id"], row["batch_row"]] = (row[key], changed)
    rows = jobs.ignored_dimension_updates(spark, root).collect()
    assert {tuple(r[:3]): (r[3], r[4]) for r in rows} == want and len(rows) == len(want)
