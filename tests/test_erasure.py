"""Erasure of customers against a plain-Python reading, with stops after each write."""

import gzip
import json
import pathlib

import pytest

from paystream.operators import erasure
from paystream.plans import erasure as jobs
from paystream.plans.common import messages
from paystream.sources.tables import read_table

import brute


def named_customer(body):
    value = body.get("customer_id")
    if isinstance(value, str):
        value = value.strip()
        value = int(value) if value.isascii() and value.isdigit() else None
    return brute.typed({"customer_id": value}, "customer_id", "int")


@pytest.mark.parametrize("odd", [False, True])
def test_departed_customers_leave_only_payment_facts(spark, sf0001, odd_dir, odd):
    root = odd_dir if odd else sf0001
    owned = {}
    for account in read_table(spark, root, "accounts").collect():
        owned.setdefault(account["customer_id"], []).append(account["status"])
    stored = {r["customer_id"] for r in read_table(spark, root, "customers").collect()}
    departed = {c for c, statuses in owned.items() if c in stored and set(statuses) == {"closed"}}
    want = {}
    for (_, topic, partition, offset), body in brute.accepted([r.asDict() for r in messages(spark, root).collect()]):
        if named_customer(body) in departed:
            facts = {k: v for k, v in body.items() if k in erasure.PAYMENT_FACTS}
            want[topic, partition, offset] = (named_customer(body), json.dumps(facts, sort_keys=True))
    rows = jobs.erase_customers(spark, root).collect()
    assert {tuple(r[:3]): (r[3], json.dumps(json.loads(r[4]), sort_keys=True)) for r in rows} == want
    assert len(rows) == len(want) and (want or odd)


def _stored_text(folder):
    """All values in the files of a folder, hidden ones included, as one text per file."""
    import pyarrow.parquet as pq

    for file in pathlib.Path(folder).rglob("*"):
        if file.suffix == ".parquet":
            yield str(pq.ParquetFile(file).read().to_pylist())
        elif file.suffix == ".json":
            yield file.read_text()
        elif file.name.endswith(".json.gz"):
            yield gzip.decompress(file.read_bytes()).decode()
