"""The prefix tree of conversations against a brute-force version."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from paystream.llm import conversation_tree
from paystream.llm.conversation_tree import numbered, shared_openings

# invented chat turns
RNG = random.Random(5)
TURNS = [("user", "Hi"), ("assistant", "Héllo"), ("user", ""), ("", "Hi"), ("userH", "i")]


def plain_tree(talks):
    members = collections.defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv_id)
    children = collections.Counter(talk[:-1] for talk in members if talk)
    leaves, saved = collections.Counter(), collections.Counter()
    for talk in members:
        for depth in range(len(talk) + 1):
            saved[talk[:depth]] += (len(members[talk]) - 1) * len(talk[-1][1].encode()) if talk else 0
            leaves[talk[:depth]] += not children[talk]
    digest = lambda talk: hashlib.sha256(",".join(str(c) for c in sorted(members[talk]) if talks[c] == talk).encode()).hexdigest()
    return {
        (min(ids), len(talk), min(members[talk[:-1]]) if talk else None, len(ids), children[talk], leaves[talk], saved[talk], digest(talk))
        for talk, ids in members.items()
    }


@pytest.mark.parametrize("together", [10_000, 2])
def test_tree_equals_plain_one(spark, monkeypatch, together):
    """Also with long conversations spread over tasks."""
    monkeypatch.setattr(conversation_tree, "TURNS_TOGETHER", together)
    talks = {c: tuple(RNG.choices(TURNS, k=RNG.choice([0, 1, 2, 3, 9]))) for c in range(-5, 60)}
    talks |= {c: talks[20] for c in range(100, 130)}
    rows = [(c, turn, *said) for c, talk in talks.items() for turn, said in enumerate(talk)]
    RNG.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"depth": F.lit("x"), "a": F.lit(1)})
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = [tuple(row) for row in shared_openings(spark, numbered(turns), everyone).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(talks)


def test_odd_turns(spark):
    """Null turns come first, null texts are empty, equal numbers go by role and text, and rows may repeat."""
    rows = [(1, 0, "b", "x"), (1, None, None, None), (1, 0, "a", "y"), (1, 0, "a", "y"), (None, 0, "a", "lost"), (2, 5, "a", "z")]
    found = numbered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in found] == [(1, 1, "", ""), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x"), (2, 1, "a", "z")]


def test_no_conversation(spark):
    assert shared_openings(spark, numbered(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
