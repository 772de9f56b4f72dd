"""Groups and whitening of embeddings against brute-force versions on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm.bidiagonal import principal_directions
from paystream.llm.embedding_groups import near_embeddings
from paystream.llm.small_world import SmallWorld
from paystream.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>"
ODD = [(9001, None), (9002, [0.0] * 12), (9003, [None] + [1.0] * 11), (9004, [float("nan")] * 12), (9005, [float("inf")] * 12), (9006, [])]


def clustered(rng, rows, size):
    """Dense, loose and lone vectors, some of them repeated."""
    centres = rng.normal(size=(9, size))
    near = centres[rng.integers(0, 9, rows)] + rng.normal(size=(rows, size)) * rng.choice([0.05, 0.3, 0.5], size=(rows, 1))
    return np.vstack([near, near[:20], rng.normal(size=(60, size))])


@pytest.mark.parametrize(("min_cosine", "shard_rows"), [(0.9, 1000), (0.75, 60)])
def test_links_and_groups(spark, min_cosine, shard_rows):
    vectors = clustered(np.random.default_rng(4), 600, 12)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= min_cosine
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group, len(unit)).min(axis=1)
    rows = [(i * 3, v) for i, v in enumerate(vectors.tolist())] + ODD + [(9007, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit("x"), "component": F.lit(1), "shard": F.lit(None)})
    found = {r.vec_id: r for r in near_embeddings(spark, docs, min_cosine, shard_rows, 2).collect()}
    assert len(found) == len(rows)
    links = sum(found[i * 3].n_links for i in range(len(unit)))
    assert 0.99 * (near.sum() - len(unit)) <= links <= near.sum() - len(unit)
    assert all(found[i * 3].n_links <= near[i].sum() - 1 for i in range(len(unit)))
    assert np.mean([found[i * 3].component_id == group[i] * 3 for i in range(len(unit))]) > 0.99
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in rows[-7:])


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, [1.0, 0.0]), (7, [1.0, 0.01]), (7, [1.0, 0.01]), (None, [0.0, 1.0]), (8, [2.0, 0.0])]
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_embeddings(spark, spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 0, 0, True), (0, 3, 7, False), (7, 3, 7, True), (7, 3, 7, True), (8, 3, 7, False)]


def test_graph_finds_neighbours_in_all_layers():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = SmallWorld(32)
    for at in range(0, 3000, 700):
        graph.add(vectors[at : at + 700])
    ids, near = graph.search(vectors, 32)
    nearest = np.argsort(-(vectors @ vectors.T), axis=1)[:, :5]
    assert len(graph.layers) == 3
    assert np.mean((ids[:, None, :] == nearest[:, :, None]).any(axis=2)) > 0.9
    assert np.allclose(near, np.einsum("ijk,ik->ij", vectors[ids], vectors), atol=1e-5)


@pytest.mark.parametrize("kind", ["plain", "graded", "ties", "few rows", "constant columns"])
def test_directions(kind):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(3 if kind == "few rows" else 90, 12))
    rows *= {"graded": np.logspace(0, -7, 12), "constant columns": np.array([1, 0] * 6)}.get(kind, 1)
    rows = np.kron(np.eye(4), np.ones((3, 3))) if kind == "ties" else rows
    r = np.linalg.qr(rows, mode="r")
    values, found = principal_directions(np.vstack([r, np.zeros((12 - len(r), 12))]), 12)
    gram = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(gram)[::-1], atol=1e-12 * values[0])
    assert np.allclose(gram @ found, found * values, atol=1e-12 * values[0])
    assert np.allclose(found.T @ found, np.eye(12), atol=1e-12)


def test_whitening(spark):
    rng = np.random.default_rng(8)
    vectors = np.vstack([rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)), np.zeros((5, 6))])
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    docs = spark.createDataFrame(rows + [r for r in ODD if r[1] != [0.0] * 12], SCHEMA).withColumn("x", F.lit(0))
    found = whiten(spark, docs).orderBy("vec_id", "component").toPandas()
    x = np.floor(vectors * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, centred = len(distinct), distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    plain = (x - distinct.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    whitened = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * plain).sum(axis=0)), plain, atol=1e-9)
    assert found.deviation.tolist() == [int(d) for d in ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1) for _ in range(4)]
    assert np.allclose(found.explained[:4], values[:1:-1] / values.sum())
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    """One distinct vector has no directions; other lengths are whitened apart."""
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0]), (None, [2.0])]
    found = whiten(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in found) == [(0, 1, 2, 1.0), (3, 1, 2, 1.0)]
    assert whiten(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_embeddings(spark, spark.createDataFrame([], SCHEMA)).count() == 0
