"""Embedding operators against brute force over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import embedding_dedup, neighbours


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 20))
    rows = np.repeat(centres, 10, axis=0) + random.normal(size=(600, 20)) * random.choice([0.0, 0.1, 0.5], (600, 1))
    return rows.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def table(spark, vectors):
    # Also vectors that have no direction, and a clashing column name.
    odd = [(900, None), (901, [0.0] * 20), (902, [1.0, None] + [0.0] * 18), (903, [float("nan")] * 20), (904, [1.0])]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(i, v, 1) for i, v in odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")


@pytest.mark.parametrize("part_rows", [4096, 7])
def test_links_and_groups_equal_all_pairs(table, vectors, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", part_rows)
    found = embedding_dedup.embedding_components(table, least_cosine=0.95).toPandas().set_index("id")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(600)
    for _ in range(20):
        group = np.where(linked, group, 600).min(1)
    assert (found.n_links.reindex(range(600)) == linked.sum(1) - 1).mean() > 0.995
    assert (found.component_id.reindex(range(600)) == group).mean() > 0.995
    assert all(found.n_links[i] == 0 and found.component_id[i] == i for i in range(900, 905))
    assert embedding_dedup.embedding_components(table.limit(0)).count() == 0


def test_neighbours_are_found_with_high_recall(table, vectors):
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and (np.diff(own.score) <= 0).all()
        assert np.allclose(own.score, scores[own.id])
        hits += len(set(own.id) & set(np.argsort(-scores, kind="stable")[:10]))
    assert hits >= 0.9 * 300 and set(found.query_id) == set(range(0, 600, 20))
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_all_its_neighbours_in_a_small_clustered_table(spark):
    random = np.random.default_rng(8)
    rows = np.repeat(random.normal(size=(12, 16)), 5, axis=0) + random.normal(size=(60, 16)) * 0.01
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.lit(True), k=20).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == 60
    assert neighbours.nearest_neighbours(df.limit(7), F.lit(True), k=20).count() == 7 * 6


def test_vectors_of_other_lengths_do_not_hide_the_usual_ones(spark):
    # One overlong row and two short ones among the usual vectors, each of which has a copy.
    random = np.random.default_rng(6)
    usual = [random.normal(size=8).tolist() for _ in range(30)] * 2
    rows = list(enumerate([*usual, [1.0] * 40_000, [1.0, 2.0], [2.0, 4.0]]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = {r.id: (r.n_links, r.component_id) for r in embedding_dedup.embedding_components(df, least_cosine=0.99).collect()}
    assert links == {**{i: (1, i % 30) for i in range(60)}, 60: (0, 60), 61: (1, 61), 62: (1, 61)}
    found = neighbours.nearest_neighbours(df, F.lit(True), k=1).toPandas()
    assert sorted(found.query_id) == [*range(60), 61, 62]
    assert dict(zip(found.query_id, found.id))[61] == 62 and found[found.query_id < 60].id.max() < 60
