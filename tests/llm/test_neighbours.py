"""Neighbour search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hornero.llm import neighbours


def exact(rows, most):
    found = {}
    for query, vector in rows:
        scored = [(-float(np.dot(vector, other)), i) for i, other in rows if i != query]
        found[query] = [i for _, i in sorted(scored)[:most]]
    return found


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[:400] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    hits = neighbours.nearest(spark, table, F.col("vec_id") % 20 == 0).collect()
    wide = vectors.astype(float)
    by_query = {}
    for hit in hits:
        assert abs(hit.score - wide[hit.query_id] @ wide[hit.vec_id]) < 1e-9 and hit.vec_id != hit.query_id
        by_query.setdefault(hit.query_id, []).append(hit)
    assert set(by_query) == set(range(0, 3000, 20))
    right = 0
    for query, own in by_query.items():
        own.sort(key=lambda hit: hit["rank"])
        assert [hit["rank"] for hit in own] == list(range(1, 21))
        assert [(-hit.score, hit.vec_id) for hit in own] == sorted((-hit.score, hit.vec_id) for hit in own)
        scores = wide @ wide[query]
        scores[query] = -np.inf
        right += len({hit.vec_id for hit in own} & set(np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20].tolist()))
    assert right / (20 * len(by_query)) > 0.9


def test_searches_go_on_until_nothing_is_new(spark):
    neighbours.checkpoint_dir(spark)
    turns = np.arange(12) / 12
    codes = neighbours.encode(np.column_stack([np.cos(turns), np.sin(turns)]), 1.0)
    nodes = spark.createDataFrame(list(enumerate(map(bytearray, codes))), "node long, code binary")
    chain = spark.createDataFrame([(i, [i + 1]) for i in range(11)], "node long, near array<long>")
    found = neighbours.search_graph(nodes, chain, nodes.where("node = 0").select("node")).collect()
    assert [sorted(row.pool) for row in found] == [list(range(12))]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (40, None), (60, [0.0, 0.0]),
            (80, [None, 1.0]), (100, [float("nan"), 1.0]), (120, [float("inf"), 1.0]), (140, []), (160, [-1.0, 0.5])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, score string")
    hits = neighbours.nearest(spark, table, F.col("vec_id") % 20 == 0).collect()
    usable = [(i, v) for i, v in rows if i in (0, 20, 3, 4, 160)]
    found = {i: [h.vec_id for h in sorted((h for h in hits if h.query_id == i), key=lambda h: h["rank"])] for i, _ in usable}
    expected = exact(usable, 20)
    assert found == {i: expected[i] if i % 20 == 0 else [] for i, _ in usable}
    assert {h.query_id for h in hits} == {0, 20, 160}


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.nearest(spark, spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert neighbours.nearest(spark, spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).count() == 0


def test_one_very_long_vector_and_repeated_rows(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 16))
    vectors[7] *= 300
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[40], rows[40], rows[41]], "vec_id long, embedding array<double>")
    hits = neighbours.nearest(spark, table, F.col("vec_id") % 20 == 0).collect()
    by_query = {}
    for hit in hits:
        by_query.setdefault(hit.query_id, []).append(hit.vec_id)
    assert {query: len(found) for query, found in by_query.items()} == {i: 60 if i == 40 else 20 for i in range(0, 1500, 20)}
    expected = {query: set(np.argsort(-np.where(np.arange(1500) == query, -np.inf, vectors @ vectors[query]))[:20]) for query in by_query}
    assert np.mean([len(expected[query] & set(found)) / 20 for query, found in by_query.items()]) > 0.9
