"""Mixing against exact totals and the promises made for each document."""

from __future__ import annotations

import random

import numpy as np

from hornero.llm import mixing


def documents(spark, n=600):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["b", "b", "b", "a", "Z", "", None]), "x") for i in range(n)]
    rows += [(n, None, "a", "x"), (n + 1, " \t", "b", "x"), (n + 2, "", "blank", "x"), (5, "one two", "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_shares_stop_at_the_most_and_reshare_the_rest():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 300, 2.0) == [20, 280 / 3, 560 / 3]
    assert mixing.share_out([0, 4], [3, 1], 6, 2.0) == [0, 6]
    assert mixing.share_out([], [], 0, 2.0) == []


def test_rounding_keeps_the_sum_and_each_chance():
    sizes = np.array([5.0, 3, 8, 1, 2])
    start, seen = np.array([0.3, 0.3, 0.5, 0.3, 0.0]), np.zeros(5)
    rng = np.random.default_rng(0)
    for _ in range(4000):
        chances = start.copy()
        held = mixing.round_pairs(sizes, chances, rng.random(5))
        assert abs((sizes * (chances - start)).sum()) < 1e-6
        assert all(c in (0, 1) for i, c in enumerate(chances) if i != held)
        seen += chances
    assert np.abs(seen / 4000 - start).max() < 0.03


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 20)
    docs = documents(spark)
    rows = mixing.mix_copies(spark, docs).collect()
    again = mixing.mix_copies(spark, docs.repartition(5)).collect()
    assert sorted(rows) == sorted(again) and len(rows) == docs.count()
    by_source = {}
    for row in rows:
        assert 0 <= row.copies <= 2 and (row["size"] or not row.copies)
        by_source.setdefault((row.source_size, row.target), []).append(row)
    for (size, target), own in by_source.items():
        assert sum(r["size"] for r in own) == size
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= 60
    total = sum(size for size, _ in by_source)
    assert abs(sum(target for _, target in by_source) - 1.5 * total) < 1e-6 * total


def test_documents_repeat_as_often_as_counted(spark):
    docs = documents(spark, 80)
    wanted = {}
    for row in mixing.mix_copies(spark, docs).collect():
        wanted[row.doc_id] = wanted.get(row.doc_id, 0) + row.copies
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {doc_id: n for doc_id, n in wanted.items() if n}


def test_empty_table(spark):
    assert mixing.mix_documents(spark, documents(spark).where("false")).count() == 0


def test_rows_with_one_id_keep_their_own_copies_and_columns(spark):
    big = 2**53 + 1
    rows = [(big, "one two three", "a", 1, 2), (big, "four", "b", 3, 4), (None, "five six", "a", 5, 6), (None, "x " * 9, "b", 7, 8)]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, source string, _copies int, key int")
    copies = mixing.mix_copies(spark, docs).collect()
    wanted, found = {}, {}
    for row in copies:
        wanted[row.doc_id, row["size"]] = wanted.get((row.doc_id, row["size"]), 0) + row.copies
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        assert tuple(row) in rows
        found[row.doc_id, len(row.text.split())] = found.get((row.doc_id, len(row.text.split())), 0) + 1
    assert found == {name: n for name, n in wanted.items() if n}
