"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hornero.llm import search
from hornero.llm.tables import read_table

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, most=10):
    counts = [(doc_id, Counter(TERMS.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    filled = sum(bool(found) for _, found in counts)
    total = sum(sum(found.values()) for _, found in counts)
    holding = Counter(term for _, found in counts for term in found)
    wanted: dict = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(TERMS.findall((text or "").translate(LOWER)))
    rows = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, found in counts:
            score = 0
            for term in terms & found.keys():
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                norm = 10 + (90 * sum(found.values()) * filled) // total
                score += weight * ((1_000_000_000 * found[term]) // (1000 * found[term] + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:most], start=1):
            rows.append((item_id, rank, doc_id, -score))
    return sorted(rows)


def found_rows(df):
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, df.collect()))


def test_equals_a_full_comparison(spark, small):
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    items = read_table(spark, small, "benchmark").select("item_id", "text")
    expected = plain_search([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert found_rows(search.benchmark_search(spark, small)) == expected


def test_several_blocks_of_items_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS", 2)
    rng = random.Random(3)
    # Made-up texts from a few words, with nulls, blanks, repeats and a very long one.
    vocabulary = ["Ärger", "x1", "und", "The", "don't", "a_b", "été", "zwei-drei"]
    docs = [(i // 2 if i % 7 else None, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, " \n"), (903, "x1 " * 100_000), (1 << 60, "x1"), ((1 << 60) + 1, "x1")]
    items = [(1, "THE x1"), (2, "und été Ärger"), (2, "und zwei"), (3, None), (None, "und"), (4, "unknown"), (5, "T drei")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    wanted = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1))
    extra = frame.withColumn("rank", F.lit("x")).withColumn("terms", F.lit("y"))
    assert found_rows(search.search_documents(spark, extra, wanted, 4)) == plain_search(docs, items, 4)
    assert search.search_documents(spark, extra.where("doc_id < 0"), wanted).count() == 0
    assert search.search_documents(spark, extra, wanted.where("item_id < 0")).count() == 0


def test_bounds_leave_out_most_pairs_of_unlike_groups():
    rng = np.random.default_rng(5)
    items = np.kron(np.eye(4), np.ones((16, 50))) * rng.integers(1, 9, (64, 200)).astype(float)
    searcher = search.Searcher(items, 3)
    docs = np.kron(np.eye(4), np.ones((500, 50))) * rng.integers(0, 9, (2000, 200))
    order = rng.permutation(len(docs))
    for part in np.array_split(order, 5):
        searcher.add(docs[part], part)
    # A quarter of all pairs share a term and have to be compared.
    assert searcher.compared < 0.4 * len(items) * len(docs)
    exact = items @ docs.T
    for row in range(len(items)):
        best = np.lexsort((np.arange(len(docs)), -exact[row]))[:3]
        assert list(searcher.ids[row]) == list(best)
