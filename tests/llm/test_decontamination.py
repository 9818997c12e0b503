"""Overlaps with benchmark items against a comparison of every alignment."""

from __future__ import annotations

import random
from itertools import combinations

from hornero.llm.decontamination import AGREE, drop_leaks, find_leaks

WORDS = [f"w{i}" for i in range(400)]


def overlaps(text, item):
    left, right = (text or "").lower().split(), (item or "").lower().split()
    if len(right) < 5:
        return False
    length = min(15, len(right))
    for i in range(len(left) - length + 1):
        for j in range(len(right) - length + 1):
            if sum(a == b for a, b in zip(left[i : i + length], right[j : j + length])) >= 0.8 * length:
                return True
    return False


def test_replaced_words_are_tolerated(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (40, 15, 22, 30, 7, 3)] + [None, ""]
    docs = [None, "", "w1", items[4].upper(), items[5]]
    for k in range(60):
        item = rng.choice(items[:4]).split()
        start = rng.randrange(len(item) - 14)
        part = item[start : start + 15]
        for place in rng.sample(range(15), rng.randrange(6)):
            part[place] = "other"
        docs.append(" ".join(rng.choices(WORDS, k=rng.randrange(20)) + part + rng.choices(WORDS, k=rng.randrange(20))))
    schema = "{} long, text string, hash string"
    left = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)] + [(3, docs[3], "x")], schema.format("doc_id"))
    right = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], schema.format("item_id"))
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, left, right).collect()}
    assert found == {(i, j) for i, d in enumerate(docs) for j, b in enumerate(items) if overlaps(d, b)}
    kept = drop_leaks(spark, left, right)
    assert kept.columns == left.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {i for i, _ in found}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(spark, docs, items).count() == 0
    assert drop_leaks(spark, docs, items).count() == 1
    assert find_leaks(spark, docs.where("false"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_short_items_with_replaced_words(spark):
    # Made-up items of 5 to 14 words; every choice of words that leaves 80% of them is replaced in a document.
    items, docs = [], []
    for size in range(5, 15):
        words = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        lost = int(size * (1 - AGREE) + 1e-9)
        for places in combinations(range(size), lost):
            changed = ["other" if i in places else word for i, word in enumerate(words)]
            docs.append((size * 1000 + len(docs), " ".join(["before", *changed, "after"])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(spark, frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {row.doc_id for row in found} == {doc_id for doc_id, _ in docs}
