"""Near-duplicate groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from hornero.llm import simhash

SCHEMA = "doc_id long, text string, print string"


def slow_fingerprint(text, width=3):
    words = []
    for char_run in (text or "").translate({c: " " for c in range(9, 14)}).split(" "):
        if char_run:
            words.append("".join(c.lower() if "A" <= c <= "Z" else c for c in char_run))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits):
    group = {node: node for node in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_of_odd_texts():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c a b c a b c", "Été là x y", "x" * 70_000 + " y z w"]
    assert [simhash.fingerprint(t, 3) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=500))
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text, 3) == whole == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(30)]
    texts = [None, "", " ", *base, *base[:5]]
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(40)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(0, None, "clash")]
    found = simhash.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == slow_components(prints, 2)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 64])
def test_links_miss_nothing(spark, monkeypatch, max_bits, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(12)}
    nodes = dict(enumerate(sorted(prints)))
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in nodes.items()]
    links = simhash.link_prints(spark, spark.createDataFrame(rows, "node long, print long"), max_bits).collect()
    assert all((nodes[a] ^ nodes[b]).bit_count() <= max_bits for a, b in links)
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == slow_components(nodes, max_bits)


def test_thresholds_are_cheapest():
    costs = [[0, 5, 50], [0, 9, 10], [0, 1, 2]]
    best = min(
        costs[0][a + 1] + costs[1][b + 1] + costs[2][c + 1]
        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if a + b + c == 0
    )
    cost, chosen = simhash.allot_thresholds(costs, 0)
    assert (cost, sum(chosen)) == (best, 0)


def test_empty_table_and_keep_one(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(spark, empty).count() == 0
    docs = spark.createDataFrame([(3, "a b c d", "x"), (1, "a  B c d", "y"), (2, "other words here now", None)], SCHEMA)
    kept = simhash.keep_one(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts; ids repeat, are missing or too large for a double.
    big = 9007199254740993
    rows = [(5, "one two three four"), (5, "one two three four"), (None, "one two three four"), (None, "five six seven eight"),
            (5, "a text that only shares its id"), (big, "nine ten eleven twelve"), (big + 1, "nine ten eleven twelve")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = simhash.keep_one(spark, docs).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == [
        ("a text that only shares its id", 5), ("five six seven eight", None), ("nine ten eleven twelve", big), ("one two three four", 5),
    ]
    assert {row.doc_id for row in simhash.fingerprints(docs, 3).collect()} == {5, None, big, big + 1}
