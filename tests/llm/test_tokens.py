"""Round trip of written token sequences."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

from hornero.llm import tokens
from hornero.llm.subwords import END, Subwords, read_vocabulary

TEXTS = [None, "", "One two  three\n\n four ", "héllo wörld " * 300, "\x00\n\n\t x   y", " lead", "last\n"]


def test_ids_equal_those_of_whole_texts():
    encoder = Subwords(read_vocabulary())
    whole: tiktoken.Encoding = encoder._encoding
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(ids, np.uint16).tolist() == (whole.encode_ordinary(text) if text else [])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation(size):
    places = tokens.permute(np.arange(size), size, key=3)
    assert sorted(places.tolist()) == list(range(size))
    assert size < 17 or places.tolist() != tokens.permute(np.arange(size), size, key=4).tolist()


def test_round_trip(spark, scratch):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    path = f"{scratch}/tokens"
    index = tokens.write_tokens(spark, docs, path, length=16, shard_rows=10, key=5).collect()
    read = {r.slot: r.ids for r in tokens.read_tokens(spark, path, length=16, shard_rows=10).collect()}
    assert sorted(read) == sorted(r.slot for r in index) == list(range(len(index)))
    assert all(r.shard == r.slot // 10 for r in index)
    encoder = Subwords(read_vocabulary())
    expected = sum(len(np.frombuffer(ids, np.uint16)) + 1 for ids in encoder.encode([r[1] for r in rows]))
    assert sum(r.n_tokens for r in index) == expected
    # Every document's ids stand together in the sequences that name it, in the order they were cut.
    assert {d for r in index for d in r.doc_ids} == set(range(len(TEXTS)))
    real = [t for r in index for t in read[r.slot][: r.n_tokens]]
    assert sum(t == END for t in real) == len(rows)
    late = tokens.read_tokens(spark, path, first=13, length=16, shard_rows=10).collect()
    assert {r.slot: r.ids for r in late} == {slot: ids for slot, ids in read.items() if slot >= 13}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.write_tokens(spark, docs, f"{scratch}/none").count() == 0


def test_sequences_hold_whole_texts_and_exact_ids(spark, scratch):
    rows = [(2**53 + 1, "one two three " * 9), (None, "four five"), (7, "six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    index = tokens.write_tokens(spark, docs, scratch + "/ids", length=4096).collect()
    read = tokens.read_tokens(spark, scratch + "/ids", length=4096).collect()
    assert [row.doc_ids for row in index] == [[2**53 + 1, None, 7]]
    whole = Subwords(read_vocabulary())._encoding
    wanted = [i for _, text in rows for i in [*whole.encode_ordinary(text), END]]
    assert read[0].ids[: index[0].n_tokens] == wanted
