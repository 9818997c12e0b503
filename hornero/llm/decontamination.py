"""Documents that contain benchmark text, also where some of its words were replaced.

Fixed masks choose the words that count in a window and ignore the others, so a replaced word breaks
only the hashes that look at it. Hashes shared by a document and a benchmark item point to places
where both may agree; the words around each such place are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from hornero.llm.bitmap import fill_bitmap, in_bitmap
from hornero.llm.tables import read_table
from hornero.llm.words import hash_words, split_words

#: Words compared at each position of a window (1) or ignored (0). The first four together hit every
#: stretch of 15 words with up to three replaced; the last finds items too short for them.
MASKS = ("1101111", "11100010011", "11000101011", "100101010011", "11111")
#: More masks for items of fewer than ``SHORT`` words, which need not hold any of the others unbroken.
SHORT, SHORT_MASKS = 11, ("111", "11011")
#: Two texts overlap where ``AGREE`` in ``STRETCH`` words in a row are the same.
STRETCH, AGREE = 15, 0.8
#: Items with fewer words can't prove a leak.
LEAST_WORDS = 5
_BEFORE, _AROUND = STRETCH - 1, STRETCH - 1 + max(map(len, MASKS)) + STRETCH - 1
_FACTORS = dict(zip(
    MASKS + SHORT_MASKS,
    np.random.default_rng(7).integers(1, 1 << 63, (len(MASKS + SHORT_MASKS), 12), np.uint64) | np.uint64(1),
))


def hash_windows(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[np.ndarray]:
    """For each mask, a hash of every window's chosen words; windows lie within the text."""
    for mask in masks:
        factors = _FACTORS[mask]
        windows = len(words) - len(mask) + 1
        if windows < 1:
            yield np.empty(0, np.uint64)
            continue
        total = np.full(windows, factors[0], np.uint64)
        for offset, chosen in enumerate(mask):
            if chosen == "1":
                total += words[offset : offset + windows] * factors[offset]
        total ^= total >> np.uint64(31)
        total *= factors[1]
        yield total ^ total >> np.uint64(29)


def _windows(rows: DataFrame, key: str, bitmap: np.ndarray | None, least: int, pad: int, short: bool) -> DataFrame:
    """(key, hash, around, n_words) of windows whose hash the bitmap holds.

    Without a bitmap, rows are items: all their windows count, and short ones use more masks. With one,
    ``short`` tells whether these masks are needed.

    ``around`` has 32-bit hashes of the words near the window, ``pad`` beyond the text's ends.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, hashes, near, sizes = [], [np.empty(0, np.uint64)], [], []
            for row, text in zip(batch[key], batch["text"]):
                words = hash_words(split_words(text))
                if len(words) < least:
                    continue
                padded = np.full(len(words) + 2 * _AROUND, pad, np.uint32)
                padded[_BEFORE : _BEFORE + len(words)] = words.astype(np.uint32) | np.uint32(2)
                more = len(words) < SHORT if bitmap is None else short
                for found in hash_windows(words, MASKS + SHORT_MASKS if more else MASKS):
                    places = np.arange(len(found))
                    if bitmap is not None:
                        places = np.flatnonzero(in_bitmap(bitmap, found))
                    keys += [row] * len(places)
                    sizes += [len(words)] * len(places)
                    hashes.append(found[places])
                    near += [padded[place : place + _AROUND].tobytes() for place in places]
            if not keys:
                continue
            yield pd.DataFrame(
                {"key": keys, "hash": np.concatenate(hashes).view(np.int64), "around": near, "n_words": sizes}
            ).astype({"key": "int64", "n_words": "int64"})

    return rows.select(key, "text").where(F.col(key).isNotNull()).mapInPandas(
        run, "key long, hash long, around binary, n_words long"
    )


def _agreement(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep hits around which enough words of a stretch agree, place by place."""
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch[side]), np.uint32).reshape(-1, _AROUND)
            for side in ("around", "item_around")
        )
        sums = np.pad((left == right).cumsum(axis=1), ((0, 0), (1, 0)))
        most = (sums[:, STRETCH:] - sums[:, :-STRETCH]).max(axis=1)
        length = np.minimum(batch["item_words"].to_numpy(), STRETCH)
        found = pd.DataFrame(
            {"doc_id": batch["doc_id"], "item_id": batch["item_id"], "agreeing_words": most.astype(np.int64)}
        )
        yield found[most >= AGREE * length]


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, agreeing_words) of documents and the benchmark items they overlap.

    An overlap is a stretch of 15 words, or a shorter item's whole text, of which at least 80%
    agree in order; ``agreeing_words`` is the most found in one stretch. Letter case (A-Z) and
    white space don't count. Rows with a null id or text, and items of fewer than five words, take
    no part; repeated rows give one pair.
    """
    items = _windows(benchmark, "item_id", None, LEAST_WORDS, 1, True).select(
        F.col("key").alias("item_id"),
        "hash",
        F.col("around").alias("item_around"),
        F.col("n_words").alias("item_words"),
    ).distinct()
    any_short = not items.where(F.col("item_words") < SHORT).isEmpty()
    hits = _windows(docs, "doc_id", fill_bitmap(items), LEAST_WORDS, 0, any_short)
    return (
        hits.select(F.col("key").alias("doc_id"), "hash", "around")
        .join(items, "hash")
        .select("doc_id", "item_id", "around", "item_around", "item_words")
        .mapInPandas(_agreement, "doc_id long, item_id long, agreeing_words long")
        .groupBy("doc_id", "item_id")
        .agg(F.max("agreeing_words").alias("agreeing_words"))
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that overlap no benchmark item."""
    leaks = find_leaks(spark, docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains text of a benchmark item, with the item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(spark, *tables)
