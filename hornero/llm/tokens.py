"""Token ids written in training order, as shards of records of one length.

A keyed Feistel network is a permutation of numbers that needs no table: it gives every sequence its
place in the training order, wherever that is computed. Places beyond the last sequence are permuted
again until they fall inside. Shard *i* holds the places from ``i * shard_rows`` on, in order, so a
reader finds any place by arithmetic and can go on where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from hornero.llm.subwords import END, read_vocabulary, subwords
from hornero.llm.tables import read_table, small_batches
from hornero.session import scratch_path

#: Tokens of a sequence and sequences of a shard (32 MB).
LENGTH, SHARD_ROWS = 1024, 16384
ROUNDS = 6
#: Texts encoded at a time.
SLICE = 500
#: Texts read to learn which ids are frequent.
COMMON_TEXTS = 500


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Keyed permutation of 0 .. size-1, for many places at once."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, (ROUNDS, 2), np.uint64) | np.uint64(1)
    result = places.astype(np.uint64)
    outside = np.ones(len(result), bool)
    while outside.any():
        left, right = result[outside] >> half, result[outside] & low
        for add, factor in keys:
            mixed = (right + add) * factor
            mixed ^= mixed >> np.uint64(32)
            mixed *= factor
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        result[outside] = left << half | right
        outside = result >= size
    return result.astype(np.int64)


def order_ids(docs: DataFrame, vocabulary) -> np.ndarray:
    """All 16-bit ids, those frequent in the first texts of ``docs`` first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.frombuffer(b"".join(subwords(vocabulary.value).encode(batch["text"].tolist())), np.uint16)
            found, often = np.unique(ids, return_counts=True)
            yield pd.DataFrame({"id": found.astype(np.int64), "n": often})

    table = docs.select("text").limit(COMMON_TEXTS).mapInPandas(run, "id long, n long").toPandas()
    counts = np.bincount(table["id"].to_numpy(np.int64), table["n"].to_numpy(float), 1 << 16)
    return np.argsort(-counts, kind="stable").astype(np.uint16)


def shrink_record(record: bytes, ranks: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress ids as their frequency ranks, low and high bytes apart: most high bytes are 0."""
    return compressor.compress(ranks[np.frombuffer(record, np.uint16)].view(np.uint8).reshape(-1, 2).T.tobytes())


def expand_record(packed: bytes, order: np.ndarray, expander: zstandard.ZstdDecompressor) -> bytes:
    halves = np.frombuffer(expander.decompress(packed), np.uint8).reshape(2, -1)
    return order[np.ascontiguousarray(halves.T).view(np.uint16)[:, 0]].tobytes()


def _pack(vocabulary, order: np.ndarray, length: int):
    """Join the ids of a task's documents, each with its end mark, and cut them into sequences."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = np.argsort(order).astype(np.uint16)
        encoder, shrink = subwords(vocabulary.value), partial(shrink_record, ranks=ranks, compressor=zstandard.ZstdCompressor(3))
        part, nth, end = TaskContext.get().partitionId(), 0, END.to_bytes(2, "little")
        held, owners = b"", []
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                piece = batch.iloc[start : start + SLICE]
                rows = []
                doc_ids = [None if doc_id is None else int(doc_id) for doc_id in piece["doc_id"]]
                for doc_id, ids in zip(doc_ids, encoder.encode(piece["text"].tolist())):
                    owners.append(doc_id)
                    whole, first = held + ids + end, 0
                    while len(whole) - first >= 2 * length:
                        rows.append((part, nth, owners, length, shrink(whole[first : first + 2 * length])))
                        first, nth = first + 2 * length, nth + 1
                        owners = [doc_id] if first < len(whole) else []
                    held = whole[first:]
                if rows:
                    yield pd.DataFrame(rows, columns=["part", "nth", "doc_ids", "n_tokens", "record"])
        if held:
            record = shrink(held + end * (length - len(held) // 2))
            yield pd.DataFrame(
                {"part": [part], "nth": [nth], "doc_ids": [owners], "n_tokens": [len(held) // 2], "record": [record]}
            )

    return run


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    vocabulary: bytes | None = None,
    length: int = LENGTH,
    shard_rows: int = SHARD_ROWS,
    key: int = 0,
) -> DataFrame:
    """Write all of ``docs`` as token sequences under ``path`` and return where each one is.

    Result: slot (place in the training order, from 0), shard, doc_ids (whose text the sequence
    holds) and n_tokens. Every document's ids end with ``END``, also those of a null or empty text;
    repeated rows are written as often as they occur. A task's last sequence is filled up with
    ``END``. An empty table gives no shard. ``path`` must be a new folder on storage that the
    whole cluster shares; each record takes ``2 * length + 1`` bytes, the last a line end.
    """
    packed = path.rstrip("/") + ".sequences"
    held = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    # A few texts tell which ids are frequent. That only affects how small the records in between are.
    order = order_ids(docs, held)
    with small_batches(spark):
        # As text, ids stay exact beside a null.
        docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
            _pack(held, order, length), "part int, nth long, doc_ids array<long>, n_tokens long, record binary"
        ).write.option("compression", "zstd").parquet(packed)
    sequences = spark.read.parquet(packed)
    parts = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()
    total = int(parts["n"].sum())
    offsets = dict(zip(parts["part"], (parts["n"].cumsum() - parts["n"])))

    @F.pandas_udf("long")
    def place(part: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(permute((part.map(offsets) + nth).to_numpy(np.int64), total, key))

    @F.pandas_udf("binary")
    def expand(records: pd.Series) -> pd.Series:
        return records.map(partial(expand_record, order=order, expander=zstandard.ZstdDecompressor()))

    placed = sequences.withColumn("slot", place("part", "nth")).withColumn(
        "shard", F.floor(F.col("slot") / shard_rows)
    )
    (
        placed.select("shard", "slot", "record")
        .repartitionById(max(1, -(-total // shard_rows)), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", expand("record").cast("string").alias("value"))
        .write.partitionBy("shard")
        .text(path)
    )
    return placed.select("slot", "shard", "doc_ids", "n_tokens")


def read_tokens(
    spark: SparkSession, path: str, first: int = 0, length: int = LENGTH, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(slot, ids) of the written sequences from place ``first`` on, one task for each shard."""
    stride = 2 * length + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                skip = max(0, first - shard * shard_rows)
                records = np.frombuffer(content, np.uint8).reshape(-1, stride)[skip:, :-1]
                ids = np.ascontiguousarray(records).view(np.uint16).astype(np.int32)
                slots = shard * shard_rows + skip + np.arange(len(ids))
                yield pd.DataFrame({"slot": slots, "ids": list(ids)})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    wanted = files.where(F.col("shard") >= first // shard_rows).select("shard", "content")
    return wanted.mapInPandas(run, "slot long, ids array<int>")


def tokenize_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new folder beside the checkpoints and tell where each sequence is."""
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    return write_tokens(spark, docs, path).withColumn("path", F.lit(path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document in training order."""
    return tokenize_documents(spark, read_table(spark, data_dir, "documents"))
