"""A mix of sources with chosen weights, by repeating or leaving out whole documents.

Each source gets a target in words. Its documents start with equal expected copies, and pivotal
rounding makes them whole: of two documents with fractional copies one gains what the other loses,
measured in words, until one of them is whole. The words taken therefore stay at the target, while
each document's chance stays as it was. Blocks of documents are rounded side by side and hand on one
unfinished document each, which the next level rounds in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hornero.llm.tables import read_table
from hornero.session import checkpoint_dir

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input, and of a source's target for each of its own.
SHARE, MOST_COPIES = 1.5, 2
#: Documents rounded together in one group.
BLOCK = 2000
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, the rest is reshared."""
    shares = [most * size for size in sizes]
    open_ = [i for i, size in enumerate(sizes) if size]
    left = min(total, sum(shares))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > shares[i]]
        if not full:
            for i in open_:
                shares[i] = unit * weights[i]
            break
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def round_pairs(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> int | None:
    """Make ``chances`` 0 or 1 in place, all but one; returns that one's place, if there is one.

    The sum of size times chance doesn't change, nor does any chance's expectation.
    """
    held = None
    for i in range(len(sizes)):
        if chances[i] in (0.0, 1.0):
            continue
        if held is None:
            held = i
            continue
        ratio = sizes[held] / sizes[i]
        up = min(1 - chances[held], chances[i] / ratio)
        down = min(chances[held], (1 - chances[i]) / ratio)
        move = up if draws[i] * (up + down) < down else -down
        for place, change in ((held, move), (i, -move * ratio)):
            value = chances[place] + change
            chances[place] = round(value) if abs(value - round(value)) < 1e-9 else value
        if chances[held] in (0.0, 1.0):
            held = i if chances[i] not in (0.0, 1.0) else None
    return held


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _round_block(last: bool, seed: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: what is left unfinished at the end is then a short one.
        block = block.sort_values(["size", "id", "key"], ascending=False, ignore_index=True)
        where = [int(block[name].iloc[0]) for name in ("source_no", "block")]
        draws = np.random.default_rng([seed, last, *where]).random(len(block) + 1)
        chances = block["chance"].to_numpy(float, copy=True)
        held = round_pairs(block["size"].to_numpy(float), chances, draws)
        if held is not None and last:
            chances[held] = float(draws[-1] < chances[held])
        return block.assign(chance=chances)

    return run


def mix_copies(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc_id, key, size, source_size, target, copies.

    ``size`` counts words (null text: 0) and ``target`` is in words of the row's source. Sources are
    ordered by name, null last, and get ``weights`` in turn; no target exceeds twice its source.
    ``key`` is a hash of doc_id, source and text, which tells rows with one doc_id apart.
    Documents without words get no copy. Equal input gives an equal mix, however it is partitioned.
    Names and totals of the sources, not their documents, pass through the driver.
    """
    checkpoint_dir(spark)
    rows = docs.select(
        # Apart from a null, ids stay exact in pandas.
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
        F.col("doc_id").isNull().alias("no_id"),
        _row_key().alias("key"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    sizes = [row[1] for row in totals]
    cycle = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = share_out(sizes, cycle, share * sum(sizes), float(MOST_COPIES))
    sources = spark.createDataFrame(
        [
            (row[0], i, row[1], target, target / row[1] if row[1] else 0.0, -(-row[2] // BLOCK))
            for i, (row, target) in enumerate(zip(totals, targets))
        ],
        "_source string, source_no int, source_size long, target double, rate double, blocks long",
    )
    whole = F.floor("rate").cast("int")
    started = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id",
        "no_id",
        "key",
        "size",
        "source_no",
        F.when(F.col("size") > 0, whole).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - whole).otherwise(0.0).alias("chance"),
        F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")).alias("block"),
    )
    blocks = max((-(-row[2] // BLOCK) for row in totals), default=1)
    done, schema = [], started.schema
    while True:
        last = blocks == 1
        rounded = started.groupBy("source_no", "block").applyInPandas(_round_block(last, seed), schema).checkpoint()
        done.append(rounded.where("chance in (0, 1)"))
        if last:
            break
        blocks = -(-blocks // BLOCK)
        started = rounded.where("chance not in (0, 1)").withColumn("block", F.floor(F.col("block") / BLOCK))
    mixed = done[0]
    for level in done[1:]:
        mixed = mixed.union(level)
    return mixed.join(sources.select("source_no", "source_size", "target"), "source_no").select(
        F.when(~F.col("no_id"), F.col("id")).alias("doc_id"),
        "key",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.col("chance")).cast("long").alias("copies"),
    )


def mix_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns.

    Rows that are equal in doc_id, source and text share out the copies of all of them. Extra columns
    may have any name.
    """
    copies = mix_copies(spark, docs, weights).groupBy("key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    own = F.floor(F.col("copies") / F.col("rows")) + (nth <= F.col("copies") % F.col("rows")).cast("int")
    return (
        docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
        .join(copies, "key")
        .select("row", own.cast("int").alias("own"))
        .select("row", F.explode(F.expr("array_repeat(0, own)")))
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    copies = mix_copies(spark, read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken)
