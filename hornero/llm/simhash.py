"""Near-duplicate documents by the bits in which their SimHash fingerprints differ.

Two fingerprints are linked when at most ``max_bits`` of their 64 bits differ. Links are found by
the generalised pigeonhole principle: the bits are grouped into parts, correlated bits together,
and part *i* gets a threshold t_i. If the thresholds add up to ``max_bits - parts + 1``, two
fingerprints within ``max_bits`` lie within t_i of each other in at least one part, so probing every
part to its own threshold misses no link. A threshold of -1 leaves a part out. The number of parts
and their thresholds come from a dynamic program over estimated candidate counts.
"""

from __future__ import annotations

import uuid
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from hornero.llm.components import connected_components
from hornero.llm.tables import read_table
from hornero.llm.words import SEED, split_words
from hornero.session import checkpoint_dir

BITS = 64
#: Shingles hashed at a time, so that memory doesn't grow with a text's length.
BLOCK = 1 << 16
#: Fingerprints that share one probed value before they are linked through their neighbours instead.
CROWD = 64
#: Fingerprints read to estimate candidate counts; affects speed, never the links found.
SAMPLE = 2048


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text's word shingles; a bit is set if it is set in over half their hashes.

    Texts with fewer words than ``width`` have one shingle of all their words; texts without words
    have the fingerprint zero.
    """
    words = split_words(text)
    if not words:
        return 0
    last = max(1, len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    digest, space = xxhash.xxh64_intdigest, b" "
    for start in range(0, last, BLOCK):
        stop = min(start + BLOCK, last)
        hashes = np.fromiter(
            (digest(space.join(words[i : i + width]), SEED) for i in range(start, stop)),
            np.uint64,
            stop - start,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; ``print`` holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, width) for text in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", run("text").alias("print"))


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2.0 - 1
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(scale, scale)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < BITS // parts + (part < BITS % parts):
            best = max(free, key=lambda bit: (alike[bit, group].sum(), -bit))
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def mask_of(bits: list[int] | tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def allot_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds that add up to ``total``; ``costs[i][t + 1]`` is part i's cost at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, extra in enumerate(part, start=-1):
                option = (cost + extra, [*chosen, threshold])
                if used + threshold not in step or option < step[used + threshold]:
                    step[used + threshold] = option
        best = step
    return best[total]


def plan_probes(sample: np.ndarray, n_prints: int, max_bits: int) -> list[tuple[int, int]]:
    """Choose the parts to probe, as (mask of its bits, threshold).

    A part's cost at a threshold is the rows it probes plus the candidates expected among
    ``n_prints`` fingerprints, carried on from the sampled pairs.
    """
    if not len(sample):
        return []
    apart = sample[:, None] ^ sample[None, :]
    pairs = max(1, len(sample) * (len(sample) - 1))
    plans = []
    for parts in range(1, max_bits + 4):
        groups, costs = group_bits(sample, parts), []
        for group in groups:
            differing = np.bitwise_count(apart & np.uint64(mask_of(group)))
            cost = [0.0]
            for threshold in range(max_bits + 1):
                ball = sum(comb(len(group), k) for k in range(threshold + 1))
                seen = (int((differing <= threshold).sum()) - len(sample)) / pairs
                cost.append(n_prints * (ball + n_prints * max(seen, ball / 2.0 ** len(group)) / 2))
            costs.append(cost)
        cost, thresholds = allot_thresholds(costs, max_bits - parts + 1)
        plans.append((cost, [(mask_of(g), t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int) -> list[int]:
    """Masks that flip up to ``most`` of a part's bits, none included."""
    bits = [bit for bit in range(BITS) if mask >> bit & 1]
    return [_signed(mask_of(chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def _probed(prints: DataFrame, plan: list[tuple[int, int]], reach: bool) -> DataFrame:
    """Each fingerprint's value in every part; with ``reach``, also those within its threshold."""
    probes = F.array(
        *(
            F.struct(F.lit(part).alias("part"), F.lit(_signed(mask)).alias("mask"), F.lit(flip).alias("flip"))
            for part, (mask, threshold) in enumerate(plan)
            for flip in _flips(mask, threshold if reach else 0)
        )
    )
    return prints.select("node", "print", F.explode(probes).alias("p")).select(
        "node",
        "print",
        "p.part",
        F.col("print").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value"),
    )


def _differ(left: str, right: str):
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def link_prints(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (node, distinct print) within ``max_bits``.

    Values shared by at most ``CROWD`` fingerprints give candidate pairs, which are compared. In a
    crowd, pairs would grow with its square; there each fingerprint names the values half the
    distance away, and those that name the same one are linked through the smallest node. Both
    ways keep every connection.
    """
    n_prints = prints.count()
    every = max(1, n_prints // SAMPLE)
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).select("print").toPandas()
    plan = plan_probes(sample["print"].to_numpy(np.int64).view(np.uint64), n_prints, max_bits)
    if not plan:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b"))
    homes, probes = _probed(prints, plan, False), _probed(prints, plan, True)
    crowds = (
        homes.groupBy("part", "value").count().where(F.col("count") > CROWD)
        .select("part", "value").checkpoint()
    )
    near = homes.select(
        "part", "value", F.col("node").alias("other"), F.col("print").alias("other_print")
    )
    pairs = (
        probes.join(crowds, ["part", "value"], "left_anti")
        .join(near, ["part", "value"])
        .where((F.col("print") < F.col("other_print")) & (_differ("print", "other_print") <= max_bits))
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
    )
    crowded = probes.join(crowds, ["part", "value"], "left_semi").select("node", "print").distinct()
    return pairs.union(_link_crowd(crowded, max_bits))


def _link_crowd(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints through values half the distance away, a few rows for each."""
    whole = (1 << BITS) - 1
    half, rest = max_bits // 2, max_bits - max_bits // 2
    flips = F.array(*(F.lit(flip) for flip in _flips(whole, rest)))
    named = prints.select("node", "print", F.explode(flips).alias("flip")).select(
        "node",
        F.col("print").bitwiseXOR(F.col("flip")).alias("between"),
        (F.bit_count("flip") <= half).alias("inner"),
    )
    hubs = named.where("inner").groupBy("between").agg(F.min("node").alias("hub"))
    return named.join(hubs, "between").where("node <> hub").select("node", "hub").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, width: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` bits.
    Null, empty and blank texts share the fingerprint zero. Repeated rows stay repeated, and extra
    columns are not read.
    """
    checkpoint_dir(spark)
    rows = fingerprints(docs, width).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(spark, link_prints(spark, prints, max_bits))
    labels = (
        prints.join(components, "node", "left")
        .select("print", F.coalesce("component", "node").alias("component_id"))
        .checkpoint()
    )
    return rows.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(spark: SparkSession, docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The row of ``docs`` with the smallest doc_id of each group of near copies, all columns.

    Rows that share a doc_id or have none are told apart, so exactly one row of each group stays. ``docs``
    must give its rows in the same order each time, as a stored table does.
    """
    row = f"row_{uuid.uuid4().hex}"
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicates(spark, rows.select(F.col(row).alias("doc_id"), "text"), width, max_bits).select(
        F.col("doc_id").alias(row), "component_id"
    )
    crowded = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.join(crowded, "component_id").join(rows.select(row, "doc_id"), row)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first"))
    copies = members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row)
    return rows.join(copies, row, "left_anti").drop(row)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints differ in at most two bits."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"))
