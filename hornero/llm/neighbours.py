"""Nearest vectors by inner product, through a graph of neighbours.

NN-descent starts from neighbours found in blocks of vectors on the same sides of random planes. In
each round, the neighbours of a vector meet there and are compared with each other, because a
neighbour of a neighbour is likely to be a neighbour too. Searches then walk the finished graph: they look at the neighbours of the best vectors
found so far until none of them is new. Equal vectors share one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hornero.llm.tables import read_table
from hornero.session import checkpoint_dir

#: Neighbours of a node, and links that lead a node's neighbours together from the other side.
DEGREE, BACK = 24, 24
#: Rounds go on while more than this share of the graph's links is new.
FEW = 0.01
#: Vectors compared with each other at the start, and how often they are dealt into such blocks.
#: With one deal only, neighbours would never lead out of a block.
BLOCK, DEALS = 512, 20
#: Best nodes that a search remembers in a graph of up to so many nodes; it grows with the fourth root.
POOL, POOL_NODES = 240, 20_000
#: Nodes that a search extends at a time.
STEP = 48
_GRAPH = "node long, near array<long>, sims array<float>, fresh array<boolean>"


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def encode(vectors: np.ndarray, radius: float) -> list[bytes]:
    """One byte for each component, their scale, and a gap.

    A component is thought to be added that brings every vector to the length ``radius``: between
    vectors of one length, largest inner product and smallest distance mean the same. The gap is what
    that component lacks to ``radius``. It is small for most vectors, however long the longest is.
    """
    squares = (vectors**2).sum(axis=1)
    gaps = squares / (radius + np.sqrt(np.maximum(radius**2 - squares, 0)))
    scale = (np.abs(vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(vectors / np.maximum(scale, 1e-38)[:, None]).clip(-127, 127).astype(np.int8)
    return [s.tobytes() + g.tobytes() + c.tobytes() for s, g, c in zip(scale, gaps.astype(np.float32), codes)]


def decode(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and their gaps."""
    raw = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    scales, gaps = np.ascontiguousarray(raw[:, :8]).view(np.float32).T
    return raw[:, 8:].astype(np.float32) * scales[:, None], gaps


def closeness(codes: list[bytes]) -> np.ndarray:
    """Squared distances of all pairs, added component included, as negative numbers; never with itself."""
    vectors, gaps = decode(codes)
    squares = (vectors**2).sum(axis=1)
    sims = 2 * (vectors @ vectors.T) - squares[:, None] - squares - (gaps[:, None] - gaps) ** 2
    np.fill_diagonal(sims, -np.inf)
    return sims


def _best(nodes: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
    """Places of the most similar distinct nodes, best first."""
    order = np.lexsort((nodes, -sims))
    _, first = np.unique(nodes[order], return_index=True)
    return order[np.sort(first)[:most]]


def _start(codes: DataFrame, blocks: int, degree: int) -> DataFrame:
    """A first graph: the nearest within blocks, for each deal by other random planes."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        nodes, sims = block["node"].to_numpy(), closeness(block["code"].tolist())
        most = min(degree, len(nodes) - 1)
        order = np.argpartition(-sims, max(0, most - 1), axis=1)[:, :most]
        near, best = nodes[order], np.take_along_axis(sims, order, axis=1)
        fresh = [np.ones(len(row), bool) for row in near]
        return pd.DataFrame({"node": nodes, "near": list(near), "sims": list(best), "fresh": fresh})

    deals = DEALS if blocks > 1 else 1

    @F.pandas_udf("array<long>")
    def sides(codes: pd.Series) -> pd.Series:
        vectors, _ = decode(codes.tolist())
        planes = np.random.default_rng(11).normal(size=(vectors.shape[1], deals, blocks.bit_length() - 1))
        above = np.einsum("vc,cdp->vdp", vectors, planes, optimize=True) > 0
        return pd.Series(list(above @ (1 << np.arange(above.shape[2], dtype=np.int64))))

    cut = codes.select("node", "code", F.posexplode(sides("code")).alias("deal", "side")).checkpoint()
    # Sides that hold more than a block are split at random.
    sizes = cut.groupBy("deal", "side").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("pieces"))
    piece = F.pmod(F.xxhash64("node", "deal"), F.col("pieces")).alias("block")
    dealt = cut.join(sizes, ["deal", "side"]).select("node", "code", "deal", "side", piece)
    found = dealt.groupBy("deal", "side", "block").applyInPandas(run, _GRAPH)
    none = F.array().cast("array<long>"), F.array().cast("array<float>")
    return (
        found.groupBy("node")
        .agg(F.collect_list(F.struct(F.col("near").alias("found"), F.col("sims").alias("found_sims"))).alias("found"))
        .select("node", none[0].alias("near"), none[1].alias("sims"), "found")
        .mapInPandas(_merge(degree), _GRAPH)
    )


def _meet(degree: int):
    """Compare the nodes that meet at each node; pairs met before are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for met in batch["met"]:
                nodes = np.array([m["member"] for m in met])
                _, first = np.unique(nodes, return_index=True)
                if len(first) < 2:
                    continue
                nodes = nodes[first]
                worst = np.array([met[i]["worst"] for i in first], np.float32)
                fresh = np.array([met[i]["fresh"] for i in first])
                sims = closeness([met[i]["code"] for i in first])
                useful = (sims > worst[:, None]) & (fresh[:, None] | fresh)
                for place in np.flatnonzero(useful.any(axis=1)):
                    found = np.flatnonzero(useful[place])
                    found = found[np.argsort(-sims[place, found])[: degree // 2]]
                    rows.append((nodes[place], nodes[found], sims[place, found]))
            if rows:
                yield pd.DataFrame(rows, columns=["node", "found", "found_sims"])

    return run


def _merge(degree: int):
    """Keep the best of the known and the found neighbours; those just found are fresh."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near, sims, fresh = [], [], []
            for row in batch.itertuples():
                more = [] if row.found is None else row.found
                nodes = np.concatenate([row.near, *(m["found"] for m in more)]).astype(np.int64)
                close = np.concatenate([row.sims, *(m["found_sims"] for m in more)]).astype(np.float32)
                best = _best(nodes, close, degree)
                near.append(nodes[best])
                sims.append(close[best])
                fresh.append(~np.isin(nodes[best], row.near))
            yield pd.DataFrame({"node": batch["node"], "near": near, "sims": sims, "fresh": fresh})

    return run


def _changed(graph: DataFrame) -> float:
    """Share of the links that the last round found."""
    fresh = F.size(F.filter("fresh", lambda new: new))
    return graph.agg(F.sum(fresh) / F.sum(F.size("fresh"))).first()[0]


def build_graph(codes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """NN-descent over (node, code) until few links change: each node's nearest nodes, as far as found."""
    blocks = max(1, codes.count() // BLOCK)
    graph = _start(codes, blocks, degree).checkpoint()
    while blocks > 1 and _changed(graph) > FEW:
        links = graph.select("node", F.explode(F.arrays_zip("near", "fresh")).alias("link")).select(
            "node", F.col("link.near").alias("other"), F.col("link.fresh").alias("fresh")
        )
        # A node that many others are near to meets a random few of them.
        turn = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("node", "other")))
        links = links.withColumn("turn", turn).where(F.col("turn") <= BACK)
        met = links.select(F.col("node").alias("at"), F.col("other").alias("member"), "fresh").union(
            links.select("other", "node", "fresh")
        )
        worst = F.when(F.size("sims") < degree, F.lit(float("-inf"))).otherwise(F.array_min("sims"))
        known = codes.join(graph.select("node", worst.cast("float").alias("worst")), "node")
        groups = (
            met.join(known, met["member"] == known["node"])
            .groupBy("at")
            .agg(F.collect_list(F.struct("member", "code", "worst", "fresh")).alias("met"))
        )
        found = groups.select("met").mapInPandas(_meet(degree), "node long, found array<long>, found_sims array<float>")
        found = found.groupBy("node").agg(F.collect_list(F.struct("found", "found_sims")).alias("found"))
        graph = graph.join(found, "node", "left").mapInPandas(_merge(degree), _GRAPH).checkpoint()
    return graph


def _search_step(pool: int):
    """Add the nodes just reached to each search's pool and choose the next to extend."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pools, sims, done, following = [], [], [], []
            for row in batch.itertuples():
                reached = [] if row.reached is None else row.reached
                nodes = np.array([r["node"] for r in reached], np.int64)
                fresh = ~np.isin(nodes, row.pool)
                close = np.empty(0, np.float32)
                if fresh.any():
                    vectors, _ = decode([r["code"] for r, new in zip(reached, fresh) if new])
                    close = vectors @ decode([row.code])[0][0]
                nodes = np.concatenate([row.pool, nodes[fresh]]).astype(np.int64)
                close = np.concatenate([row.sims, close]).astype(np.float32)
                best = _best(nodes, close, pool)
                nodes, close = nodes[best], close[best]
                over = np.isin(nodes, row.done)
                turn = nodes[~over][:STEP]
                pools.append(nodes)
                sims.append(close)
                done.append(np.concatenate([nodes[over], turn]).astype(np.int64))
                following.append(turn)
            yield batch[["node", "code"]].assign(pool=pools, sims=sims, done=done, turn=following)

    return run


def search_graph(codes: DataFrame, graph: DataFrame, starts: DataFrame) -> DataFrame:
    """(node, pool): for each of the nodes in ``starts``, the nearest that greedy search reaches.

    A search ends when all nodes in its pool are extended. None is extended twice, so each one ends.
    """
    pool = int(POOL * max(1.0, codes.count() / POOL_NODES) ** 0.25)
    schema = "node long, code binary, pool array<long>, sims array<float>, done array<long>, turn array<long>"
    # Links are followed both ways, so that nodes that nobody is near to can be reached.
    links = graph.select("node", F.explode("near").alias("other"))
    turn = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("node", "other")))
    back = links.withColumn("turn", turn).where(F.col("turn") <= BACK).select("other", "node")
    around = links.union(back).groupBy("node").agg(F.collect_set("other").alias("around")).checkpoint()
    state = codes.join(starts, "node").select(
        "node",
        "code",
        F.array().cast("array<long>").alias("pool"),
        F.array().cast("array<float>").alias("sims"),
        F.array().cast("array<long>").alias("done"),
        F.array("node").alias("turn"),
    ).checkpoint()
    while not state.where(F.size("turn") > 0).isEmpty():
        ahead = state.select(F.col("node").alias("search"), F.explode("turn").alias("node"))
        reached = (
            ahead.join(around, "node")
            .select("search", F.explode("around").alias("node"))
            .union(ahead.select("search", "node"))
            .distinct()
            .join(codes, "node")
            .groupBy(F.col("search").alias("node"))
            .agg(F.collect_list(F.struct("node", "code")).alias("reached"))
        )
        state = state.join(reached, "node", "left").mapInPandas(_search_step(pool), schema).checkpoint()
    return state.select("node", "pool")


def nearest(spark: SparkSession, vectors: DataFrame, wanted: Column, most: int = 20) -> DataFrame:
    """The ``most`` nearest rows of each row of ``vectors`` (vec_id, embedding) that is ``wanted``.

    Result: query_id, rank (from 1), vec_id, score (inner product in double precision), ties by the
    smaller vec_id. A row isn't its own neighbour, but equal vectors are neighbours. A row that occurs
    twice has a list for each copy, and is one neighbour to others. Vectors that are
    null or zero, or hold a null or non-finite component, take no part. Vectors have one length.
    """
    checkpoint_dir(spark)
    rows = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), wanted.alias("wanted")
    )
    # A repeated row is one neighbour. Of equal vectors, no search returns more than the first few.
    again = F.row_number().over(Window.partitionBy("vector", "vec_id").orderBy("vec_id"))
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.withColumn("again", again).where("again = 1").withColumn("turn", turn).where(F.col("turn") <= most + 1).checkpoint()
    nodes = members.where("turn = 1").select(F.col("vec_id").alias("node"), "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    radius = nodes.agg(F.max(norm)).first()[0] or 1.0

    @F.pandas_udf("binary")
    def code(vector: pd.Series) -> pd.Series:
        return pd.Series(encode(np.stack(vector), radius), dtype=object) if len(vector) else vector

    codes = nodes.select("node", code("vector").alias("code")).checkpoint()
    queries = rows.where("wanted").select(F.col("vec_id").alias("query_id"), "vector").join(nodes, "vector")
    queries = queries.select("query_id", "node").checkpoint()
    found = search_graph(codes, build_graph(codes), queries.select("node").distinct())

    ours, theirs = nodes.select("node", "vector"), nodes.select(F.col("node").alias("near"), F.col("vector").alias("other"))
    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    copies = members.join(nodes, "vector").select(F.col("node").alias("near"), "vec_id")
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    lists = (
        found.select("node", F.explode("pool").alias("near"))
        .join(ours, "node")
        .join(theirs, "near")
        .select("node", "near", product.alias("score"))
        .join(copies, "near")
        .withColumn("place", best)
        .where(F.col("place") <= most + 1)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list"))
    )
    others = F.slice(F.filter("list", lambda x: x["vec_id"] != F.col("query_id")), 1, most)
    return queries.join(lists, "node").select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(spark, vectors, F.col("vec_id") % 20 == 0)
