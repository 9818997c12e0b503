"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hornero.session import checkpoint_dir


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every linked node with the smallest node it can reach: (node, component).

    ``links`` holds two columns of node numbers, in any direction, repeats and self-links
    included. Nodes without a link are absent from the result; an empty table gives an empty one.

    Large-star and small-star steps alternate: each moves a node's links to the smallest node it
    knows, first for its larger neighbours and then for the smaller ones, until every component is
    one star. The number of links never grows, rounds grow with the logarithm of the graph's size,
    and each round is checkpointed so that a lost executor costs one round at most.
    """
    checkpoint_dir(spark)
    left, right = links.columns
    edges = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where("high <> low")
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high")
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
    moved = (
        edges.join(smallest, "high")
        .where("low <> least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(smallest.select("high", "least")).distinct()
