"""Values that are probably the same, written with one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(value: Column) -> Column:
    """A hash of the value without each of its characters in turn, with the character's place."""
    places = F.sequence(F.lit(1), F.length(value))
    return F.transform(places, lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value)))).alias("rest"),
    ))


def one_edit_apart(values: DataFrame) -> DataFrame:
    """Pairs of values of one kind that become equal by inserting, removing or replacing a character.

    ``values`` has kind, value (not empty) and rows, how often it occurs; a value may have several rows.
    Two such values agree once a character is left out: at the same place in both if it was replaced, or
    in the longer one only. So they meet in a join on what is left, and no others but hash collisions do,
    which a comparison of the texts sorts out. Each value gives as many rows as it has characters.
    """
    counted = values.groupBy("kind", "value").agg(F.sum("rows").alias("rows")).withColumn("size", F.length("value"))
    rests = counted.select("*", F.explode(_shortened(F.col("value"))).alias("cut")).select("kind", "value", "rows", "size", "cut.*")
    whole = counted.select("kind", F.xxhash64("value").alias("rest"), (F.col("size") + 1).alias("size"), "value", "rows")

    def sides(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        a = left.select(*keys, F.struct("value", "rows").alias("a"))
        b = right.select(*keys, F.struct("value", "rows").alias("b"))
        return a.join(b, keys).select("kind", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    replaced = sides(rests, rests, ["kind", "size", "place", "rest"]).where("a.value < b.value")
    removed = sides(rests, whole, ["kind", "size", "rest"])
    return (
        replaced.union(removed).distinct().where(F.levenshtein("a.value", "b.value") == 1)
        .select("kind", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"),
                F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
    )
