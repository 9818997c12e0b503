"""Recipe, order and user reads against the DuckDB reference SQL, plus hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hornero.operators import orders as od
from hornero.operators import recipes as rec
from hornero.plans import orders, recipes
from hornero.sources.tables import schema


def test_cost_margin_hand_worked(spark):
    ing = spark.createDataFrame([
        (1, "Queso", "kg", Decimal("1.50"), None, 5, None, True, None),
        (2, "Harina", "kg", Decimal("4.00"), None, 5, None, True, None),
        (3, "Retirado", "kg", Decimal("9.00"), None, 5, None, False, None),
    ], schema("ingredients"))
    r = spark.createDataFrame([(1, "Pizza Prueba Grande", "Prueba", "GRANDE", Decimal("10"), None, True, None)], schema("recipes"))
    lines = spark.createDataFrame([(1, 1, 1, Decimal("2")), (2, 1, 2, Decimal("0.5")), (3, 1, 3, Decimal("1"))], schema("recipe_lines"))
    comps = rec.recipe_components(lines, ing)
    m = rec.recipe_margin(r, rec.recipe_cost(r, comps)).collect()[0]
    assert (m.cost, m.margin, m.margin_pct) == (Decimal("5.0000"), Decimal("5.0000"), Decimal("50.00"))


def test_feasibility_hand_worked(spark):
    ing = spark.createDataFrame([(1, "Queso", "kg", Decimal("1"), None, 5, None, True, None)], schema("ingredients"))
    lots = spark.createDataFrame([(1, 1, Decimal("2"), Decimal("0"), "A", None, None),
                                  (2, 1, Decimal("4"), Decimal("0"), "B", None, None)], schema("stock_lots"))
    lines = spark.createDataFrame([(1, 1, 1, Decimal("6")), (2, 2, 1, Decimal("6.01"))], schema("recipe_lines"))
    pairs = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "recipe_id bigint, count int")
    got = {r.recipe_id: r.feasible for r in rec.feasibility(pairs, rec.recipe_components(lines, ing), lots).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_size_codes(spark):
    df = spark.createDataFrame([("FAMILIAR",), ("grande",), ("XXL",), (None,), ("PEQUEÑA",)], "s string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(od.size_code(F.col("s"))).collect()]
    assert got == ["XL", "M", "M", "M", "S"]


def test_search_folds_accents(spark):
    lines = spark.createDataFrame(
        [("ORD-1-1", 1, 1, 1, Decimal("1"), Decimal("1"), "M", None, None, None, None, "pendiente", "para_llevar",
          "José Peña", "a@b.co")], schema("order_lines"))
    assert od.search_orders(lines, "jose").count() == 1
