"""Inventory reads against the DuckDB reference SQL, plus hand-worked boundary rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hornero.operators import inventory as inv
from hornero.plans import inventory as plans
from hornero.sources.tables import schema
from tests.compare import diff, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck, sf_dir

CASES = [
    ("active_ingredients", plans.ACTIVE_INGREDIENTS_SQL, True),
    ("stock_detail", plans.STOCK_DETAIL_SQL, True),
    ("low_stock", plans.LOW_STOCK_SQL, True),
    ("stock_alerts", plans.STOCK_ALERTS_SQL, True),
    ("alert_summary", plans.ALERT_SUMMARY_SQL, True),
    ("reorder_suggestions", plans.REORDER_SUGGESTIONS_SQL, False),
    ("display_lot_quantities", plans.DISPLAY_LOT_QUANTITIES_SQL, False),
    ("deletable_ingredients", plans.DELETABLE_INGREDIENTS_SQL, False),
    ("lookup_requested_ingredients", plans.LOOKUP_REQUESTED_INGREDIENTS_SQL, False),
    ("movement_detail", plans.MOVEMENT_DETAIL_SQL, False),
    ("movement_summary", plans.MOVEMENT_SUMMARY_SQL, True),
    ("movement_history", plans.MOVEMENT_HISTORY_SQL, True),
    ("stock_sufficiency", plans.STOCK_SUFFICIENCY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, ordered, scale):
    data = sf_dir(scale)
    got = rows_of_spark(getattr(plans, name)(spark, data))
    want = rows_of_duck(duck(data), sql)
    assert same_rows(got, want, ordered), diff(got, want)


def _ingredients(spark, rows):
    return spark.createDataFrame(rows, schema("ingredients"))


def _lots(spark, rows):
    return spark.createDataFrame(rows, schema("stock_lots"))


def test_urgency_boundaries(spark):
    ing = _ingredients(spark, [(1, "Queso", "kg", Decimal("1.00"), None, 10, "Lácteos", True, None)])
    qtys = ["0", "4.99", "5", "10", "10.01"]
    lots = _lots(spark, [(i + 1, 1, Decimal(q), Decimal("10"), f"L{i}", None, None) for i, q in enumerate(qtys)])
    got = {r.lot_id: r.urgency for r in inv.stock_alerts(lots, ing).collect()}
    assert got == {1: "CRITICA", 2: "ALTA", 3: "MEDIA", 4: "MEDIA"}


def test_reorder_rounding_by_unit(spark):
    ing = _ingredients(spark, [
        (1, "Harina", "kg", Decimal("1.00"), None, 10, None, True, None),
        (2, "Caja", "und", Decimal("1.00"), None, 10, None, True, None),
    ])
    lots = _lots(spark, [(1, 1, Decimal("12.5"), Decimal("20"), "A", None, None),
                         (2, 2, Decimal("4.6"), Decimal("5"), "B", None, None)])
    got = [(r.lot_id, r.suggested_qty) for r in inv.reorder_suggestions(lots, ing).collect()]
    assert got == [(1, Decimal("9.500"))]


def test_deletable_when_stock_zero_and_recipe_inactive(spark):
    ing = _ingredients(spark, [(1, "Anchoa", "g", Decimal("1.00"), None, 10, None, True, None)])
    lots = _lots(spark, [(1, 1, Decimal("0"), Decimal("5"), "A", None, None)])
    recipes = spark.createDataFrame([(1, "Pizza Vieja", "Vieja", "GRANDE", Decimal("10"), None, False, None)], schema("recipes"))
    lines = spark.createDataFrame([(1, 1, 1, Decimal("1"))], schema("recipe_lines"))
    assert [r.id for r in inv.deletable_ingredients(ing, lots, lines, recipes).collect()] == [1]


def test_period_end_is_midnight(spark):
    import datetime as dt

    ing = _ingredients(spark, [(1, "Queso", "kg", Decimal("1.00"), None, 10, None, True, None)])
    mv = spark.createDataFrame([
        (1, 1, "ENTRADA", "x", Decimal("5"), None, None, dt.datetime(2024, 1, 31, 10, 0)),
        (2, 1, "SALIDA", "x", Decimal("2"), None, None, dt.datetime(2024, 1, 31, 0, 0)),
    ], schema("movements"))
    r = inv.movement_summary(mv, ing, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).collect()[0]
    assert (r.total_in, r.total_out, r.movement_count) == (Decimal("0.00"), Decimal("2.00"), 1)
