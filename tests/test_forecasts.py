"""Forecasts of waste and demand against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pytest

from hornero.plans import inventory, sales
from tests.conftest import sf_dir


def half_up(x: Fraction) -> Decimal:
    return Decimal(int(x * 100 + Fraction(1, 2))).scaleb(-2).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expiring_stock_equals_loop(spark, scale):
    data = sf_dir(scale)
    moves, lots, ingredients = (pd.read_parquet(f"{data}/{n}.parquet") for n in ("movements", "stock_lots", "ingredients"))
    today = moves.ts.max().date()
    issued = defaultdict(Fraction)
    for m in moves[(moves.kind == "SALIDA") & moves.ts.notna()].itertuples():
        if today - timedelta(days=29) <= m.ts.date() <= today:
            issued[m.ingredient_id] += Fraction(m.qty)
    cost = {i.id: i.unit_cost for i in ingredients[ingredients.active == True].itertuples()}
    want, clock = {}, defaultdict(Fraction)
    own = [(pd.notna(x.expires_on), x.expires_on if pd.notna(x.expires_on) else today, x.id, x) for x in lots.itertuples()]
    for dated, expires, _, lot in sorted(own, key=lambda row: row[:3]):
        if lot.qty <= 0 or lot.ingredient_id not in cost:
            continue
        rate, lost = issued[lot.ingredient_id] / 30, Fraction(0)
        days = max(0, (expires - today).days) if dated else None
        if not rate:
            lost = Fraction(lot.qty) if dated else lost
        else:
            until = clock[lot.ingredient_id] + Fraction(lot.qty) / rate
            if dated:
                end = min(until, max(clock[lot.ingredient_id], days))
                lost, until = (until - end) * rate, end
            clock[lot.ingredient_id] = until
        price = cost[lot.ingredient_id]
        want[lot.id] = days, half_up(lost), None if pd.isna(price) else half_up(lost * Fraction(price))
    got = {r.lot_id: (r.days_left, r.lost, r.lost_value) for r in inventory.expiring_stock(spark, data).collect()}
    assert got == want and any(lost for _, lost, _ in want.values())


def test_demand_forecast_beats_repeating_the_last_weeks(spark):
    rows = sales.demand_forecast(spark, sf_dir("sf0.01")).toPandas()
    assert not rows.duplicated(["pizza_name", "day"]).any() and (rows.forecast >= 0).all()
    tests = rows[rows.is_test]
    days = sorted(tests.day.unique())
    assert len(days) == 28 and (rows[~rows.is_test].groupby("pizza_name").size() == 7).all()
    valid = sales._typed(spark, sf_dir("sf0.01")).where("valid").selectExpr("trim(pizza_name) name", "order_date_std day", "quantity_i q").toPandas()
    units = valid.groupby(["name", "day"]).q.sum().to_dict()
    trading = sorted(valid.day.unique())
    earlier = dict(zip(trading[-28:], trading[-56:-28]))
    assert set(days) == set(earlier)
    assert all(r.actual == units.get((r.pizza_name, r.day), 0) for r in tests.itertuples())
    error = ((tests.forecast - tests.actual) ** 2).sum()
    guess = sum((units.get((r.pizza_name, earlier[r.day]), 0) - r.actual) ** 2 for r in tests.itertuples())
    assert error <= guess
