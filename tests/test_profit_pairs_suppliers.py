"""Recipe profit, pizza pairs and supplier jobs against plain Python over the stored tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pandas as pd
import pytest

from hornero.plans import recipes, sales, suppliers
from tests.conftest import sf_dir


def table(data, name):
    return pd.read_parquet(f"{data}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_recipe_profit(spark, scale):
    data = sf_dir(scale)
    active = {r.id: r.unit_cost for r in table(data, "ingredients").itertuples() if r.active}
    names = dict(zip(*table(data, "recipes")[["id", "name"]].T.values))
    cost = defaultdict(Decimal)
    for line in table(data, "recipe_lines").itertuples():
        cost[line.recipe_id] += line.qty * active.get(line.ingredient_id, 0)
    units, revenue = Counter(), defaultdict(Decimal)
    for line in table(data, "order_lines").query("status != 'cancelado'").itertuples():
        key = None if pd.isna(line.recipe_id) or line.recipe_id not in names else int(line.recipe_id)
        units[key] += line.quantity
        revenue[key] += line.total_price
    found = {r.recipe_id: r for r in recipes.recipe_profit(spark, data).collect()}
    assert found.keys() == units.keys()
    for key, row in found.items():
        assert (row.units, row.revenue, row.name) == (units[key], revenue[key], names.get(key))
        if key is None:
            assert (row.cost, row.profit, row.profit_pct) == (None, None, None)
            continue
        profit = revenue[key] - cost[key] * units[key]
        share = (profit * 100 / revenue[key]).quantize(Decimal("0.01"), ROUND_HALF_UP) if revenue[key] else None
        assert (row.cost, row.profit, row.profit_pct) == (cost[key] * units[key], profit, share)


def test_pizza_pairs(spark, small):
    held = defaultdict(set)
    for row in sales.sales_report_job(spark, small).where("valid").collect():
        if row.order_id is not None and row.pizza_name is not None:
            held[row.order_id].add(row.pizza_name.strip(" "))
    single = Counter(name for names in held.values() for name in names)
    both = Counter(pair for names in held.values() for pair in combinations(sorted(names), 2))
    found = {(r.name_a, r.name_b): r for r in sales.pizza_pairs(spark, small).collect()}
    assert {pair: r.orders_both for pair, r in found.items()} == dict(both)
    for (a, b), r in found.items():
        assert (r.orders_a, r.orders_b) == (single[a], single[b])
        assert abs(r.lift - both[a, b] * len(held) / (single[a] * single[b])) < 1e-9


def test_supplier_jobs(spark, medium):
    items, orders = table(medium, "supplier_items"), table(medium, "purchase_orders")
    stock, status = dict(zip(items.id, items.stock)), dict(zip(orders.id, orders.status))
    n = 0
    for row in table(medium, "supplier_requests").sort_values("request_id").itertuples():
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            body = {}
        parts = row.path.split("/")
        n += row.method == "POST" or parts[-1] == "stock"
        if row.method == "PATCH" and parts[-1] == "stock" and int(parts[-2]) in stock:
            try:
                amount = Decimal(str(body.get("cantidad")).strip())
            except ArithmeticError:
                continue
            if amount > 0 and amount == int(amount):
                stock[int(parts[-2])] += int(amount)
        if row.method == "PATCH" and parts[-1] == "estado" and int(parts[-2]) in status:
            if body.get("estado") in ("pendiente", "en_proceso", "entregado", "cancelado"):
                status[int(parts[-2])] = body["estado"]
    assert {r.id: r.stock for r in suppliers.restock_supplier_items(spark, medium).collect()} == stock
    assert {r.id: r.status for r in suppliers.set_purchase_order_status(spark, medium).collect()} == status
    named = dict(zip(items.id, items.name))
    detail = {r.id: r.item_name for r in suppliers.purchase_order_detail(spark, medium).collect()}
    assert detail == {o.id: named[o.item_id] for o in orders.itertuples() if o.item_id in named}
    checks = suppliers.validate_supplier_rows(spark, medium)
    assert checks.count() == n and checks.where("not valid").count() > 0
