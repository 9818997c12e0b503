"""Recipe refreshes, live stock admission and the supplier replay against full runs and loops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hornero.operators import recipes as rec
from hornero.plans import recipes, suppliers
from hornero.sources.tables import Tables
from hornero.sources.versions import read_latest
from tests.pyref import number, parse


def test_unaffected_recipes_are_left_out(spark, small):
    t = Tables(spark, small)
    one = t.ingredients.where("id = 3").select(F.col("id").alias("ingredient_id"))
    wrong = t.recipes.where("active").select(F.col("id").alias("recipe_id"), F.lit(-1).cast("decimal(31,4)").alias("cost"), F.lit(True).alias("available"))
    found = rec.refresh_recipes(wrong, one, t.recipes, rec.recipe_components(t.recipe_lines, t.ingredients), t.stock_lots, t.recipe_lines)
    using = t.recipe_lines.where("ingredient_id = 3").join(wrong, "recipe_id").select("recipe_id").distinct()
    assert sorted(found.select("recipe_id").collect()) == sorted(using.collect())


def test_supplier_replay_equals_a_loop(spark, medium, scratch):
    t = Tables(spark, medium)
    statuses = ("pendiente", "en_proceso", "entregado", "cancelado")
    items = {r.id: [r.name, r.supplier, r.stock] for r in t.supplier_items.collect()}
    orders = {r.id: [r.item_id, r.quantity, r.status] for r in t.purchase_orders.collect()}
    top_item = max([*items, *(item for item, _, _ in orders.values())])
    refused = set()

    def whole(value):
        n = number(value)
        return int(n) if n is not None and n == int(n) else None

    for r in t.supplier_requests.orderBy("request_id").collect():
        body, part = parse(r.body) or {}, r.path.split("/")
        amount, status = whole(body.get("cantidad")), body.get("estado")
        target = int(part[3]) if len(part) > 3 and part[3].isdigit() else None
        good = False
        if (r.method, r.path) == ("POST", "/api/ingredientes"):
            name, supplier, stock = body.get("nombre"), body.get("proveedor"), whole(body.get("stock_actual"))
            good = all(isinstance(x, str) and x.strip() for x in (name, supplier)) and stock is not None and stock >= 0
            if good:
                top_item += 1
                items[top_item] = [name, supplier, stock]
        elif (r.method, r.path) == ("POST", "/api/pedidos"):
            item, status = whole(body.get("ingrediente_id")), status or "pendiente"
            good = item in items and amount is not None and amount >= 1 and status in statuses
            if good:
                orders[max(orders) + 1] = [item, amount, status]
        elif r.path.endswith("/estado"):
            good = target in orders and status in statuses
            if good:
                orders[target][2] = status
        elif r.path.endswith("/stock"):
            good = target in items and amount is not None and amount >= 1
            if good:
                items[target][2] += amount
        if not good:
            refused.add(r.request_id)
    found = suppliers.replay_supplier_requests(spark, medium, scratch).collect()

    def total(item, *wanted):
        return sum(qty for own, qty, status in orders.values() if own == item and status in wanted)

    assert {tuple(row) for row in found} == {
        (item, *values, total(item, "pendiente", "en_proceso"), total(item, "entregado")) for item, values in items.items()
    } and len(found) == len(items)
    assert {row.request_id for row in read_latest(spark, scratch, "rejects").collect()} == refused
    assert read_latest(spark, scratch, "purchase_orders").count() == len(orders)
