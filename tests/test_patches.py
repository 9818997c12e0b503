"""Partial order updates against a plain loop."""

from __future__ import annotations

import json
from decimal import Decimal

from hornero.operators.changes import PATCH_KEYS
from hornero.operators.orders import ORDER_STATUSES
from hornero.plans import orders
from hornero.sources.tables import Tables
from hornero.sources.versions import read_latest


def fits(key, value):
    if key in ("pizza_category", "pizza_name", "orden_direccion", "nombre"):
        return value is None or isinstance(value, str)
    if key == "receta_id":
        return value is None or isinstance(value, int)
    allowed = {"estado": ORDER_STATUSES, "modo_entrega": ("para_llevar", "domicilio"), "pizza_size": ("S", "M", "L", "XL")}
    if key in allowed:
        return value in allowed[key]
    if key == "correo_cajero":
        return isinstance(value, str) and bool(value.strip())
    return isinstance(value, (int, float)) and value >= (key == "quantity")


def test_patches_apply_in_order(spark, medium, scratch):
    t = Tables(spark, medium)
    book: dict = {}
    for row in t.order_lines.collect():
        book.setdefault(row.order_id, []).append(row.asDict() | {"set_by": None})
    refused = {}
    for patch in t.order_patches.orderBy("patch_id").collect():
        try:
            fields = json.loads(patch.fields)
        except ValueError:
            fields = None
        reason = (
            "bad_body" if not isinstance(fields, dict) else "empty" if not fields else "unknown_field" if fields.keys() - PATCH_KEYS.keys()
            else "bad_value" if not all(fits(*item) for item in fields.items()) else "not_found" if patch.order_id not in book else None
        )
        if reason:
            refused[patch.patch_id] = reason
            continue
        for line in book[patch.order_id]:
            values = {PATCH_KEYS[key][0]: Decimal(str(value)) if isinstance(value, float) else value for key, value in fields.items()}
            line |= values | {"set_by": patch.patch_id}
    found = {(row.order_id, row.line_no): row.asDict() for row in orders.patch_orders(spark, medium, scratch).collect()}
    assert found == {(line["order_id"], line["line_no"]): line for lines in book.values() for line in lines}
    assert {row.request_id: row.reason for row in read_latest(spark, scratch, "rejects").collect()} == refused
    assert set(refused.values()) == {"bad_body", "empty", "unknown_field", "bad_value", "not_found"}
