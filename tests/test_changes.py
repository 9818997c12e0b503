"""Change sets on small made-up snapshots and request logs (names, emails and bodies are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hornero.operators import changes as ch
from hornero.operators import inventory as inv
from hornero.operators import parties as pt
from hornero.operators import quality as q
from hornero.sources import requests as rq
from hornero.sources.tables import schema
from tests.requests_util import log

CASHIER = "caja@x.co"


def order_lines(spark):
    rows = [
        ("ORD-1", 1, 1, 1, Decimal("10"), Decimal("10"), "M", None, "Pizza A", None, 1, "pendiente", "para_llevar", "Ana", CASHIER),
        ("ORD-1", 2, 2, 1, Decimal("5"), Decimal("5"), "S", None, "Pizza B", None, 2, "pendiente", "para_llevar", "Ana", CASHIER),
        ("ORD-2", 1, 1, 2, Decimal("10"), Decimal("20"), "L", None, "Pizza A", "Calle 1", 1, "pendiente", "domicilio", "Luis",
         "otro@x.co"),
    ]
    return spark.createDataFrame(rows, schema("order_lines"))


def users(spark):
    return spark.createDataFrame([(2, "Caja", "caja@x.co", "1", "cajero", "activo", None),
                                  (3, "Otro", "otro@x.co", "2", "cajero", "activo", None)], schema("app_users"))


def test_set_order_status_latest_valid_wins(spark):
    reqs = log(spark, [
        (1, "PATCH", "/api/ordenes/domicilio/estado", CASHIER, {"order_id": "ORD-1", "estado": "entregado"}),
        (2, "PATCH", "/api/ordenes/domicilio/estado", CASHIER, {"order_id": "ORD-1", "estado": "preparando"}),
        (3, "PATCH", "/api/ordenes/domicilio/estado", CASHIER, {"order_id": "ORD-1", "estado": "perdido"}),
        (4, "PATCH", "/api/ordenes/domicilio/estado", CASHIER, {"order_id": "ORD-9", "estado": "cancelado"}),
        (5, "PATCH", "/api/ordenes/domicilio/estado", CASHIER, "{bad"),
    ])
    events = rq.for_route(reqs, "PATCH", "/api/ordenes/domicilio/estado")
    res = ch.set_order_status(events, order_lines(spark))
    got = {(r.order_id, r.line_no): (r.status, r.set_by) for r in res.result.collect()}
    assert got == {("ORD-1", 1): ("preparando", 2), ("ORD-1", 2): ("preparando", 2), ("ORD-2", 1): ("pendiente", None)}
    assert {r.request_id: r.reason for r in res.rejects.collect()} == {3: "bad_status", 4: "not_found", 5: "bad_body"}


def test_orders_only_by_their_cashier(spark):
    reqs = log(spark, [
        (1, "DELETE", "/api/ordenes/ORD-2", CASHIER, None),
        (2, "DELETE", "/api/ordenes/ORD-1", "CAJA@x.co ", None),
        (3, "DELETE", "/api/ordenes/ORD-7", CASHIER, None),
        (4, "PUT", "/api/ordenes/ORD-2", "otro@x.co", {"pizza_id": 3, "quantity": 1, "unit_price": 7, "total_price": 7,
                                                      "pizza_size": "GRANDE", "nombre": "Luis"}),
        (5, "PUT", "/api/ordenes/ORD-1", CASHIER, {"pizza_id": 3, "quantity": 1}),
    ])
    deleted = ch.delete_orders(rq.for_route(reqs, "DELETE", "/api/ordenes/{order_id}"), order_lines(spark), users(spark))
    assert [(r.order_id, r.line_no) for r in deleted.result.collect()] == [("ORD-2", 1)]
    assert {r.request_id: r.reason for r in deleted.rejects.collect()} == {1: "forbidden", 3: "not_found"}
    replaced = ch.replace_orders(rq.for_route(reqs, "PUT", "/api/ordenes/{order_id}"), order_lines(spark), users(spark))
    row = replaced.result.filter(F.col("order_id") == "ORD-2").collect()[0]
    assert (row.pizza_id, row.pizza_size, row.status, row.mode) == (3, "L", "pendiente", "para_llevar")
    assert {r.request_id: r.reason for r in replaced.rejects.collect()} == {5: "missing_field"}


def couriers(spark):
    return spark.createDataFrame([
        (1, "Uno", "uno@x.co", "300", "inactivo"), (2, "Dos", "dos@x.co", "301", " Activo"), (3, "Tres", None, "302", None),
    ], schema("couriers"))


def test_courier_resolution_and_delivery_sync(spark):
    reqs = log(spark, [
        (1, "PUT", "/api/domicilios/10/estado", None, {"nuevoEstado": "en_camino", "correo": "DOS@x.co"}),
        (2, "PUT", "/api/domicilios/10/estado", None, {"nuevoEstado": "entregado", "correo": "uno@x.co"}),
        (3, "PUT", "/api/domicilios/10/estado", None, {"nuevoEstado": "entregado", "correo": "nadie@x.co", "telefono": "302"}),
        (4, "PUT", "/api/domicilios/11/estado", None, {"nuevoEstado": "entregado", "telefono": "302"}),
    ])
    events = rq.for_route(reqs, "PUT", "/api/domicilios/{id}/estado")
    resolved = {r.request_id: (r.matched_by, r.courier_id, r.authorized)
                for r in pt.resolve_couriers(events.filter("is_obj"), couriers(spark)).collect()}
    assert resolved == {1: ("email", 2, True), 2: ("email", 1, False), 3: ("email", None, False), 4: ("phone", 3, True)}
    deliveries = spark.createDataFrame([(10, "ORD-2", "Calle 1", "Luis", None, None, 2, "pendiente")], schema("deliveries"))
    res = ch.sync_delivery_status(events, deliveries, couriers(spark), order_lines(spark))
    assert [(r.id, r.status, r.set_by) for r in res.result.collect()] == [(10, "en_camino", 1)]
    assert {r.request_id: r.reason for r in res.rejects.collect()} == {2: "unauthorized", 3: "unauthorized", 4: "not_found"}
    orders = {r.order_id: r.status for r in res.tables["order_lines"].collect()}
    assert orders["ORD-2"] == "en_camino" and orders["ORD-1"] == "pendiente"


def test_courier_delete_refused_with_deliveries(spark):
    reqs = log(spark, [(1, "DELETE", "/api/repartidores/2", None, None), (2, "DELETE", "/api/repartidores/3", None, None),
                       (3, "DELETE", "/api/repartidores/8", None, None)])
    deliveries = spark.createDataFrame([(10, "ORD-2", None, None, None, None, 2, None)], schema("deliveries"))
    res = ch.delete_couriers(rq.for_route(reqs, "DELETE", "/api/repartidores/{id}"), couriers(spark), deliveries)
    assert sorted(r.id for r in res.result.collect()) == [1, 2]
    assert {r.request_id: r.reason for r in res.rejects.collect()} == {1: "has_deliveries", 3: "not_found"}


def test_delivery_times_in_bogota(spark):
    reqs = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 4, 30), "POST", "/api/ordenes", CASHIER,
                                   '{"modo_entrega": "domicilio", "orden_direccion": "Calle 1", "nombre": "Ana"}')],
                                 schema("api_requests"))
    deliveries, rejects = pt.assign_deliveries(rq.for_route(reqs, "POST", "/api/ordenes"), couriers(spark))
    r = deliveries.collect()[0]
    assert (r.assigned_on, r.promised_time, r.courier_id) == (dt.date(2024, 1, 1), "01:30:00", 2)
    assert rejects.count() == 0
    none_active = couriers(spark).filter(F.col("id") == 1)
    deliveries, rejects = pt.assign_deliveries(rq.for_route(reqs, "POST", "/api/ordenes"), none_active)
    assert deliveries.count() == 0 and rejects.count() == 1


def test_users_append_and_replace(spark):
    reqs = log(spark, [
        (10, "POST", "/usuarios", None, {"nombre": "Eva", "email": "eva@x.co", "telefono": "5", "rol": "Cajero", "estado": "activo"}),
        (11, "POST", "/usuarios", None, {"nombre": "Eva2", "email": " EVA@x.co", "telefono": "6", "rol": "cajero",
                                         "estado": "activo"}),
        (12, "POST", "/usuarios", None, {"nombre": "Dup", "email": "caja@x.co", "telefono": "7", "rol": "cajero",
                                         "estado": "activo"}),
        (13, "PUT", "/usuarios/3", None, {"nombre": "Otro B", "email": "otro@x.co", "telefono": "9", "rol": "ADMIN",
                                          "estado": "activo"}),
        (14, "PUT", "/usuarios/99", None, {"nombre": "X", "email": "x@x.co", "telefono": "9", "rol": "admin", "estado": "activo"}),
    ])
    checked, dups = q.validate_user_requests(reqs), q.duplicate_user_emails(reqs, users(spark))
    added = ch.append_users(rq.for_route(reqs, "POST", "/usuarios"), users(spark), checked, dups)
    assert [(r.request_id, r.id, r.role) for r in added.result.collect()] == [(10, 13, "cajero")]
    assert {r.request_id: r.reason for r in added.rejects.collect()} == {11: "duplicate", 12: "duplicate"}
    replaced = ch.replace_users(rq.for_route(reqs, "PUT", "/usuarios/{id}"), users(spark), checked, dups)
    assert {r.id: (r.name, r.role) for r in replaced.result.collect()}[3] == ("Otro B", "admin")
    assert {r.request_id: r.reason for r in replaced.rejects.collect()} == {14: "not_found"}


def test_soft_delete_refuses_ingredient_in_use(spark):
    ing = spark.createDataFrame([(1, "Queso", "kg", Decimal("1"), None, 5, None, True, None),
                                 (2, "Anchoa", "kg", Decimal("1"), None, 5, None, True, None)], schema("ingredients"))
    lots = spark.createDataFrame([(1, 1, Decimal("3"), Decimal("0"), "A", None, None)], schema("stock_lots"))
    recipes = spark.createDataFrame([(5, "Pizza", "P", "GRANDE", Decimal("1"), None, True, None)], schema("recipes"))
    lines = spark.createDataFrame([], schema("recipe_lines"))
    reqs = log(spark, [(1, "DELETE", "/api/ingredientes/1", None, None), (2, "DELETE", "/api/ingredientes/2", None, None),
                       (3, "DELETE", "/api/recetas/5", None, None), (4, "DELETE", "/api/recetas/6", None, None)])
    res = ch.soft_delete_rows(rq.for_route(reqs, "DELETE", "/api/ingredientes/{id}"), rq.for_route(reqs, "DELETE", "/api/recetas/{id}"),
                              ing, recipes, inv.deletable_ingredients(ing, lots, lines, recipes))
    assert sorted((r.entity, r.id) for r in res.result.collect()) == [("ingredient", 2), ("recipe", 5)]
    assert {r.request_id: r.reason for r in res.rejects.collect()} == {1: "in_use", 4: "not_found"}


def test_patch_distinguishes_null_from_absent(spark):
    patches = spark.createDataFrame([
        ("ORD-2", 1, 1, {"address": None}),
        ("ORD-2", 1, 2, {"status": "entregado"}),
        ("ORD-9", 1, 3, {"status": "cancelado"}),
    ], "order_id string, line_no bigint, request_id bigint, changes map<string,string>")
    res = ch.patch_rows(order_lines(spark), patches, ["order_id", "line_no"])
    row = res.result.filter(F.col("order_id") == "ORD-2").collect()[0]
    assert (row.address, row.status, row.customer, row.set_by) == (None, "entregado", "Luis", 2)
    assert [(r.request_id, r.reason) for r in res.rejects.collect()] == [(3, "not_found")]


def test_delete_users_by_normalised_email(spark):
    emails = spark.createDataFrame([(1, " CAJA@x.co"), (2, "nadie@x.co")], "request_id bigint, email string")
    res = ch.delete_users(users(spark), emails)
    assert [r.id for r in res.result.collect()] == [3]
    assert [(r.request_id, r.reason) for r in res.rejects.collect()] == [(2, "not_found")]


def test_supplier_appends_and_cascading_delete(spark):
    from hornero.operators import suppliers as sup

    items = spark.createDataFrame([(1, "Harina", 10, "Molinos")], "id bigint, name string, stock bigint, supplier string")
    orders_ = spark.createDataFrame([(5, 1, 3, "pendiente")], "id bigint, item_id bigint, qty bigint, status string")
    new_items = spark.createDataFrame([(7, "Sal", 2, "Andes"), (8, "", 1, None)],
                                      "request_id bigint, name string, stock bigint, supplier string")
    added = sup.append_supplier_rows(items, new_items, "item")
    assert [(r.request_id, r.id, r.name) for r in added.result.collect()] == [(7, 8, "Sal")]
    assert [(r.request_id, r.reason) for r in added.rejects.collect()] == [(8, "invalid")]
    new_orders = spark.createDataFrame([(9, 1, 4, None)], "request_id bigint, item_id bigint, qty bigint, status string")
    placed = sup.append_supplier_rows(orders_, new_orders, "purchase_order")
    assert [(r.id, r.status) for r in placed.result.collect()] == [(14, "pendiente")]
    keys = spark.createDataFrame([(1, 1), (2, 99)], "request_id bigint, item_id bigint")
    res = sup.delete_supplier_items(items, orders_, keys)
    assert res.result.count() == 0 and res.tables["purchase_orders"].count() == 0
    assert [(r.request_id, r.reason) for r in res.rejects.collect()] == [(2, "not_found")]
