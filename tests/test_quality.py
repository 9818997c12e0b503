"""Request checks: field rules, collisions, orphans, routes. Bodies here are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from hornero.operators import quality as q
from hornero.sources import requests as rq
from hornero.sources.tables import schema
from tests.requests_util import log


def errors_by_id(df):
    return {r.request_id: r.errors for r in df.collect()}


def test_ingredient_rules(spark):
    reqs = log(spark, [
        (1, "POST", "/api/ingredientes", "a@x.co", {"nombre": "Queso", "unidad_medida": "kg", "costo_unitario": 3,
                                                     "vida_util": 10}),
        (2, "POST", "/api/ingredientes", "a@x.co", {"nombre": "  ", "unidad_medida": "k" * 21, "costo_unitario": "0",
                                                     "vida_util": 2.5, "proveedor": "p" * 101}),
        (3, "PUT", "/api/ingredientes/4", "a@x.co", '{"nombre": "trunc'),
        (4, "POST", "/api/ingredientes", "a@x.co", {"nombre": "Sal", "unidad_medida": "kg", "costo_unitario": "abc",
                                                     "vida_util": "12"}),
    ])
    got = errors_by_id(q.validate_ingredient_requests(reqs))
    assert got[1] == []
    assert got[2] == ["nombre:required", "unidad_medida:length", "costo_unitario:positive", "vida_util:integer",
                      "proveedor:length"]
    assert got[3] == ["body:json"]
    assert got[4] == ["costo_unitario:type"]


def test_lot_and_movement_rules(spark):
    reqs = log(spark, [
        (1, "POST", "/api/stock", "a@x.co", {"ingrediente_id": 1, "cantidad_disponible": 0, "min_threshold": 1,
                                             "lote": "A", "fecha_vencimiento": "2025-02-28"}),
        (2, "POST", "/api/stock", "a@x.co", {"ingrediente_id": -1, "cantidad_disponible": -1, "min_threshold": 1,
                                             "lote": "A", "fecha_vencimiento": "31/02/2025"}),
        (3, "POST", "/api/stock/entrada", "a@x.co", {"ingrediente_id": "2", "tipo_movimiento": "entrada", "motivo": "x",
                                                     "cantidad": 1, "usuario": "u"}),
    ])
    lots = errors_by_id(q.validate_lot_requests(reqs))
    assert lots == {1: [], 2: ["ingrediente_id:positive", "cantidad_disponible:min", "fecha_vencimiento:format"]}
    moves = errors_by_id(q.validate_movement_requests(reqs))
    assert moves == {3: ["tipo_movimiento:enum"]}


def test_recipe_and_user_rules(spark):
    reqs = log(spark, [
        (1, "POST", "/api/recetas", "a@x.co", {"nombre": "Pizza X", "tipo_pizza": "X", "tamano": "GRANDE", "precio_base": 10,
                                               "ingredientes": [{"ingrediente_id": 1, "cantidad_requerida": 0.5}]}),
        (2, "POST", "/api/recetas", "a@x.co", {"nombre": "Pizza X", "tipo_pizza": "X", "tamano": "grande", "precio_base": 10,
                                               "tolerancia_merma": 101, "ingredientes": []}),
        (3, "PUT", "/api/recetas/1", "a@x.co", {"nombre": "Pizza X", "tipo_pizza": "X", "tamano": "GRANDE", "precio_base": 10,
                                                "ingredientes": [{"ingrediente_id": 0, "cantidad_requerida": 1}]}),
        (4, "POST", "/usuarios", None, {"nombre": "Ana", "email": "ana@x.co", "telefono": "1", "rol": "Cajero",
                                        "estado": "ACTIVO"}),
        (5, "POST", "/usuarios", None, {"nombre": "Ana", "email": "ana@x", "telefono": "1", "rol": "cocina",
                                        "estado": "activo"}),
    ])
    rec = errors_by_id(q.validate_recipe_requests(reqs))
    assert rec == {1: [], 2: ["tamano:enum", "tolerancia_merma:range", "ingredientes:min"], 3: ["ingredientes:item"]}
    users = errors_by_id(q.validate_user_requests(reqs))
    assert users == {4: [], 5: ["email:format", "rol:enum"]}


def test_order_and_stock_check_rules(spark):
    reqs = log(spark, [
        (1, "POST", "/api/ordenes", "c@x.co", {"pizza_size": "M", "total_price": 0, "nombre": "A", "pizza_name": "P",
                                               "modo_entrega": "domicilio", "quantity": 1, "unit_price": 5}),
        (2, "POST", "/api/validaciones/stock-suficiente", "c@x.co", {"receta_id": "3"}),
        (3, "POST", "/api/validaciones/preparar-receta", "c@x.co", {"receta_id": 3.5, "cantidad": 1}),
    ])
    assert errors_by_id(q.validate_order_requests(reqs)) == {1: ["orden_direccion:required"]}
    assert errors_by_id(q.validate_stock_check_requests(reqs)) == {2: [], 3: ["receta_id:integer", "usuario:required"]}


def test_name_collisions(spark):
    ing = spark.createDataFrame([(1, "Queso Azúl", "kg", Decimal("1"), None, 5, None, False, None)], schema("ingredients"))
    reqs = log(spark, [
        (1, "POST", "/api/ingredientes", "a@x.co", {"nombre": " queso azul "}),   # collides with stored row 1
        (2, "PUT", "/api/ingredientes/1", "a@x.co", {"nombre": "QUESO AZUL"}),   # own row, but request 1 came first
        (3, "POST", "/api/ingredientes", "a@x.co", {"nombre": "Piña"}),
        (4, "POST", "/api/ingredientes", "a@x.co", {"nombre": "pina"}),           # earlier request, other target
    ])
    got = {r.request_id: (r.name_key, r.conflict) for r in q.duplicate_ingredient_names(reqs, ing).collect()}
    assert got == {1: ("queso azul", "existing"), 2: ("queso azul", "batch"), 4: ("pina", "batch")}
    alone = log(spark, [(5, "PUT", "/api/ingredientes/1", "a@x.co", {"nombre": "queso azul"})])
    assert q.duplicate_ingredient_names(alone, ing).count() == 0


def test_orphans_and_roles(spark):
    ing = spark.createDataFrame([(1, "Queso", "kg", Decimal("1"), None, 5, None, True, None),
                                 (2, "Viejo", "kg", Decimal("1"), None, 5, None, False, None)], schema("ingredients"))
    users = spark.createDataFrame([(1, "Ana", " Admin@X.co", "1", "admin", "inactivo", None)], schema("app_users"))
    reqs = log(spark, [
        (1, "POST", "/api/recetas", "admin@x.co", {"ingredientes": [{"ingrediente_id": 1}, {"ingrediente_id": "2"},
                                                                    {"ingrediente_id": 9}]}),
        (2, "POST", "/api/stock/salida", "nobody@x.co", {"ingrediente_id": 1}),
        (3, "POST", "/api/ordenes", "admin@x.co", {}),
        (4, "PUT", "/usuarios/1", None, {}),
    ])
    assert [(r.request_id, r.bad_ids) for r in q.orphan_request_refs(reqs, ing).collect()] == [(1, [2, 9])]
    verdicts = {r.request_id: r.verdict for r in q.audit_actor_roles(reqs, users).collect()}
    assert verdicts == {1: "allowed", 2: "unknown_user", 3: "wrong_role", 4: "open"}


def test_routes_and_malformed(spark):
    reqs = log(spark, [
        (1, "PUT", "/api/ordenes/ORD-1-1", "c@x.co", {}),
        (2, "PATCH", "/api/ordenes/domicilio/estado", "c@x.co", {}),
        (3, "GET", "/api/ordenes", "c@x.co", None),
        (4, "DELETE", "/api/recetas/3", "a@x.co", {"x": 1}),
        (5, "POST", "/api/stock/entrada", "a@x.co", "[1, 2]"),
    ])
    got = {r.request_id: (r.route, r.target_id, r.body_ok) for r in rq.parse_request_log(reqs).collect()}
    assert got[1] == ("PUT /api/ordenes/{order_id}", "ORD-1-1", True)
    assert got[2] == ("PATCH /api/ordenes/domicilio/estado", None, True)
    assert got[3][0] is None
    bad = {r.request_id: r.problem for r in rq.malformed_requests(reqs).collect()}
    assert bad == {3: "route", 4: "body_on_delete", 5: "body"}


def test_every_readable_request_has_a_typed_row(spark):
    bodies = {"/api/ordenes": {"quantity": "2", "unit_price": 1.5}, "/api/repartidores/4": {"nombre": "Ana"}, "/usuarios": {"rol": "admin"}}
    cases = [("PUT", "/api/ordenes"), ("POST", "/api/ordenes/ORD-1"), ("PUT", "/usuarios"), ("POST", "/usuarios/3"), ("PUT", "/api/repartidores/4"),
             ("POST", "/api/recetas"), ("POST", "/api/stock")]
    rows = [(i, method, path, None, bodies.get(path, {"ingredientes": [{"ingrediente_id": 1, "cantidad_requerida": 0.5}],
                                                      "fecha_vencimiento": "2025-01-31T10:00:00", "cantidad_disponible": "many"}))
            for i, (method, path) in enumerate(cases)]
    rows += [(90, "DELETE", "/api/ordenes/ORD-1", None, None), (91, "POST", "/usuarios", None, "{bro"), (92, "POST", "/nowhere", None, {})]
    requests = log(spark, rows)
    tables = {name: table.collect() for name, table in rq.typed_route_tables(rq.classify(requests)).items()}
    assert sorted(row.request_id for table in tables.values() for row in table) == list(range(len(cases)))
    order, stock, recipe = (tables[name][0] for name in ("PUT /api/ordenes", "POST /api/stock", "POST /api/recetas"))
    assert (order.quantity, float(order.unit_price), order.receta_id) == (2, 1.5, None)
    assert (str(stock.fecha_vencimiento), stock.cantidad_disponible) == ("2025-01-31", None)
    assert [(line.ingrediente_id, float(line.cantidad_requerida)) for line in recipe.ingredientes] == [(1, 0.5)]
    assert sorted(row.request_id for row in rq.malformed_requests(requests).collect()) == [91, 92]
