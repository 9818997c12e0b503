"""The services' request log (``api_requests``): routes, target ids and typed bodies.

Each write request is one row: method, path with ids embedded, caller email and a JSON body.
Routing is a CASE over anchored regular expressions and bodies are parsed once into Spark's
VARIANT type, so every job over the log stays on native expressions. Jobs that need one route
filter on method and path first; those predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions import json_body as J

_ID = "([^/]+)"

# (methods, path pattern, path template). An id segment is any non-empty segment; after
# /api/ordenes/ it is an order id. Fixed segments stay literal.
ROUTES: tuple[tuple[tuple[str, ...], str, str], ...] = (
    (("PATCH",), r"/api/ordenes/domicilio/estado", "/api/ordenes/domicilio/estado"),
    (("POST", "PUT"), r"/api/ordenes", "/api/ordenes"),
    (("POST", "PUT", "DELETE"), rf"/api/ordenes/{_ID}", "/api/ordenes/{order_id}"),
    (("PUT",), rf"/api/domicilios/{_ID}/estado", "/api/domicilios/{id}/estado"),
    (("PUT", "DELETE"), rf"/api/repartidores/{_ID}", "/api/repartidores/{id}"),
    (("PUT", "DELETE"), rf"/api/repartidores/{_ID}/estado", "/api/repartidores/{id}/estado"),
    (("POST",), r"/api/stock", "/api/stock"),
    (("POST",), r"/api/stock/entrada", "/api/stock/entrada"),
    (("POST",), r"/api/stock/salida", "/api/stock/salida"),
    (("POST",), r"/api/validaciones/preparar-receta", "/api/validaciones/preparar-receta"),
    (("POST",), r"/api/validaciones/stock-suficiente", "/api/validaciones/stock-suficiente"),
    (("POST",), r"/api/ingredientes", "/api/ingredientes"),
    (("PUT", "DELETE"), rf"/api/ingredientes/{_ID}", "/api/ingredientes/{id}"),
    (("POST",), r"/api/recetas", "/api/recetas"),
    (("PUT", "DELETE"), rf"/api/recetas/{_ID}", "/api/recetas/{id}"),
    (("POST", "PUT"), r"/usuarios", "/usuarios"),
    (("POST", "PUT"), rf"/usuarios/{_ID}", "/usuarios/{id}"),
)

# Body keys of each route, as the services read them.
ORDER_KEYS = (
    "pizza_id", "pizza_name", "pizza_size", "pizza_category", "quantity", "unit_price",
    "total_price", "receta_id", "modo_entrega", "orden_direccion", "nombre", "order_id",
    "estado",
)
BODY_KEYS: dict[str, tuple[str, ...]] = {
    "POST /api/ordenes": ORDER_KEYS,
    "PUT /api/ordenes": ORDER_KEYS,
    "POST /api/ordenes/{order_id}": ORDER_KEYS,
    "PUT /api/ordenes/{order_id}": ORDER_KEYS,
    "PATCH /api/ordenes/domicilio/estado": ("order_id", "estado"),
    "PUT /api/domicilios/{id}/estado": ("nuevoEstado", "correo", "telefono"),
    "PUT /api/repartidores/{id}": ("nombre", "correo", "telefono", "estado"),
    "PUT /api/repartidores/{id}/estado": ("estado", "correo", "telefono"),
    "POST /api/stock/entrada": ("ingrediente_id", "tipo_movimiento", "motivo", "cantidad", "referencia", "usuario", "lote"),
    "POST /api/stock/salida": ("ingrediente_id", "tipo_movimiento", "motivo", "cantidad", "referencia", "usuario", "lote"),
    "POST /api/stock": ("ingrediente_id", "cantidad_disponible", "min_threshold", "lote", "fecha_vencimiento"),
    "POST /api/validaciones/preparar-receta": ("receta_id", "cantidad", "usuario", "referencia"),
    "POST /api/validaciones/stock-suficiente": ("receta_id", "cantidad"),
    "POST /api/ingredientes": ("nombre", "unidad_medida", "costo_unitario", "alergenos", "vida_util", "proveedor"),
    "PUT /api/ingredientes/{id}": ("nombre", "unidad_medida", "costo_unitario", "alergenos", "vida_util", "proveedor"),
    "POST /api/recetas": ("nombre", "tipo_pizza", "tamano", "precio_base", "tolerancia_merma", "ingredientes"),
    "PUT /api/recetas/{id}": ("nombre", "tipo_pizza", "tamano", "precio_base", "tolerancia_merma", "ingredientes"),
    "POST /usuarios": ("nombre", "email", "telefono", "rol", "estado"),
    "PUT /usuarios": ("nombre", "email", "telefono", "rol", "estado"),
    "POST /usuarios/{id}": ("nombre", "email", "telefono", "rol", "estado"),
    "PUT /usuarios/{id}": ("nombre", "email", "telefono", "rol", "estado"),
}
# Types of the keys that aren't text. Numbers may arrive as text.
KEY_TYPES = {
    "pizza_id": "bigint", "quantity": "bigint", "unit_price": "decimal(18,2)", "total_price": "decimal(18,2)", "receta_id": "bigint",
    "ingrediente_id": "bigint", "cantidad": "decimal(18,3)", "cantidad_disponible": "decimal(18,3)", "min_threshold": "decimal(18,3)",
    "fecha_vencimiento": "date", "costo_unitario": "decimal(18,2)", "vida_util": "bigint", "precio_base": "decimal(18,2)",
    "tolerancia_merma": "decimal(18,2)", "ingredientes": "array<struct<ingrediente_id: bigint, cantidad_requerida: decimal(18,3)>>",
}


def route_of(method: Column, path: Column) -> Column:
    """'METHOD /path/{template}' for a known route, else NULL."""
    expr = None
    for methods, pattern, template in ROUTES:
        cond = method.isin(*methods) & path.rlike("^" + pattern + "$")
        value = F.concat(method, F.lit(" " + template))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def target_of(method: Column, path: Column) -> Column:
    """The id segment of a known route's path, as text; NULL when the route has none."""
    expr = None
    for methods, pattern, _template in ROUTES:
        if _ID not in pattern:
            continue
        cond = method.isin(*methods) & path.rlike("^" + pattern + "$")
        value = F.regexp_extract(path, "^" + pattern + "$", 1)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def for_route(requests: DataFrame, method: str, template: str) -> DataFrame:
    """Requests of one route, with ``target_id`` (for templated paths), ``v`` (parsed body, VARIANT)
    and ``is_obj`` (the body is a JSON object).

    The method test and the fixed path prefix are simple predicates that Parquet can apply
    while scanning; the anchored regex then checks the full shape.
    """
    matches = [r for r in ROUTES if r[2] == template and method in r[0]]
    if not matches:
        raise ValueError(f"unknown route {method} {template}")
    _methods, pattern, _t = matches[0]
    df = requests.filter(F.col("method") == method)
    if _ID in pattern:
        prefix = pattern.split(_ID)[0]
        df = df.filter(F.col("path").startswith(prefix) & F.col("path").rlike("^" + pattern + "$"))
        df = df.withColumn("target_id", F.regexp_extract("path", "^" + pattern + "$", 1))
    else:
        df = df.filter(F.col("path") == pattern)
    v = J.parse(F.col("body"))
    return df.withColumn("v", v).withColumn("is_obj", J.is_object(F.col("v")))


def target_int(target: Column) -> Column:
    """A path id read as a positive integer, else NULL."""
    n = F.when(target.rlike(r"^[0-9]+$"), target.try_cast("bigint"))
    return F.when(n > 0, n)


def parse_request_log(requests: DataFrame) -> DataFrame:
    """One row per request: its route, the id in its path, and whether the body is a JSON object."""
    m, p = F.col("method"), F.col("path")
    return requests.select(
        "request_id",
        route_of(m, p).alias("route"),
        target_of(m, p).alias("target_id"),
        J.is_object(J.parse(F.col("body"))).alias("body_ok"),
    )


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Requests with an unknown route, an unreadable or missing body, or a body on a DELETE."""
    route = route_of(F.col("method"), F.col("path"))
    is_delete = F.col("method") == "DELETE"
    bad_body = ~J.is_object(J.parse(F.col("body")))
    problem = (
        F.when(route.isNull(), "route")
        .when(~is_delete & bad_body, "body")
        .when(is_delete & F.col("body").isNotNull(), "body_on_delete")
    )
    return requests.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "request_id", "ts", "method", "path", "actor_email", "body", "problem"
    )


def classify(requests: DataFrame) -> DataFrame:
    """Every request with its route, path id, parsed body (``v``) and ``is_obj``, computed once."""
    m, p = F.col("method"), F.col("path")
    return requests.select(
        "*", route_of(m, p).alias("route"), target_of(m, p).alias("target_id"), J.parse(F.col("body")).alias("v")
    ).withColumn("is_obj", J.is_object(F.col("v")))


def _typed(v: Column, key: str) -> Column:
    """A body key as its column's type, NULL where it can't be read as such."""
    kind = KEY_TYPES.get(key, "string")
    if kind == "string":
        return J.any_text(v, key)
    if kind == "date":
        return F.substring(J.text(v, key), 1, 10).try_cast("date")
    if kind.startswith("array"):
        return J.array_of(v, key, kind[len("array<") : -1])
    return J.number(v, key).try_cast(kind)


def typed_route_tables(classified: DataFrame) -> dict[str, DataFrame]:
    """One table per route with readable bodies, from the output of ``classify``: the request
    columns plus one typed column per body key."""
    out = {}
    for route, keys in BODY_KEYS.items():
        df = classified.filter((F.col("route") == route) & F.col("is_obj"))
        cols = [F.col(c) for c in ("request_id", "ts", "method", "path", "actor_email")]
        if "{" in route:
            cols.append(F.col("target_id"))
        out[route] = df.select(*cols, *[_typed(F.col("v"), k).alias(k) for k in keys])
    return out
