"""Data-quality jobs over the request log: field rules, key collisions, orphan references and
caller roles. Each returns one row per checked request; nothing aborts a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions import rules as R
from hornero.functions.text import email_key, fold, strip
from hornero.sources import requests as rq

RECIPE_SIZES = ("PEQUEÑA", "MEDIANA", "GRANDE", "FAMILIAR")
MOVEMENT_KINDS = ("ENTRADA", "SALIDA")
USER_ROLES = ("admin", "cajero", "domiciliario", "supervisor")
USER_STATUSES = ("activo", "inactivo")
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"


def errors_of(codes: list[Column]) -> Column:
    """Field codes of an object body, in rule order."""
    return F.array_compact(F.array(*codes))


def _with_errors(df: DataFrame, codes: list[Column]) -> DataFrame:
    e = R.errors(F.col("v"), F.col("is_obj"), codes)
    return df.select("request_id", e.alias("errors")).withColumn("valid", F.size("errors") == 0)


def _routes(requests: DataFrame, routes: list[tuple[str, str]]) -> DataFrame:
    out = None
    for m, t in routes:
        part = rq.for_route(requests, m, t)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def ingredient_codes(v: Column) -> list[Column]:
    return [
        R.text_rule(v, "nombre", max_len=100),
        R.text_rule(v, "unidad_medida", max_len=20),
        R.number_rule(v, "costo_unitario", positive=True),
        R.text_rule(v, "alergenos", required=False, max_len=500),
        R.number_rule(v, "vida_util", integer=True, positive=True),
        R.text_rule(v, "proveedor", required=False, max_len=100),
    ]


def lot_codes(v: Column) -> list[Column]:
    return [
        R.number_rule(v, "ingrediente_id", integer=True, positive=True),
        R.number_rule(v, "cantidad_disponible", minimum=0),
        R.number_rule(v, "min_threshold", minimum=0),
        R.text_rule(v, "lote", max_len=50),
        R.iso_date_rule(v, "fecha_vencimiento"),
    ]


def movement_codes(v: Column) -> list[Column]:
    return [
        R.number_rule(v, "ingrediente_id", integer=True, positive=True),
        R.text_rule(v, "tipo_movimiento", enum=MOVEMENT_KINDS),
        R.text_rule(v, "motivo", max_len=100),
        R.number_rule(v, "cantidad", positive=True),
        R.text_rule(v, "referencia", required=False, max_len=100),
        R.text_rule(v, "usuario", max_len=50),
        R.text_rule(v, "lote", required=False, max_len=50),
    ]


def _recipe_lines_ok(v: Column) -> Column:
    items = J.array_of(v, "ingredientes", "variant")

    def item_ok(x: Column) -> Column:
        obj = F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))
        iid = J.integer(x, "ingrediente_id")
        qty = J.number(x, "cantidad_requerida")
        return obj & F.coalesce((iid > 0) & (qty > 0), F.lit(False))

    return F.forall(items, item_ok)


def recipe_codes(v: Column) -> list[Column]:
    k = J.kind(v, "ingredientes")
    items = J.array_of(v, "ingredientes", "variant")
    lines = (
        F.when(k.isNull() | (k == "VOID"), F.lit("ingredientes:required"))
        .when(~k.startswith("ARRAY"), F.lit("ingredientes:type"))
        .when(F.size(items) < 1, F.lit("ingredientes:min"))
        .when(~_recipe_lines_ok(v), F.lit("ingredientes:item"))
    )
    return [
        R.text_rule(v, "nombre", max_len=100),
        R.text_rule(v, "tipo_pizza", max_len=50),
        R.text_rule(v, "tamano", enum=RECIPE_SIZES),
        R.number_rule(v, "precio_base", positive=True),
        R.number_rule(v, "tolerancia_merma", required=False, between=(0, 100)),
        lines,
    ]


def stock_check_codes(v: Column, prepare: Column) -> list[Column]:
    cantidad_required = R.number_rule(v, "cantidad", integer=True, positive=True)
    cantidad_optional = R.number_rule(v, "cantidad", required=False, integer=True, positive=True)
    return [
        R.number_rule(v, "receta_id", integer=True, positive=True),
        F.when(prepare, cantidad_required).otherwise(cantidad_optional),
        F.when(prepare, R.text_rule(v, "usuario", max_len=50)),
        F.when(prepare, R.text_rule(v, "referencia", required=False, max_len=100)),
    ]


def order_codes(v: Column) -> list[Column]:
    modo = J.text(v, "modo_entrega")
    return [
        R.text_rule(v, "pizza_size"),
        R.number_rule(v, "total_price"),
        R.text_rule(v, "nombre"),
        R.text_rule(v, "pizza_name"),
        R.text_rule(v, "modo_entrega"),
        R.number_rule(v, "quantity", positive=True, positive_when_missing=True),
        R.number_rule(v, "unit_price", positive=True, positive_when_missing=True),
        R.text_rule(v, "orden_direccion", when=F.coalesce(modo == "domicilio", F.lit(False))),
    ]


def user_codes(v: Column) -> list[Column]:
    return [
        R.text_rule(v, "nombre"),
        R.text_rule(v, "email", pattern=EMAIL_PATTERN),
        R.text_rule(v, "telefono"),
        R.text_rule(v, "rol", enum=USER_ROLES, lower_enum=True),
        R.text_rule(v, "estado", enum=USER_STATUSES, lower_enum=True),
    ]


INGREDIENT_ROUTES = [("POST", "/api/ingredientes"), ("PUT", "/api/ingredientes/{id}")]
LOT_ROUTES = [("POST", "/api/stock")]
MOVEMENT_ROUTES = [("POST", "/api/stock/entrada"), ("POST", "/api/stock/salida")]
RECIPE_ROUTES = [("POST", "/api/recetas"), ("PUT", "/api/recetas/{id}")]
STOCK_CHECK_ROUTES = [("POST", "/api/validaciones/preparar-receta"), ("POST", "/api/validaciones/stock-suficiente")]
ORDER_ROUTES = [("POST", "/api/ordenes"), ("PUT", "/api/ordenes/{order_id}")]
USER_ROUTES = [("POST", "/usuarios"), ("PUT", "/usuarios/{id}")]


def validate_ingredient_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, INGREDIENT_ROUTES), ingredient_codes(F.col("v")))


def validate_lot_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, LOT_ROUTES), lot_codes(F.col("v")))


def validate_movement_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, MOVEMENT_ROUTES), movement_codes(F.col("v")))


def validate_recipe_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, RECIPE_ROUTES), recipe_codes(F.col("v")))


def validate_stock_check_requests(requests: DataFrame) -> DataFrame:
    df = _routes(requests, STOCK_CHECK_ROUTES)
    prepare = F.col("path") == "/api/validaciones/preparar-receta"
    return _with_errors(df, stock_check_codes(F.col("v"), prepare))


def validate_order_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, ORDER_ROUTES), order_codes(F.col("v")))


def validate_user_requests(requests: DataFrame) -> DataFrame:
    return _with_errors(_routes(requests, USER_ROUTES), user_codes(F.col("v")))


# --- key collisions ------------------------------------------------------------------------------

def _collisions(reqs: DataFrame, table: DataFrame, table_key: Column, key_name: str) -> DataFrame:
    """Shared logic: ``reqs`` has request_id, target (NULL for a new row) and key.

    'existing' when another stored row (not the target) has the key; else 'batch' when an
    earlier request has the key and a different target. Both checks are joins on the key; the
    batch check takes, per key, the first request and the first two distinct targets instead of
    pairing requests with each other.
    """
    stored = table.select(F.col("id").alias("sid"), table_key.alias("key"))
    per_key = stored.groupBy("key").agg(F.min("sid").alias("s1"), F.max("sid").alias("s2"), F.count(F.lit(1)).alias("sn"))
    r = reqs.join(per_key, "key", "left")
    existing = F.col("sn").isNotNull() & ~(
        (F.col("sn") == 1) & F.col("target").isNotNull() & (F.col("s1") == F.col("target"))
    )
    # Earlier requests with the same key: the earliest one and the earliest with another target.
    # A POST (target NULL) is its own target, so every POST differs from every other request.
    tgt = F.coalesce(F.col("target"), -F.col("request_id"))
    keyed = r.withColumn("tgt", tgt)
    firsts = keyed.groupBy("key").agg(
        F.min_by(F.struct("request_id", "tgt"), F.col("request_id")).alias("a"),
    )
    seconds = (
        keyed.join(firsts.select("key", F.col("a.tgt").alias("tgt1")), "key")
        .filter(F.col("tgt") != F.col("tgt1"))
        .groupBy("key")
        .agg(F.min("request_id").alias("b_id"))
    )
    k = keyed.join(firsts.select("key", F.col("a.request_id").alias("a_id"), F.col("a.tgt").alias("a_tgt")), "key", "left").join(
        seconds, "key", "left"
    )
    # An earlier request with a different target exists when the first request for the key is
    # earlier and differs, or the first request with a target other than the first one is earlier.
    batch = ((F.col("a_id") < F.col("request_id")) & (F.col("a_tgt") != F.col("tgt"))) | (
        (F.col("b_id") < F.col("request_id")) & (F.col("a_tgt") == F.col("tgt"))
    )
    conflict = F.when(existing, "existing").when(batch, "batch")
    return k.select("request_id", F.col("key").alias(key_name), conflict.alias("conflict")).filter(
        F.col("conflict").isNotNull()
    )


def name_key(c: Column) -> Column:
    return fold(strip(c))


def ingredient_name_requests(requests: DataFrame) -> DataFrame:
    """Ingredient create/update requests with a non-empty text name: request_id, target, key."""
    post = rq.for_route(requests, "POST", "/api/ingredientes").select("request_id", "v", "is_obj", F.lit(None).cast("bigint").alias("target"))
    put = rq.for_route(requests, "PUT", "/api/ingredientes/{id}").select(
        "request_id", "v", "is_obj", rq.target_int(F.col("target_id")).alias("target")
    )
    df = post.unionByName(put).filter(F.col("is_obj"))
    name = J.text(F.col("v"), "nombre")
    return df.select("request_id", "target", name_key(name).alias("key")).filter(
        F.col("key").isNotNull() & (F.length("key") > 0)
    )


def duplicate_ingredient_names(requests: DataFrame, ingredients: DataFrame) -> DataFrame:
    return _collisions(ingredient_name_requests(requests), ingredients, name_key(F.col("name")), "name_key")


def user_email_requests(requests: DataFrame) -> DataFrame:
    post = rq.for_route(requests, "POST", "/usuarios").select("request_id", "v", "is_obj", F.lit(None).cast("bigint").alias("target"))
    put = rq.for_route(requests, "PUT", "/usuarios/{id}").select(
        "request_id", "v", "is_obj", rq.target_int(F.col("target_id")).alias("target")
    )
    df = post.unionByName(put).filter(F.col("is_obj"))
    email = J.text(F.col("v"), "email")
    return df.select("request_id", "target", email_key(email).alias("key")).filter(
        F.col("key").isNotNull() & (F.length("key") > 0)
    )


def duplicate_user_emails(requests: DataFrame, users: DataFrame) -> DataFrame:
    return _collisions(user_email_requests(requests), users, email_key(F.col("email")), "email_key")


# --- orphan references and caller roles ---------------------------------------------------------

def orphan_request_refs(requests: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Stock and recipe requests naming an ingredient id that is not an active ingredient."""
    single = [
        rq.for_route(requests, "POST", p).filter(F.col("is_obj")).select(
            "request_id", J.integer(F.col("v"), "ingrediente_id").alias("ref")
        )
        for p in ("/api/stock", "/api/stock/entrada", "/api/stock/salida")
    ]
    recipe_parts = []
    for m, t in RECIPE_ROUTES:
        df = rq.for_route(requests, m, t).filter(F.col("is_obj"))
        items = J.array_of(F.col("v"), "ingredientes", "variant")
        recipe_parts.append(
            df.select("request_id", F.explode(items).alias("it")).select(
                "request_id", J.integer(F.col("it"), "ingrediente_id").alias("ref")
            )
        )
    refs = single[0]
    for p in single[1:] + recipe_parts:
        refs = refs.unionByName(p)
    refs = refs.filter(F.col("ref").isNotNull())
    active = ingredients.filter(F.col("active")).select(F.col("id").alias("ref"))
    bad = refs.join(active, "ref", "left_anti")
    return bad.groupBy("request_id").agg(F.sort_array(F.collect_set("ref")).alias("bad_ids"))


def required_role(path: Column) -> Column:
    def under(prefix: str) -> Column:
        return (path == prefix) | path.startswith(prefix + "/")

    return (
        F.when(under("/api/ingredientes") | under("/api/recetas") | under("/api/stock"), "admin")
        .when(path == "/api/validaciones/preparar-receta", "any")
        .when(under("/api/ordenes"), "cajero")
    )


def audit_actor_roles(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per request: the role its route needs, the caller's role and a verdict. User status is not
    consulted; this audits data, it does not grant access."""
    u = users.groupBy(email_key(F.col("email")).alias("ek")).agg(F.min_by("role", "id").alias("role"))
    r = requests.select("request_id", "actor_email", required_role(F.col("path")).alias("required_role"),
                        email_key(F.col("actor_email")).alias("ek"))
    df = r.join(u, "ek", "left")
    verdict = (
        F.when(F.col("required_role").isNull(), "open")
        .when(F.col("actor_email").isNull() | F.col("role").isNull(), "unknown_user")
        .when((F.col("required_role") != "any") & (F.lower(F.col("role")) != F.col("required_role")), "wrong_role")
        .otherwise("allowed")
    )
    return df.select("request_id", "required_role", "role", verdict.alias("verdict"))
