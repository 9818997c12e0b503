"""Change sets: batches of write requests applied to a snapshot as one merge.

Each operator returns a new snapshot (never modifying the one read) and a ``rejects`` frame
with a reason per refused request. Where one key receives several valid changes, the one with
the highest request id wins (``max_by``, one shuffle on the key). New rows get id = current
maximum + request id: unique, never reused, and computed without a global window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.scan import number_after
from hornero.functions.text import blank_to_null, email_key, fold, strip, trimmed_or_null
from hornero.operators.orders import ORDER_MODES, ORDER_STATUSES, size_code
from hornero.operators.parties import resolve_couriers


class Change(NamedTuple):
    """A merge result: the main output, the rejects and any further published tables."""

    result: DataFrame
    rejects: DataFrame
    tables: dict


def _rejects(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("request_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _winners(valid: DataFrame, key: str | list[str], value_cols: list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    packed = F.struct(*[F.col(c) for c in value_cols + ["request_id"]])
    return valid.groupBy(*keys).agg(F.max_by(packed, F.col("request_id")).alias("w")).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in value_cols], F.col("w.request_id").alias("set_by")
    )


def _next_ids(table: DataFrame, rows: DataFrame, id_col: str = "id") -> DataFrame:
    """New ids: the table's current maximum plus each row's request id."""
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    return rows.crossJoin(F.broadcast(top)).withColumn(id_col, F.col("_max") + F.col("request_id")).drop("_max")


# --- orders -----------------------------------------------------------------------------------

def set_order_status(events: DataFrame, order_lines: DataFrame) -> Change:
    """PATCH status events: the latest valid event per order sets the status of all its lines."""
    v = F.col("v")
    orders = order_lines.select("order_id").distinct().withColumn("_known", F.lit(True))
    ev = events.select(
        "request_id", "is_obj", J.any_text(v, "order_id").alias("order_id"), J.any_text(v, "estado").alias("estado")
    ).join(orders, "order_id", "left")
    reason = (
        F.when(~F.col("is_obj"), "bad_body")
        .when(~F.coalesce(F.col("estado").isin(*ORDER_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_known").isNull(), "not_found")
    )
    ev = ev.withColumn("reason", reason)
    win = _winners(ev.filter(F.col("reason").isNull()), "order_id", ["estado"])
    snap = order_lines.join(win, "order_id", "left").select(
        "order_id", "line_no", F.coalesce(F.col("estado"), F.col("status")).alias("status"), "set_by",
    )
    full = order_lines.join(win, "order_id", "left").withColumn("status", F.coalesce(F.col("estado"), F.col("status"))).drop(
        "estado", "set_by"
    )
    return Change(snap, _rejects(ev, F.col("reason")), {"order_lines": full})


def stored_callers(users: DataFrame) -> DataFrame:
    return users.groupBy(email_key(F.col("email")).alias("ek")).agg(F.min_by("email", "id").alias("caller_email"))


def _first_line(order_lines: DataFrame) -> DataFrame:
    return order_lines.groupBy("order_id").agg(F.min_by("cashier_email", "line_no").alias("owner"))


def _own_order_check(events: DataFrame, order_lines: DataFrame, users: DataFrame) -> DataFrame:
    ev = events.withColumn("ek", email_key(F.col("actor_email")))
    ev = ev.join(stored_callers(users), "ek", "left").join(_first_line(order_lines), F.col("target_id") == F.col("order_id"), "left")
    return ev


def delete_orders(events: DataFrame, order_lines: DataFrame, users: DataFrame) -> Change:
    """Delete every line of orders named by their own cashier; others are refused."""
    ev = _own_order_check(events, order_lines, users)
    reason = F.when(F.col("owner").isNull(), "not_found").when(
        F.col("caller_email").isNull() | (F.col("owner") != F.col("caller_email")), "forbidden"
    )
    ev = ev.withColumn("reason", reason)
    gone = ev.filter(F.col("reason").isNull()).select(F.col("order_id").alias("_gone")).distinct()
    remaining = order_lines.join(gone, order_lines["order_id"] == gone["_gone"], "left_anti")
    return Change(remaining.select("order_id", "line_no", "cashier_email"), _rejects(ev, F.col("reason")),
                  {"order_lines": remaining})


ORDER_REQUIRED = ("pizza_id", "quantity", "unit_price", "total_price", "pizza_size")


#: Columns that an edit gives to every line of its order.
ORDER_EDIT_COLUMNS = (
    "pizza_id", "quantity", "unit_price", "total_price", "pizza_size", "pizza_category", "pizza_name",
    "address", "recipe_id", "customer", "status", "mode",
)


def lacks_order_field(v: Column) -> Column:
    """Whether an edit leaves out something it needs."""
    return F.exists(F.array(*[J.absent(v, k) for k in ORDER_REQUIRED]), lambda x: x)


def order_edit_values(v: Column) -> list[Column]:
    """The values of ``ORDER_EDIT_COLUMNS`` in an edit's body."""
    rid = J.integer(v, "receta_id")
    values = (
        J.integer(v, "pizza_id"),
        J.number(v, "quantity").try_cast("int"),
        J.number(v, "unit_price").try_cast("decimal(10,2)"),
        J.number(v, "total_price").try_cast("decimal(10,2)"),
        size_code(J.any_text(v, "pizza_size")),
        blank_to_null(J.text(v, "pizza_category")),
        blank_to_null(J.text(v, "pizza_name")),
        blank_to_null(J.text(v, "orden_direccion")),
        F.when(rid != 0, rid),
        blank_to_null(J.text(v, "nombre")),
        F.coalesce(blank_to_null(J.text(v, "estado")), F.lit("pendiente")),
        F.coalesce(blank_to_null(J.text(v, "modo_entrega")), F.lit("para_llevar")),
    )
    return [value.alias(name) for name, value in zip(ORDER_EDIT_COLUMNS, values)]


def replace_orders(events: DataFrame, order_lines: DataFrame, users: DataFrame) -> Change:
    """Full order edits, only by the order's own cashier; the latest accepted edit per order
    rewrites every line. Status and mode fall back to their defaults when omitted."""
    v = F.col("v")
    ev = _own_order_check(events.filter(F.col("is_obj")), order_lines, users)
    reason = (
        F.when(F.col("owner").isNull(), "not_found")
        .when(F.col("caller_email").isNull() | (F.col("owner") != F.col("caller_email")), "forbidden")
        .when(lacks_order_field(v), "missing_field")
    )
    ev = ev.withColumn("reason", reason)
    vals = ev.filter(F.col("reason").isNull()).select("order_id", "request_id", *order_edit_values(v))
    cols = ORDER_EDIT_COLUMNS
    win = _winners(vals, "order_id", list(cols)).withColumnsRenamed({c: "n_" + c for c in cols})
    joined = order_lines.join(win, "order_id", "left")
    hit = F.col("set_by").isNotNull()
    full = joined.select(
        "order_id", "line_no",
        *[F.when(hit, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in cols],
        "cashier_email",
    )
    out = full.select("order_id", "line_no", "pizza_id", "quantity", "unit_price", "total_price", "pizza_size",
                      "status", "mode", "customer", "recipe_id")
    return Change(out, _rejects(ev, F.col("reason")), {"order_lines": full})


def patch_rows(table: DataFrame, patches: DataFrame, keys: list[str]) -> Change:
    """Partial updates: ``patches`` has the key columns, request_id and ``changes``
    (map<string,string>). Only named columns change; a named column with a NULL value is set to
    NULL, while an absent column keeps its value. Per key and column the latest patch wins."""
    editable = [c for c in table.columns if c not in keys]
    exploded = patches.select(*keys, "request_id", F.explode("changes").alias("col", "val")).filter(
        F.col("col").isin(*editable)
    )
    latest = exploded.groupBy(*keys, "col").agg(F.max_by(F.struct("val", "request_id"), "request_id").alias("w"))
    per_row = latest.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("col", F.col("w.val")))).alias("m"),
        F.max(F.col("w.request_id")).alias("set_by"),
    )
    known = table.select(*keys).distinct().withColumn("_known", F.lit(True))
    rejects = patches.join(known, keys, "left").select(
        "request_id", F.when(F.col("_known").isNull(), "not_found").alias("reason")
    ).filter(F.col("reason").isNotNull())
    joined = table.join(per_row, keys, "left")
    dtypes = dict(table.dtypes)
    out = joined.select(
        *keys,
        *[
            F.when(F.coalesce(F.map_contains_key("m", c), F.lit(False)), F.element_at("m", c).try_cast(dtypes[c]))
            .otherwise(F.col(c)).alias(c)
            for c in editable
        ],
        "set_by",
    )
    return Change(out, rejects, {})


#: The column that each key of an order patch changes and the values it allows; None allows NULL too.
PATCH_KEYS = {
    "pizza_id": ("pizza_id", "number >= 0"), "quantity": ("quantity", "number >= 1"), "unit_price": ("unit_price", "number >= 0"),
    "total_price": ("total_price", "number >= 0"), "pizza_size": ("pizza_size", ("S", "M", "L", "XL")), "pizza_category": ("pizza_category", None),
    "pizza_name": ("pizza_name", None), "orden_direccion": ("address", None), "receta_id": ("recipe_id", None), "estado": ("status", ORDER_STATUSES),
    "modo_entrega": ("mode", ORDER_MODES), "nombre": ("customer", None), "correo_cajero": ("cashier_email", "text"),
}


def patch_orders(patches: DataFrame, order_lines: DataFrame) -> Change:
    """Partial updates of whole orders: a named column changes on every line, NULL clears it.

    patches: patch_id, order_id, fields (a JSON object). A patch is refused as a whole: 'bad_body',
    'empty', 'unknown_field', 'bad_value' (not allowed in its column) or 'not_found'. The latest accepted
    patch that names a column sets it. The result has set_by, the last patch that changed the order.
    """
    types = dict(order_lines.dtypes)
    v = J.parse("fields")
    sent = F.from_json("fields", "map<string,string>")
    allowed = []
    for key, (column, rule) in PATCH_KEYS.items():
        whole = J.integer(v, key) if types[column] in ("int", "bigint") else J.number(v, key)
        number = whole.try_cast(types[column])
        if isinstance(rule, tuple):
            good = J.text(v, key).isin(*rule)
        elif rule == "text":
            good = F.length(strip(J.text(v, key))) > 0
        elif types[column] == "string":
            good = J.absent(v, key) | J.text(v, key).isNotNull()
        else:
            good = J.absent(v, key) | number.isNotNull() if rule is None else number >= int(rule[-1])
        allowed.append(F.coalesce(good, F.lit(False)) | J.kind(v, key).isNull())
    known = order_lines.select("order_id").distinct().withColumn("_known", F.lit(True))
    read = patches.withColumns({"sent": sent, "good": F.forall(F.array(*allowed), lambda x: x), "is_obj": J.is_object(v)}).join(known, "order_id", "left")
    reason = (
        F.when(~F.col("is_obj"), "bad_body").when(F.size("sent") == 0, "empty")
        .when(F.exists(F.map_keys("sent"), lambda key: ~key.isin(*PATCH_KEYS)), "unknown_field")
        .when(~F.col("good"), "bad_value").when(F.col("_known").isNull(), "not_found")
    )
    read = read.withColumn("reason", reason)
    latest = read.where("reason IS NULL").groupBy("order_id").agg(F.max("patch_id").alias("set_by"), *[
        F.max(F.when(F.map_contains_key("sent", key), F.struct("patch_id", F.col("sent")[key].alias("value")))).alias(f"new_{column}")
        for key, (column, _) in PATCH_KEYS.items()
    ])
    changed = {column for column, _ in PATCH_KEYS.values()}
    full = order_lines.join(latest, "order_id", "left").select(*[
        F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.value").try_cast("decimal(38,10)" if types[c] != "string" else "string").cast(types[c]))
        .otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in order_lines.columns
    ], "set_by")
    rejects = read.where("reason IS NOT NULL").select(F.col("patch_id").alias("request_id"), "reason")
    return Change(full, rejects, {"order_lines": full.drop("set_by")})


# --- deliveries and couriers -------------------------------------------------------------------

def delivery_reports(events: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Couriers' status reports with delivery_id, order_id, estado and reason, NULL if they count."""
    v = F.col("v")
    known = deliveries.select(F.col("id").alias("delivery_id"), "order_id", F.lit(True).alias("_known"))
    ev = resolve_couriers(events, couriers).withColumns({
        "delivery_id": F.col("target_id").try_cast("bigint"), "estado": J.any_text(v, "nuevoEstado"),
    }).join(known, "delivery_id", "left")
    reason = (
        F.when(~F.col("is_obj"), "bad_body")
        .when(~F.col("authorized"), "unauthorized")
        .when(~F.coalesce(F.col("estado").isin(*ORDER_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_known").isNull(), "not_found")
    )
    return ev.withColumn("reason", reason).drop("_known")


def sync_delivery_status(events: DataFrame, deliveries: DataFrame, couriers: DataFrame, order_lines: DataFrame) -> Change:
    """Courier reports set a delivery's status (latest valid report wins) and copy it to every
    line of the delivery's order. Any authorised courier may report any delivery."""
    ev = delivery_reports(events, deliveries, couriers)
    win = _winners(ev.filter(F.col("reason").isNull()), "delivery_id", ["estado"])
    new_deliveries = deliveries.join(win, deliveries["id"] == win["delivery_id"], "left").withColumn(
        "status", F.coalesce(F.col("estado"), F.col("status"))
    )
    snap = new_deliveries.select("id", "order_id", "status", "set_by")
    per_order = new_deliveries.filter(F.col("set_by").isNotNull()).groupBy("order_id").agg(
        F.max_by("status", "set_by").alias("_st")
    )
    new_orders = order_lines.join(per_order, "order_id", "left").withColumn(
        "status", F.coalesce(F.col("_st"), F.col("status"))
    ).drop("_st")
    return Change(snap, _rejects(ev, F.col("reason")), {
        "deliveries": new_deliveries.drop("delivery_id", "estado", "set_by"),
        "order_lines": new_orders,
    })


def set_courier_status(events: DataFrame, couriers: DataFrame) -> Change:
    """Courier status requests, the courier found by email or phone (the path id is ignored);
    any non-empty status text is allowed."""
    v = F.col("v")
    ev = resolve_couriers(events.filter(F.col("is_obj")), couriers)
    estado = J.any_text(v, "estado")
    ev = ev.withColumn("estado", estado)
    reason = F.when(F.col("courier_id").isNull(), "not_found").when(
        F.col("estado").isNull() | (F.length(strip(F.col("estado"))) == 0), "bad_status"
    )
    ev = ev.withColumn("reason", reason)
    bad_body = events.filter(~F.col("is_obj")).select("request_id", F.lit("bad_body").alias("reason"))
    win = _winners(ev.filter(F.col("reason").isNull()), "courier_id", ["estado"])
    full = couriers.join(win, couriers["id"] == win["courier_id"], "left").withColumn(
        "status", F.coalesce(F.col("estado"), F.col("status"))
    )
    return Change(full.select("id", "status", "set_by"), _rejects(ev, F.col("reason")).unionByName(bad_body),
                  {"couriers": full.select(*couriers.columns)})


def delete_couriers(events: DataFrame, couriers: DataFrame, deliveries: DataFrame) -> Change:
    """Remove couriers by id unless a delivery references them."""
    ev = events.withColumn("cid", F.col("target_id").try_cast("bigint"))
    known = couriers.select(F.col("id").alias("cid"), F.lit(True).alias("_known"))
    busy = deliveries.select(F.col("courier_id").alias("cid")).filter(F.col("cid").isNotNull()).distinct().withColumn(
        "_busy", F.lit(True)
    )
    ev = ev.join(known, "cid", "left").join(busy, "cid", "left")
    reason = F.when(F.col("_known").isNull(), "not_found").when(F.col("_busy").isNotNull(), "has_deliveries")
    ev = ev.withColumn("reason", reason)
    gone = ev.filter(F.col("reason").isNull()).select("cid").distinct()
    remaining = couriers.join(gone, couriers["id"] == gone["cid"], "left_anti")
    return Change(remaining, _rejects(ev, F.col("reason")), {"couriers": remaining})


# --- users ------------------------------------------------------------------------------------

def _user_values(v: Column) -> list[Column]:
    return [
        J.any_text(v, "nombre").alias("name"),
        J.any_text(v, "email").alias("email"),
        J.any_text(v, "telefono").alias("phone"),
        F.lower(J.any_text(v, "rol")).alias("role"),
        F.lower(J.any_text(v, "estado")).alias("status"),
    ]


def append_users(events: DataFrame, users: DataFrame, checked: DataFrame, collisions: DataFrame) -> Change:
    """New users from create requests that pass the field rules and the email check."""
    ev = events.join(checked.select("request_id", "valid"), "request_id", "left").join(
        collisions.select("request_id", F.lit(True).alias("_dup")), "request_id", "left"
    )
    reason = F.when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid").when(F.col("_dup").isNotNull(), "duplicate")
    ev = ev.withColumn("reason", reason)
    ok = ev.filter(F.col("reason").isNull()).select("request_id", *_user_values(F.col("v")), F.col("ts").alias("created_at"))
    new = _next_ids(users, ok).select("request_id", "id", "name", "email", "phone", "role", "status", "created_at")
    table = users.unionByName(new.drop("request_id"))
    return Change(new, _rejects(ev, F.col("reason")), {"app_users": table})


def replace_users(events: DataFrame, users: DataFrame, checked: DataFrame, collisions: DataFrame) -> Change:
    """User edits: the latest accepted request per id rewrites name, email, phone, role, status."""
    ev = events.withColumn("uid", F.col("target_id").try_cast("bigint"))
    known = users.select(F.col("id").alias("uid"), F.lit(True).alias("_known"))
    ev = ev.join(known, "uid", "left").join(checked.select("request_id", "valid"), "request_id", "left").join(
        collisions.select("request_id", F.lit(True).alias("_dup")), "request_id", "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid")
        .when(F.col("_dup").isNotNull(), "duplicate")
    )
    ev = ev.withColumn("reason", reason)
    vals = ev.filter(F.col("reason").isNull()).select("uid", "request_id", *_user_values(F.col("v")))
    cols = ["name", "email", "phone", "role", "status"]
    win = _winners(vals.toDF("uid", "request_id", *["n_" + c for c in cols]), "uid", ["n_" + c for c in cols])
    joined = users.join(win, users["id"] == win["uid"], "left")
    hit = F.col("set_by").isNotNull()
    out = joined.select("id", *[F.when(hit, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in cols], "created_at")
    return Change(out, _rejects(ev, F.col("reason")), {"app_users": out})


def delete_users(users: DataFrame, emails: DataFrame) -> Change:
    """Hard-delete users by email, compared trimmed and lower-cased. emails: request_id, email.
    Unknown emails are refused ('not_found')."""
    keyed = users.select(email_key(F.col("email")).alias("k")).distinct().withColumn("_known", F.lit(True))
    ev = emails.withColumn("k", email_key(F.col("email"))).join(keyed, "k", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "not_found")
    )
    gone = ev.filter(F.col("reason").isNull()).select("k").distinct()
    remaining = users.withColumn("k", email_key(F.col("email"))).join(gone, "k", "left_anti").drop("k")
    return Change(remaining, _rejects(ev, F.col("reason")), {"app_users": remaining})


# --- ingredients and recipes -------------------------------------------------------------------

def _ingredient_values(v: Column) -> list[Column]:
    return [
        strip(J.text(v, "nombre")).alias("name"),
        strip(J.text(v, "unidad_medida")).alias("unit"),
        J.number(v, "costo_unitario").try_cast("decimal(10,2)").alias("unit_cost"),
        trimmed_or_null(J.text(v, "alergenos")).alias("allergens"),
        J.integer(v, "vida_util").try_cast("int").alias("shelf_life"),
        trimmed_or_null(J.text(v, "proveedor")).alias("supplier"),
    ]


def append_ingredients(events: DataFrame, ingredients: DataFrame, checked: DataFrame, collisions: DataFrame) -> Change:
    ev = events.join(checked.select("request_id", "valid"), "request_id", "left").join(
        collisions.select("request_id", F.lit(True).alias("_dup")), "request_id", "left"
    )
    reason = F.when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid").when(F.col("_dup").isNotNull(), "duplicate")
    ev = ev.withColumn("reason", reason)
    ok = ev.filter(F.col("reason").isNull()).select(
        "request_id", *_ingredient_values(F.col("v")), F.lit(True).alias("active"), F.col("ts").alias("created_at")
    )
    new = _next_ids(ingredients, ok).select(
        "request_id", "id", "name", "unit", "unit_cost", "allergens", "shelf_life", "supplier", "active", "created_at"
    )
    return Change(new, _rejects(ev, F.col("reason")), {"ingredients": ingredients.unionByName(new.drop("request_id"))})


def replace_ingredients(events: DataFrame, ingredients: DataFrame, checked: DataFrame, collisions: DataFrame) -> Change:
    ev = events.withColumn("iid", F.col("target_id").try_cast("bigint"))
    known = ingredients.filter(F.col("active")).select(F.col("id").alias("iid"), F.lit(True).alias("_known"))
    ev = ev.join(known, "iid", "left").join(checked.select("request_id", "valid"), "request_id", "left").join(
        collisions.select("request_id", F.lit(True).alias("_dup")), "request_id", "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), "not_found")
        .when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid")
        .when(F.col("_dup").isNotNull(), "duplicate")
    )
    ev = ev.withColumn("reason", reason)
    cols = ["name", "unit", "unit_cost", "allergens", "shelf_life", "supplier"]
    vals = ev.filter(F.col("reason").isNull()).select("iid", "request_id", *_ingredient_values(F.col("v")))
    win = _winners(vals.toDF("iid", "request_id", *["n_" + c for c in cols]), "iid", ["n_" + c for c in cols])
    joined = ingredients.join(win, ingredients["id"] == win["iid"], "left")
    hit = F.col("set_by").isNotNull()
    out = joined.select(
        "id", *[F.when(hit, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in cols], "active", "created_at"
    )
    return Change(out, _rejects(ev, F.col("reason")), {"ingredients": out})


def soft_delete_rows(ing_events: DataFrame, recipe_events: DataFrame, ingredients: DataFrame, recipes: DataFrame,
                     deletable: DataFrame) -> Change:
    """Clear the active flag of deleted ingredients (only when deletable, judged on the snapshot
    before the batch) and recipes (always)."""
    ie = ing_events.withColumn("tid", F.col("target_id").try_cast("bigint"))
    active_ing = ingredients.filter(F.col("active")).select(F.col("id").alias("tid"), F.lit(True).alias("_known"))
    free = deletable.select(F.col("id").alias("tid"), F.lit(True).alias("_free"))
    ie = ie.join(active_ing, "tid", "left").join(free, "tid", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "not_found").when(F.col("_free").isNull(), "in_use")
    )
    re_ = recipe_events.withColumn("tid", F.col("target_id").try_cast("bigint"))
    active_rec = recipes.filter(F.col("active")).select(F.col("id").alias("tid"), F.lit(True).alias("_known"))
    re_ = re_.join(active_rec, "tid", "left").withColumn("reason", F.when(F.col("_known").isNull(), "not_found"))
    gone_i = ie.filter(F.col("reason").isNull()).select("tid").distinct()
    gone_r = re_.filter(F.col("reason").isNull()).select("tid").distinct()
    new_ing = ingredients.join(gone_i.withColumn("_g", F.lit(True)), ingredients["id"] == gone_i["tid"], "left").withColumn(
        "active", F.when(F.col("_g").isNotNull(), F.lit(False)).otherwise(F.col("active"))
    ).drop("tid", "_g")
    new_rec = recipes.join(gone_r.withColumn("_g", F.lit(True)), recipes["id"] == gone_r["tid"], "left").withColumn(
        "active", F.when(F.col("_g").isNotNull(), F.lit(False)).otherwise(F.col("active"))
    ).drop("tid", "_g")
    changed = gone_i.select(F.lit("ingredient").alias("entity"), F.col("tid").alias("id")).unionByName(
        gone_r.select(F.lit("recipe").alias("entity"), F.col("tid").alias("id"))
    )
    rejects = _rejects(ie, F.col("reason")).unionByName(_rejects(re_, F.col("reason")))
    return Change(changed, rejects, {"ingredients": new_ing, "recipes": new_rec})


RECIPE_LINE_TYPE = "array<struct<ingredient_id:bigint,qty:decimal(10,2)>>"


def save_recipes(events: DataFrame, recipes: DataFrame, lines: DataFrame, ingredients: DataFrame,
                 checked: DataFrame) -> Change:
    """Create or update recipes with all their lines, one unit per request.

    ``events`` are recipe create and update requests (target NULL for a create). Refusals in
    order: invalid fields, update of a recipe that is not active, a line naming no active
    ingredient, and (type, size) taken by another active recipe or an earlier accepted request.
    """
    v = F.col("v")
    items = J.array_of(v, "ingredientes", "variant")
    ev = events.withColumn("tid", F.col("target_id").try_cast("bigint")).join(
        checked.select("request_id", "valid"), "request_id", "left"
    )
    # Lines of each request, in order, with a flag for orphans.
    exploded = ev.select("request_id", F.posexplode(items).alias("pos", "it")).select(
        "request_id", "pos",
        J.integer(F.col("it"), "ingrediente_id").alias("ingredient_id"),
        F.round(J.number(F.col("it"), "cantidad_requerida"), 2).try_cast("decimal(10,2)").alias("qty"),
    )
    act = ingredients.filter(F.col("active")).select(F.col("id").alias("ingredient_id"), F.lit(True).alias("_ok"))
    per_req = exploded.join(act, "ingredient_id", "left").groupBy("request_id").agg(
        F.bool_and(F.col("_ok").isNotNull()).alias("lines_ok"),
        F.sort_array(F.collect_list(F.struct("pos", "ingredient_id", "qty"))).alias("ls"),
    )
    active = recipes.filter(F.col("active"))
    known = active.select(F.col("id").alias("tid"), F.lit(True).alias("_known"))
    key = F.concat_ws("|", fold(strip(J.text(v, "tipo_pizza"))), fold(strip(J.text(v, "tamano"))))
    taken = active.groupBy(F.concat_ws("|", fold(strip(F.col("type"))), fold(strip(F.col("size")))).alias("key")).agg(
        F.min("id").alias("s1"), F.max("id").alias("s2")
    )
    ev = ev.withColumn("key", key).join(known, "tid", "left").join(per_req, "request_id", "left").join(taken, "key", "left")
    is_update = F.col("method") == "PUT"
    clash = F.col("s1").isNotNull() & ~(is_update & (F.col("s1") == F.col("tid")) & (F.col("s2") == F.col("tid")))
    pre = (
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), "invalid")
        .when(is_update & F.col("_known").isNull(), "not_found")
        .when(~F.coalesce(F.col("lines_ok"), F.lit(True)), "orphan")
        .when(clash, "duplicate")
    )
    ev = ev.withColumn("reason", pre)
    # Within the batch the first eligible request for a key takes it; later ones for the same
    # key are refused unless they update that same recipe.
    tgt = F.when(is_update, F.col("tid")).otherwise(-F.col("request_id"))
    ev = ev.withColumn("tgt", tgt)
    first = ev.filter(F.col("reason").isNull()).groupBy("key").agg(F.min_by("tgt", "request_id").alias("owner"))
    ev = ev.join(first, "key", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("tgt") != F.col("owner")), "duplicate").otherwise(F.col("reason"))
    )
    ok = ev.filter(F.col("reason").isNull())
    tol = F.when(J.absent(v, "tolerancia_merma"), F.lit(5).cast("decimal(5,2)")).otherwise(
        F.round(J.number(v, "tolerancia_merma"), 2).try_cast("decimal(5,2)")
    )
    accepted = ok.select(
        "request_id", "tid", "method", "ts",
        strip(J.text(v, "nombre")).alias("name"),
        strip(J.text(v, "tipo_pizza")).alias("type"),
        strip(J.text(v, "tamano")).alias("size"),
        F.round(J.number(v, "precio_base"), 2).try_cast("decimal(10,2)").alias("base_price"),
        tol.alias("waste_tolerance"),
        F.transform("ls", lambda x: F.struct(x["ingredient_id"].alias("ingredient_id"), x["qty"].alias("qty")))
        .cast(RECIPE_LINE_TYPE).alias("lines"),
    )
    result = accepted.select("request_id", "name", "type", "size", "base_price", "waste_tolerance", "lines")
    # New snapshots: the latest accepted update per recipe replaces it and all its lines.
    upd = accepted.filter(F.col("method") == "PUT")
    cols = ["name", "type", "size", "base_price", "waste_tolerance"]
    win = _winners(upd.select("tid", "request_id", *[F.col(c).alias("n_" + c) for c in cols + ["lines"]]),
                   "tid", ["n_" + c for c in cols + ["lines"]])
    rec = recipes.join(win, recipes["id"] == win["tid"], "left")
    hit = F.col("set_by").isNotNull()
    kept = rec.select("id", *[F.when(hit, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in cols],
                      "active", "created_at")
    created = _next_ids(recipes, accepted.filter(F.col("method") == "POST")).select(
        "id", *cols, F.lit(True).alias("active"), F.col("ts").alias("created_at"), "lines", "request_id"
    )
    new_recipes = kept.unionByName(created.select("id", *cols, "active", "created_at"))
    replaced = win.select(F.col("tid").alias("rid"))
    old_lines = lines.join(replaced, lines["recipe_id"] == replaced["rid"], "left_anti")
    fresh = win.select(F.col("tid").alias("recipe_id"), "set_by", F.posexplode("n_lines").alias("pos", "l")).unionByName(
        created.select(F.col("id").alias("recipe_id"), F.col("request_id").alias("set_by"), F.posexplode("lines").alias("pos", "l"))
    )
    fresh = number_after(lines, fresh, ["set_by", "pos"]).select(
        "id", "recipe_id", F.col("l.ingredient_id").alias("ingredient_id"), F.col("l.qty").alias("qty"),
    )
    new_lines = old_lines.unionByName(fresh)
    return Change(result, _rejects(ev, F.col("reason")), {"recipes": new_recipes, "recipe_lines": new_lines})
