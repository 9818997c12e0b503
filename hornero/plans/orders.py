"""Order jobs: request normalisation and pricing, tickets, searches, deliveries and status merges."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.text import email_key
from hornero.operators import changes as ch
from hornero.operators import ledger as lg
from hornero.operators import order_replay as replay
from hornero.operators import orders as od
from hornero.operators import parties as pt
from hornero.operators import quality as q
from hornero.operators import recipes as rec
from hornero.session import use_utc
from hornero.sources import requests as rq
from hornero.sources.tables import Tables
from hornero.sources.versions import State, default_out, publish

# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_FOLD = "translate(lower({}), 'áéíóúüñ', 'aeiouun')"

ORDER_TICKETS_SQL = """
SELECT order_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS total,
       arg_min({'c': customer}, line_no).c AS customer, arg_min({'s': status}, line_no).s AS status,
       arg_min({'e': cashier_email}, line_no).e AS cashier_email,
       string_agg(coalesce(pizza_name, 'null') || ' ' ||
                  CASE pizza_size WHEN 'S' THEN 'Pequeña' WHEN 'M' THEN 'Mediana' WHEN 'L' THEN 'Grande'
                                  WHEN 'XL' THEN 'Familiar' ELSE pizza_size END || ' x' || quantity, ', '
                  ORDER BY line_no) AS items,
       CAST(count(*) AS BIGINT) AS line_count
FROM order_lines GROUP BY order_id"""

SEARCH_ORDERS_SQL = f"""
SELECT order_id, line_no, customer, status, cashier_email, total_price FROM order_lines
WHERE {_FOLD.format('customer')} LIKE '%' || {_FOLD.format("'jose'")} || '%'"""

ORDERS_BY_CASHIER_SQL = f"""
SELECT order_id, line_no, cashier_email, status, total_price FROM order_lines
WHERE {_FOLD.format('cashier_email')} IN (SELECT {_FOLD.format('email')} FROM app_users WHERE id = 2)"""

RESOLVE_COURIERS_SQL = f"""
WITH ev AS (
    SELECT request_id,
           CASE WHEN json_type(body, '$.correo') = 'VARCHAR' THEN json_extract_string(body, '$.correo') END AS correo,
           CASE WHEN json_type(body, '$.telefono') NOT IN ('NULL') THEN json_extract_string(body, '$.telefono') END AS tel
    FROM api_requests
    WHERE method = 'PUT' AND (regexp_full_match(path, '/api/domicilios/[^/]+/estado')
                              OR regexp_full_match(path, '/api/repartidores/[^/]+/estado'))
      AND json_valid(body) AND json_type(body) = 'OBJECT'
), keyed AS (
    SELECT request_id,
           CASE WHEN length(trim(correo)) > 0 THEN 'email' WHEN length(trim(tel)) > 0 THEN 'phone' END AS matched_by,
           correo, tel FROM ev
)
SELECT k.request_id, k.matched_by, min(c.id) AS courier_id,
       coalesce(arg_min(coalesce({_FOLD.format('trim(c.status)')}, '') <> 'inactivo', c.id), false) AS authorized
FROM keyed k LEFT JOIN couriers c ON
    (k.matched_by = 'email' AND {_FOLD.format('c.email')} = {_FOLD.format('k.correo')})
    OR (k.matched_by = 'phone' AND c.phone = k.tel)
GROUP BY k.request_id, k.matched_by"""


_NUM = """CASE WHEN json_type(body, '$.{k}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
     THEN TRY_CAST(trim(json_extract_string(body, '$.{k}')) AS DECIMAL(38,10)) END"""
_TEXT = "CASE WHEN json_type(body, '$.{k}') = 'VARCHAR' THEN json_extract_string(body, '$.{k}') END"
_SENT = "CASE WHEN json_type(body, '$.{k}') <> 'NULL' THEN json_extract_string(body, '$.{k}') END"
_BLANK_NULL = "CASE WHEN length(trim(" + _TEXT + ")) > 0 THEN " + _TEXT + " END"
_NEW_ORDERS = """FROM api_requests WHERE method = 'POST' AND path = '/api/ordenes'
  AND json_valid(body) AND json_type(body) = 'OBJECT'"""
_SIZE = """CASE {s} WHEN 'PEQUEÑA' THEN 'S' WHEN 'PEQUEÑO' THEN 'S' WHEN 'SMALL' THEN 'S' WHEN 'S' THEN 'S'
  WHEN 'GRANDE' THEN 'L' WHEN 'LARGE' THEN 'L' WHEN 'L' THEN 'L'
  WHEN 'FAMILIAR' THEN 'XL' WHEN 'FAMILY' THEN 'XL' WHEN 'EXTRA_LARGE' THEN 'XL' WHEN 'XL' THEN 'XL' ELSE 'M' END"""
_QTY = "CASE WHEN q IS NULL OR trunc(q) = 0 THEN 1 ELSE TRY_CAST(trunc(q) AS INTEGER) END"

NORMALIZE_ORDER_SIZES_SQL = f"""
SELECT request_id, size_sent, {_SIZE.format(s='size_sent')} AS pizza_size,
       CASE {_SIZE.format(s='size_sent')} WHEN 'S' THEN 'Pequeña' WHEN 'M' THEN 'Mediana' WHEN 'L' THEN 'Grande'
            ELSE 'Familiar' END AS size_label
FROM (SELECT request_id, {_SENT.format(k='pizza_size')} AS size_sent FROM api_requests
      WHERE ((method = 'POST' AND path = '/api/ordenes') OR (method = 'PUT' AND regexp_full_match(path, '/api/ordenes/[^/]+')))
        AND json_valid(body) AND json_type(body) = 'OBJECT')"""

DEFAULT_ORDER_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN length(trim({_TEXT.format(k='order_id')})) > 0 THEN {_TEXT.format(k='order_id')}
            ELSE 'ORD-' || (epoch_us(ts) // 1000) || '-' || request_id END AS order_id,
       {_QTY} AS quantity,
       CASE WHEN coalesce(json_type(body, '$.unit_price'), 'NULL') = 'NULL' THEN CAST(0 AS DECIMAL(10,2))
            ELSE TRY_CAST({_NUM.format(k='unit_price')} AS DECIMAL(10,2)) END AS unit_price,
       TRY_CAST({_NUM.format(k='total_price')} AS DECIMAL(10,2)) AS total_price,
       coalesce({_BLANK_NULL.format(k='modo_entrega')}, 'para_llevar') AS mode, 'pendiente' AS status,
       {_BLANK_NULL.format(k='nombre')} AS customer, {_BLANK_NULL.format(k='orden_direccion')} AS address,
       {_BLANK_NULL.format(k='pizza_name')} AS pizza_name, {_BLANK_NULL.format(k='pizza_category')} AS pizza_category,
       CASE WHEN r = trunc(r) AND r <> 0 THEN CAST(r AS BIGINT) END AS recipe_id
FROM (SELECT *, {_NUM.format(k='quantity')} AS q, {_NUM.format(k='receta_id')} AS r {_NEW_ORDERS})"""

ASSIGN_DELIVERIES_SQL = f"""
WITH courier AS (
    SELECT min(id) AS courier_id FROM couriers WHERE {_FOLD.format('trim(status)')} = 'activo'
), home AS (
    SELECT request_id, ts,
           CASE WHEN length(trim({_TEXT.format(k='order_id')})) > 0 THEN {_TEXT.format(k='order_id')}
                ELSE 'ORD-' || (epoch_us(ts) // 1000) || '-' || request_id END AS order_id,
           {_TEXT.format(k='orden_direccion')} AS address, {_TEXT.format(k='nombre')} AS customer
    {_NEW_ORDERS}
      AND {_TEXT.format(k='modo_entrega')} = 'domicilio' AND length(trim({_TEXT.format(k='orden_direccion')})) > 0
)
SELECT h.request_id, h.order_id, h.address, h.customer,
       CAST(timezone('America/Bogota', h.ts) AS DATE) AS assigned_on,
       strftime(timezone('America/Bogota', h.ts) + INTERVAL 2 HOUR, '%H:%M:%S') AS promised_time,
       c.courier_id, 'pendiente' AS status
FROM home h, courier c WHERE c.courier_id IS NOT NULL"""

PRICE_ORDER_REQUESTS_SQL = f"""
SELECT o.request_id, r.id AS recipe_id, o.quantity, r.base_price AS unit_price,
       CAST(r.base_price * o.quantity AS DECIMAL(21,2)) AS total_price, o.submitted_total,
       coalesce(o.submitted_total <> CAST(r.base_price * o.quantity AS DECIMAL(21,2)), false) AS mismatch
FROM (SELECT request_id, {_QTY} AS quantity, CASE WHEN rid = trunc(rid) THEN CAST(rid AS BIGINT) END AS recipe_id,
             TRY_CAST({_NUM.format(k='total_price')} AS DECIMAL(18,2)) AS submitted_total
      FROM (SELECT *, {_NUM.format(k='quantity')} AS q, {_NUM.format(k='receta_id')} AS rid {_NEW_ORDERS})) o
JOIN recipes r ON r.id = o.recipe_id AND r.active"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def _new_orders(t: Tables) -> DataFrame:
    return rq.for_route(t.api_requests, "POST", "/api/ordenes").filter(F.col("is_obj"))


def _publish(spark: SparkSession, job: str, change: ch.Change, out_dir: str | None) -> None:
    """Write rejects and publish the new snapshot(s) together as one version."""
    out_dir = out_dir or default_out(spark, job)
    publish(spark, out_dir, dict(change.tables) | {"rejects": change.rejects})


def normalize_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    edits = rq.for_route(t.api_requests, "PUT", "/api/ordenes/{order_id}").filter(F.col("is_obj")).drop("target_id")
    return od.normalize_order_sizes(_new_orders(t).unionByName(edits))


def default_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.default_order_requests(_new_orders(_t(spark, data_dir)))


def price_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return od.price_order_requests(_new_orders(t), t.recipes)


def order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.order_tickets(_t(spark, data_dir).order_lines)


def search_orders(spark: SparkSession, data_dir: str, text: str = "jose") -> DataFrame:
    return od.search_orders(_t(spark, data_dir).order_lines, text)


def orders_by_cashier(spark: SparkSession, data_dir: str, user_id: int = 2) -> DataFrame:
    """Lines taken by the cashier whose account is ``user_id`` (matched by email)."""
    t = _t(spark, data_dir)
    email = t.app_users.filter(F.col("id") == user_id).select("email")
    return od.orders_by_cashier(t.order_lines, email)


def assign_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pending deliveries for home-delivery order requests; appended with fresh ids as a new
    version of the deliveries table, with courier-less requests written as rejects."""
    t = _t(spark, data_dir)
    deliveries, rejects = pt.assign_deliveries(_new_orders(t), t.couriers)
    out_dir = out_dir or default_out(spark, "assign_deliveries")
    top = t.deliveries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    appended = deliveries.crossJoin(F.broadcast(top)).select(
        (F.col("_m") + F.col("request_id")).alias("id"), "order_id", "address", "customer", "assigned_on",
        "promised_time", "courier_id", "status",
    )
    publish(spark, out_dir, {"deliveries": t.deliveries.unionByName(appended), "rejects": rejects})
    return deliveries


def set_order_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PATCH", "/api/ordenes/domicilio/estado")
    change = ch.set_order_status(events, t.order_lines)
    _publish(spark, "set_order_status", change, out_dir)
    return change.result


def sync_delivery_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PUT", "/api/domicilios/{id}/estado")
    change = ch.sync_delivery_status(events, t.deliveries, t.couriers, t.order_lines)
    _publish(spark, "sync_delivery_status", change, out_dir)
    return change.result


def replace_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PUT", "/api/ordenes/{order_id}")
    change = ch.replace_orders(events, t.order_lines, t.app_users)
    _publish(spark, "replace_orders", change, out_dir)
    return change.result


def patch_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Partial order updates: only the named columns change, and an explicit null clears a column."""
    t = _t(spark, data_dir)
    change = ch.patch_orders(t.order_patches, t.order_lines)
    _publish(spark, "patch_orders", change, out_dir)
    return change.result


def delete_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "DELETE", "/api/ordenes/{order_id}")
    change = ch.delete_orders(events, t.order_lines, t.app_users)
    _publish(spark, "delete_orders", change, out_dir)
    return change.result


def resolve_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    a = rq.for_route(t.api_requests, "PUT", "/api/domicilios/{id}/estado")
    b = rq.for_route(t.api_requests, "PUT", "/api/repartidores/{id}/estado")
    events = a.unionByName(b).filter(F.col("is_obj"))
    return pt.resolve_couriers(events, t.couriers).select("request_id", "matched_by", "courier_id", "authorized")


def set_courier_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PUT", "/api/repartidores/{id}/estado")
    change = ch.set_courier_status(events, t.couriers)
    _publish(spark, "set_courier_status", change, out_dir)
    return change.result


def delete_couriers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "DELETE", "/api/repartidores/{id}")
    change = ch.delete_couriers(events, t.couriers, t.deliveries)
    _publish(spark, "delete_couriers", change, out_dir)
    return change.result


class Intake(NamedTuple):
    """outcome: one row per new order with its values, resolved recipe, reason and missing ingredients.
    taken: what each accepted order needs of each ingredient."""

    outcome: DataFrame
    taken: DataFrame


def _take_in(spark: SparkSession, t: Tables) -> Intake:
    """Check the new orders of the log, resolve their recipes and admit them against stock."""
    reqs = _new_orders(t)
    v = F.col("v")
    defaults = od.default_order_requests(reqs)
    extra = reqs.select(
        "request_id", "ts", F.col("actor_email").alias("cashier_email"),
        F.size(q.errors_of(q.order_codes(v))).alias("n_err"),
        od.size_code(J.any_text(v, "pizza_size")).alias("pizza_size"),
        J.integer(v, "pizza_id").alias("pizza_id"),
        J.text(v, "pizza_name").alias("term"),
    )
    orders = defaults.join(extra, "request_id", "inner")
    active = t.recipes.filter(F.col("active")).select(F.col("id").alias("recipe_id"), F.lit(True).alias("_active"))
    terms = orders.filter(F.col("recipe_id").isNull()).select("term").filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    ).distinct()
    named = rec.match_recipe_by_name(terms, t.recipes).select("term", F.col("recipe_id").alias("named_id"))
    orders = (
        orders.join(active, "recipe_id", "left")
        .join(named, "term", "left")
        .withColumn("unknown_recipe", F.col("recipe_id").isNotNull() & F.col("_active").isNull())
        .withColumn("resolved", F.coalesce(F.col("recipe_id"), F.col("named_id")))
        .withColumn(
            "reject",
            F.when(F.col("n_err") > 0, F.lit("invalid"))
            # No stock covers a quantity too large to store.
            .when(F.col("unknown_recipe") | F.col("quantity").isNull(), F.lit("stock_insuficiente")),
        )
        .checkpoint(eager=True)
    )
    components = rec.recipe_components(t.recipe_lines, t.ingredients)
    per_recipe = components.groupBy("recipe_id", "ingredient_id").agg(F.sum("qty").alias("per_unit"))
    gated = orders.filter(F.col("reject").isNull() & F.col("resolved").isNotNull())
    lines = gated.join(per_recipe, gated["resolved"] == per_recipe["recipe_id"], "inner").select(
        "request_id", "ingredient_id", (F.col("per_unit") * F.col("quantity")).cast(lg.NEED).alias("need"),
    )
    avail = t.stock_lots.groupBy("ingredient_id").agg(F.sum("qty").alias("avail"))
    decided = lg.admit(spark, lines, avail)
    # A shortage names the ingredients whose need exceeded what was left at the order's turn.
    names = t.ingredients.select(F.col("id").alias("ingredient_id"), "name")
    short = lg.shortages(lines, decided, avail).join(names, "ingredient_id", "left").groupBy("request_id").agg(
        F.sort_array(F.collect_set("name")).alias("missing")
    )
    outcome = orders.join(decided, "request_id", "left").join(short, "request_id", "left").withColumn(
        "reason",
        F.when(F.col("reject").isNotNull(), F.col("reject")).when(~F.coalesce(F.col("accepted"), F.lit(True)), "stock_insuficiente"),
    ).withColumn("missing", F.coalesce(F.col("missing"), F.array().cast("array<string>"))).checkpoint(eager=True)
    return Intake(outcome, lines.join(decided.filter(F.col("accepted")), "request_id", "left_semi"))


def place_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole order intake: validate new-order requests, resolve each one's recipe (by id, else
    by name), apply the service defaults and size codes, admit the orders in arrival order
    against stock (all-or-nothing, every ingredient of recipe x quantity), deduct accepted needs
    first-expired-first-out, append the accepted orders and dispatch a delivery for each
    accepted home-delivery order.

    An order whose given recipe id is not an active recipe, or whose ingredients are short, is
    refused as 'stock_insuficiente'; a shortage lists the ingredients that ran short at the
    order's turn in ``missing``. An order whose recipe cannot be resolved skips the stock gate. Publishes
    order_lines, stock_lots, movements, deliveries and rejects as one version and returns one outcome
    row per request.
    """
    use_utc(spark)
    t = State(spark, data_dir, out_dir or default_out(spark, "place_orders"))
    outcome, taken = _take_in(spark, t)
    taken = taken.checkpoint(eager=True)
    ok = outcome.filter(F.col("reason").isNull())
    # Lines added to a stored order go on after its last one, in arrival order.
    last = t.order_lines.groupBy("order_id").agg(F.max("line_no").alias("last_line"))
    turn = F.row_number().over(Window.partitionBy("order_id").orderBy("request_id"))
    numbered = ok.join(last, "order_id", "left").withColumn("line_no", F.coalesce("last_line", F.lit(0)) + turn)
    new_lines = numbered.select(
        "order_id", F.col("line_no").cast("bigint").alias("line_no"), F.coalesce("pizza_id", F.lit(0)).alias("pizza_id"),
        "quantity", "unit_price", F.coalesce(F.col("total_price"), (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)")).alias("total_price"),
        "pizza_size", "pizza_category", "pizza_name", "address", F.col("resolved").alias("recipe_id"),
        F.lit("pendiente").alias("status"), "mode", "customer", "cashier_email",
    )
    allocation = lg.allocate_lots(
        taken.select(F.col("request_id").alias("demand_id"), "ingredient_id", F.col("need").alias("qty")),
        t.stock_lots.select(F.col("id").alias("lot_id"), "ingredient_id", "qty", "expires_on"),
        order=[F.asc("demand_id")], chunk=F.floor(F.col("demand_id") / lg.ARRIVAL_CHUNK),
    )
    moves = taken.join(ok.select("request_id", "order_id", "cashier_email", "ts"), "request_id").select(
        "request_id", F.lit(0).alias("line"), "ingredient_id", F.lit("SALIDA").alias("kind"),
        F.concat(F.lit("Orden "), F.col("order_id")).alias("reason"), F.col("need").alias("qty"),
        F.col("order_id").alias("reference"), F.col("cashier_email").alias("actor"), "ts",
    )
    moves = moves.withColumn("line", F.row_number().over(Window.partitionBy("request_id").orderBy("ingredient_id")))
    accepted_reqs = _new_orders(t).join(ok.select("request_id"), "request_id", "left_semi")
    deliveries, no_courier = pt.assign_deliveries(accepted_reqs, t.couriers)
    top = t.deliveries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    new_deliveries = deliveries.crossJoin(F.broadcast(top)).select(
        (F.col("_m") + F.col("request_id")).alias("id"), "order_id", "address", "customer", "assigned_on",
        "promised_time", "courier_id", "status",
    )
    rejects = outcome.filter(F.col("reason").isNotNull()).select("request_id", "reason").unionByName(
        no_courier.select("request_id", "reason")
    )
    publish(spark, t.root, {
        "order_lines": t.append("order_lines", new_lines),
        "stock_lots": lg.drain_lots(t.stock_lots, allocation),
        "movements": t.append("movements", lg.new_movements(t.movements, moves)),
        "deliveries": t.append("deliveries", new_deliveries),
        "rejects": rejects,
    })
    return outcome.select(
        "request_id", "order_id", F.col("resolved").alias("recipe_id"),
        F.col("reason").isNull().alias("accepted"), "reason", "missing",
    )


def stock_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock of every ingredient that each valid order needed, at the order's time, to explain refusals."""
    t = _t(spark, data_dir)
    active = t.recipes.where("active").select(F.col("id").alias("recipe_id"))
    per_recipe = rec.recipe_components(t.recipe_lines, t.ingredients).groupBy("recipe_id", "ingredient_id").agg(F.sum("qty").alias("per_unit"))
    v = F.col("v")
    asked = _new_orders(t).where(F.size(q.errors_of(q.order_codes(v))) == 0).select(
        "request_id", "ts", J.integer(v, "receta_id").alias("recipe_id"), od.order_quantity(v).alias("quantity")
    )
    needs = asked.join(active, "recipe_id").join(per_recipe, "recipe_id").select(
        "request_id", "ingredient_id", (F.col("per_unit") * F.col("quantity")).cast(lg.NEED).alias("need"), "ts"
    )
    return lg.stock_at(needs, t.stock_lots, t.movements)


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each delivery arrived against its promised time, to judge couriers and promises."""
    t = _t(spark, data_dir)
    reports = ch.delivery_reports(rq.for_route(t.api_requests, "PUT", "/api/domicilios/{id}/estado"), t.deliveries, t.couriers)
    return pt.delivery_punctuality(reports.where("reason IS NULL AND estado = 'entregado'"), t.deliveries)


def _order_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Deletes, edits and status changes of the log, and the values of the edits."""
    v = F.col("v")
    callers = ch.stored_callers(t.app_users)
    log = t.api_requests

    def by_cashier(method: str, kind: str, late, status) -> DataFrame:
        events = rq.for_route(log, method, "/api/ordenes/{order_id}")
        events = events.filter(F.col("is_obj")) if method == "PUT" else events
        return events.join(callers, email_key(F.col("actor_email")) == F.col("ek"), "left").select(
            F.col("target_id").alias("order_id"), "request_id", F.lit(kind).alias("kind"), F.col("caller_email").alias("caller"),
            status.alias("status"), F.lit(None).cast("string").alias("reject"), late.alias("late"), F.lit(False).alias("optional"),
        )

    values = rq.for_route(log, "PUT", "/api/ordenes/{order_id}").filter(F.col("is_obj")).select("request_id", *ch.order_edit_values(v))
    nothing = F.lit(None).cast("string")
    set_status = dict(zip(ch.ORDER_EDIT_COLUMNS, ch.order_edit_values(v)))["status"]
    edits = by_cashier("PUT", replay.EDIT, F.when(ch.lacks_order_field(v), "missing_field"), set_status)
    deletes = by_cashier("DELETE", replay.DELETE, nothing, nothing)
    status = J.any_text(v, "estado")
    statuses = rq.for_route(log, "PATCH", "/api/ordenes/domicilio/estado").select(
        J.any_text(v, "order_id").alias("order_id"), "request_id", F.lit(replay.STATUS).alias("kind"), nothing.alias("caller"),
        status.alias("status"),
        F.when(~F.col("is_obj"), "bad_body").when(~F.coalesce(status.isin(*od.ORDER_STATUSES), F.lit(False)), "bad_status").alias("reject"),
        nothing.alias("late"), F.lit(False).alias("optional"),
    )
    reports = ch.delivery_reports(rq.for_route(log, "PUT", "/api/domicilios/{id}/estado"), t.deliveries, t.couriers).select(
        "order_id", "request_id", F.lit(replay.STATUS).alias("kind"), nothing.alias("caller"), F.col("estado").alias("status"),
        F.col("reason").alias("reject"), nothing.alias("late"), F.lit(True).alias("optional"),
    )
    return edits.union(deletes).union(statuses).union(reports), values


def replay_order_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly job: replay the log's new orders, edits, deletes and status changes in arrival order.

    Each request sees the orders as the earlier ones left them, so an order placed in the log can be
    edited or deleted later. Publishes order_lines, deliveries and rejects as one version and returns
    the order book with the request that last changed each line.
    """
    t = _t(spark, data_dir)
    outcome = _take_in(spark, t).outcome
    callers = ch.stored_callers(t.app_users)
    placed = outcome.filter(F.col("reason").isNull()).join(callers, email_key(F.col("cashier_email")) == F.col("ek"), "left").select(
        "request_id", "order_id", *[c for c in replay.LINE if c != "recipe_id"], F.col("resolved").alias("recipe_id"),
        F.coalesce("caller_email", "cashier_email").alias("cashier_email"),
    ).checkpoint()
    events, values = _order_events(t)
    res = replay.replay_orders(spark, t.order_lines, placed, events.checkpoint(), values)
    lines = res.lines.checkpoint()
    reports = rq.for_route(t.api_requests, "PUT", "/api/domicilios/{id}/estado")
    deliveries = ch.sync_delivery_status(reports, t.deliveries, t.couriers, t.order_lines).tables["deliveries"]
    refused = outcome.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    publish(spark, out_dir or default_out(spark, "replay_order_requests"), {
        "order_lines": lines.select(*t.order_lines.columns), "deliveries": deliveries, "rejects": res.rejects.union(refused),
    })
    return lines.select(
        "order_id", "line_no", "pizza_id", "quantity", "unit_price", "total_price", "pizza_size", "status", "mode", "customer",
        "recipe_id", "cashier_email", "changed_by",
    )
