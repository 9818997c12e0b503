"""Inventory jobs: ingredient and lot listings, alerts, reorder suggestions and ledger views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.operators import inventory as inv
from hornero.session import use_utc
from hornero.sources import requests as rq
from hornero.sources.tables import Tables


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_FOLD = "translate(lower({}), 'áéíóúüñ', 'aeiouun')"
_PLACES = """CASE WHEN lower(coalesce(i.unit, '')) LIKE '%kg%' OR lower(coalesce(i.unit, '')) LIKE '%lt%' THEN 3
     WHEN lower(coalesce(i.unit, '')) LIKE '%und%' OR lower(coalesce(i.unit, '')) IN ('unidad', 'unid') THEN 0
     WHEN lower(coalesce(i.unit, '')) LIKE '%g%' OR lower(coalesce(i.unit, '')) LIKE '%ml%' THEN 0
     ELSE 3 END"""
_LOTS = """SELECT l.id AS lot_id, l.ingredient_id, i.name AS ingredient_name, i.unit, l.lot, l.qty, l.min_threshold,
       l.expires_on, l.created_at
FROM stock_lots l JOIN ingredients i ON i.id = l.ingredient_id AND i.active"""

ACTIVE_INGREDIENTS_SQL = f"SELECT * FROM ingredients WHERE active ORDER BY {_FOLD.format('name')}, id"

STOCK_DETAIL_SQL = _LOTS + f" ORDER BY {_FOLD.format('i.name')}, l.id"

LOW_STOCK_SQL = _LOTS + f" WHERE l.qty <= l.min_threshold ORDER BY {_FOLD.format('i.name')}, l.id"

STOCK_ALERTS_SQL = f"""
SELECT l.id AS lot_id, l.ingredient_id, i.name AS ingredient_name, i.supplier, l.lot, l.qty, l.min_threshold,
       CAST(greatest(0, l.min_threshold - l.qty) AS DECIMAL(11,2)) AS deficit,
       CASE WHEN l.qty = 0 THEN 'CRITICA' WHEN l.qty < l.min_threshold / 2 THEN 'ALTA' ELSE 'MEDIA' END AS urgency
FROM stock_lots l JOIN ingredients i ON i.id = l.ingredient_id AND i.active
WHERE l.qty <= l.min_threshold
ORDER BY CASE urgency WHEN 'CRITICA' THEN 1 WHEN 'ALTA' THEN 2 ELSE 3 END, {_FOLD.format('i.name')}, l.id"""

ALERT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE urgency = 'CRITICA') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE urgency = 'ALTA') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE urgency = 'MEDIA') AS BIGINT) AS medium
FROM ({STOCK_ALERTS_SQL})"""

REORDER_SUGGESTIONS_SQL = f"""
SELECT lot_id, ingredient_id, lot, unit, deficit,
       CAST(round(deficit + greatest(min_threshold * 0.10, 1), 3) AS DECIMAL(12,3)) AS suggested_qty, 'ENTRADA' AS kind
FROM (
    SELECT l.id AS lot_id, l.ingredient_id, l.lot, i.unit, l.min_threshold,
           CAST(greatest(0, CASE WHEN {_PLACES} = 0 THEN round(l.min_threshold - l.qty, 0)
                                 ELSE round(l.min_threshold - l.qty, 3) END) AS DECIMAL(12,3)) AS deficit
    FROM stock_lots l JOIN ingredients i ON i.id = l.ingredient_id AND i.active
    WHERE l.qty <= l.min_threshold
) WHERE deficit > 0"""

DISPLAY_LOT_QUANTITIES_SQL = f"""
SELECT l.id AS lot_id, i.unit, {_PLACES} AS places,
       CAST(CASE WHEN {_PLACES} = 0 THEN round(l.qty, 0) ELSE round(l.qty, 3) END AS DECIMAL(13,3)) AS qty_shown,
       CAST(CASE WHEN {_PLACES} = 0 THEN round(l.min_threshold, 0) ELSE round(l.min_threshold, 3) END AS DECIMAL(13,3))
           AS threshold_shown
FROM stock_lots l JOIN ingredients i ON i.id = l.ingredient_id"""

DELETABLE_INGREDIENTS_SQL = """
SELECT id, name, active FROM ingredients i
WHERE NOT EXISTS (SELECT 1 FROM stock_lots l WHERE l.ingredient_id = i.id AND l.qty > 0)
  AND NOT EXISTS (SELECT 1 FROM recipe_lines rl JOIN recipes r ON r.id = rl.recipe_id AND r.active
                  WHERE rl.ingredient_id = i.id)"""

LOOKUP_REQUESTED_INGREDIENTS_SQL = """
SELECT * FROM ingredients WHERE active AND id IN (
    SELECT TRY_CAST(regexp_extract(path, '^/api/ingredientes/([0-9]+)$', 1) AS BIGINT)
    FROM api_requests WHERE method IN ('PUT', 'DELETE') AND regexp_full_match(path, '/api/ingredientes/[0-9]+'))"""

MOVEMENT_DETAIL_SQL = """
SELECT m.id, m.ingredient_id, i.name AS ingredient_name, i.unit, m.kind, m.reason, m.qty, m.reference, m.actor, m.ts
FROM movements m JOIN ingredients i ON i.id = m.ingredient_id"""

MOVEMENT_SUMMARY_SQL = f"""
SELECT m.ingredient_id, i.name AS ingredient_name,
       CAST(sum(CASE WHEN kind = 'ENTRADA' THEN qty ELSE 0 END) AS DECIMAL(20,2)) AS total_in,
       CAST(sum(CASE WHEN kind = 'SALIDA' THEN qty ELSE 0 END) AS DECIMAL(20,2)) AS total_out,
       CAST(count(*) AS BIGINT) AS movement_count
FROM movements m JOIN ingredients i ON i.id = m.ingredient_id
WHERE m.ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 00:00:00+00'
GROUP BY m.ingredient_id, i.name ORDER BY {_FOLD.format('i.name')}, m.ingredient_id"""

MOVEMENT_HISTORY_SQL = MOVEMENT_DETAIL_SQL + """
WHERE m.ingredient_id = 1 AND m.kind = 'SALIDA' ORDER BY m.ts DESC NULLS LAST, m.id LIMIT 50"""

STOCK_SUFFICIENCY_SQL = """
WITH req AS (
    SELECT request_id,
           json_type(body, '$.ingrediente_id') AS ti, json_extract_string(body, '$.ingrediente_id') AS si,
           json_type(body, '$.cantidad') AS tq, json_extract_string(body, '$.cantidad') AS sq
    FROM api_requests
    WHERE method = 'POST' AND path = '/api/stock/salida' AND json_valid(body) AND json_type(body) = 'OBJECT'
), typed AS (
    SELECT request_id,
           CASE WHEN ti IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trim(si) AS DECIMAL(38,10)) END AS ing,
           CASE WHEN tq IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trim(sq) AS DECIMAL(38,10)) END AS qty
    FROM req
)
SELECT request_id, CAST(ing AS BIGINT) AS ingredient_id, CAST(round(qty, 2) AS DECIMAL(12,2)) AS need,
       CAST(coalesce((SELECT sum(qty) FROM stock_lots l WHERE l.ingredient_id = CAST(typed.ing AS BIGINT)), 0)
            AS DECIMAL(20,2)) AS on_hand,
       coalesce((SELECT sum(qty) FROM stock_lots l WHERE l.ingredient_id = CAST(typed.ing AS BIGINT)), 0)
            >= CAST(round(qty, 2) AS DECIMAL(12,2)) AS sufficient
FROM typed WHERE ing > 0 AND ing = trunc(ing) AND qty > 0"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def active_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.active_ingredients(_t(spark, data_dir).ingredients)


def stock_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.stock_detail(t.stock_lots, t.ingredients)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.low_stock(t.stock_lots, t.ingredients)


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.stock_alerts(t.stock_lots, t.ingredients)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.alert_summary(inv.stock_alerts(t.stock_lots, t.ingredients))


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.reorder_suggestions(t.stock_lots, t.ingredients)


def display_lot_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.display_lot_quantities(t.stock_lots, t.ingredients)


def deletable_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.deletable_ingredients(t.ingredients, t.stock_lots, t.recipe_lines, t.recipes)


def requested_ingredient_ids(requests: DataFrame) -> DataFrame:
    """Ids named by ingredient update and delete requests (positive integers only)."""
    ids = [
        rq.for_route(requests, m, "/api/ingredientes/{id}").select(rq.target_int(F.col("target_id")).alias("id"))
        for m in ("PUT", "DELETE")
    ]
    return ids[0].unionByName(ids[1]).filter(F.col("id").isNotNull())


def lookup_requested_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.lookup_rows(t.ingredients, requested_ingredient_ids(t.api_requests))


def movement_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.movement_detail(t.movements, t.ingredients)


def movement_summary(spark: SparkSession, data_dir: str, start=dt.date(2025, 1, 1), end=dt.date(2025, 6, 30)) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.movement_summary(t.movements, t.ingredients, start, end)


def movement_history(spark: SparkSession, data_dir: str, ingredient_id: int | None = 1, kind: str | None = "SALIDA",
                     start=None, end=None, limit: int = 50) -> DataFrame:
    t = _t(spark, data_dir)
    return inv.movement_history(t.movements, t.ingredients, ingredient_id, kind, start, end, limit)


def issue_requests(requests: DataFrame) -> DataFrame:
    """Stock issue requests with a positive integer ingredient and a positive quantity."""
    df = rq.for_route(requests, "POST", "/api/stock/salida").filter(F.col("is_obj"))
    v = F.col("v")
    ing = J.integer(v, "ingrediente_id")
    qty = J.number(v, "cantidad")
    return df.select(
        "request_id", ing.alias("ingredient_id"),
        F.round(qty, 2).alias("need"), qty.alias("raw_qty"),
    ).filter((F.col("ingredient_id") > 0) & (F.col("raw_qty") > 0)).drop("raw_qty")


def stock_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each issue request: the ingredient's stock over all lots and whether it covers the need.
    Requests are independent here; none consumes stock. A need too large for its column is shown
    as NULL and is not covered."""
    t = _t(spark, data_dir)
    req = issue_requests(t.api_requests)
    stock = inv.on_hand(t.stock_lots)
    return req.join(stock, "ingredient_id", "left").select(
        "request_id", "ingredient_id", "need",
        F.coalesce(F.col("on_hand"), F.lit(0).cast("decimal(20,2)")).alias("on_hand"),
    ).withColumn("sufficient", F.col("on_hand") >= F.col("need")).withColumn(
        "need", F.col("need").try_cast("decimal(12,2)")
    )


def stock_coverage(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Days of stock left per active ingredient at the rate of the ledger's last ``days`` days."""
    t = _t(spark, data_dir)
    return inv.stock_coverage(t.stock_lots, t.movements, t.ingredients, days)


def expiring_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock that will expire before it is used at the present rate, with its value, to cut waste."""
    t = _t(spark, data_dir)
    return inv.expiring_stock(t.stock_lots, t.movements, t.ingredients)
