"""Recipe jobs: components, cost, margin, catalogue, availability, menu and recipe matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.operators import changes as ch
from hornero.operators import ledger as lg
from hornero.operators import quality as q
from hornero.operators import recipes as rec
from hornero.plans.ledger import lot_changes
from hornero.session import checkpoint_dir, use_utc
from hornero.sources import requests as rq
from hornero.sources.tables import Tables
from hornero.sources.versions import catalog, default_out, publish, read_latest

#: The stored table of recipes with their cost and availability.
STATUS = "recipe_status"

# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_FOLD = "translate(lower({}), 'áéíóúüñ', 'aeiouun')"
_COMPONENTS = """SELECT rl.id AS line_id, rl.recipe_id, rl.ingredient_id, rl.qty, i.name AS ingredient_name, i.unit, i.unit_cost
FROM recipe_lines rl JOIN ingredients i ON i.id = rl.ingredient_id AND i.active"""
_COST = f"""SELECT r.id AS recipe_id, CAST(coalesce(sum(c.qty * c.unit_cost), 0) AS DECIMAL(31,4)) AS cost
FROM recipes r LEFT JOIN ({_COMPONENTS}) c ON c.recipe_id = r.id WHERE r.active GROUP BY r.id"""
_STOCK = "SELECT ingredient_id, sum(qty) AS on_hand FROM stock_lots GROUP BY ingredient_id"

RECIPE_COMPONENTS_SQL = _COMPONENTS
RECIPE_COST_SQL = _COST

RECIPE_MARGIN_SQL = f"""
SELECT r.id AS recipe_id, r.name, r.base_price, c.cost, CAST(r.base_price - c.cost AS DECIMAL(32,4)) AS margin,
       -- margin / price * 100 rounded half-up to 2 places, in exact integer arithmetic
       CASE WHEN r.base_price = 0 THEN NULL ELSE CAST(
           sign(m) * ((2 * abs(m) * 100 + p) // (2 * p)) AS DECIMAL(38,0)) / 100 END AS margin_pct
FROM recipes r JOIN ({_COST}) c ON c.recipe_id = r.id,
     LATERAL (SELECT CAST((r.base_price - c.cost) * 10000 AS HUGEINT) AS m, CAST(r.base_price * 100 AS HUGEINT) AS p)
WHERE r.active"""

RECIPE_AVAILABILITY_SQL = f"""
WITH lines AS (
    SELECT c.recipe_id, c.ingredient_name AS name, c.unit, CAST(c.qty AS DECIMAL(21,2)) AS need,
           coalesce(s.on_hand, 0) < c.qty AS short
    FROM ({_COMPONENTS}) c LEFT JOIN ({_STOCK}) s ON s.ingredient_id = c.ingredient_id
)
SELECT r.id AS recipe_id, r.name, r.type, r.size, r.base_price, co.cost,
       coalesce(bool_and(NOT l.short), true) AS available,
       coalesce(list({{'name': l.name, 'need': l.need, 'unit': l.unit}} ORDER BY {_FOLD.format('l.name')}, l.need)
                FILTER (WHERE l.short), []) AS missing
FROM recipes r JOIN ({_COST}) co ON co.recipe_id = r.id LEFT JOIN lines l ON l.recipe_id = r.id
WHERE r.active GROUP BY r.id, r.name, r.type, r.size, r.base_price, co.cost"""

AVAILABILITY_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_recipes, CAST(count(*) FILTER (WHERE available) AS BIGINT) AS available,
       CAST(count(*) FILTER (WHERE NOT available) AS BIGINT) AS unavailable
FROM ({RECIPE_AVAILABILITY_SQL})"""

MENU_BY_TYPE_SQL = f"""
SELECT menu_type, menu_size, arg_min(recipe_id, k) AS recipe_id, arg_min(name, k) AS name,
       arg_min(base_price, k) AS base_price
FROM (
    SELECT recipe_id, name, base_price,
           CASE WHEN type <> '' THEN type
                ELSE coalesce(nullif(split_part(name, ' ', 2), ''), 'Desconocido') END AS menu_type,
           CASE WHEN size <> '' THEN size ELSE 'MEDIANA' END AS menu_size,
           ({_FOLD.format('type')}, {_FOLD.format('size')}, recipe_id) AS k
    FROM ({RECIPE_AVAILABILITY_SQL}) WHERE available
) GROUP BY menu_type, menu_size ORDER BY menu_type, menu_size"""

RECIPE_CATALOG_SQL = f"""
SELECT r.id, r.name, r.type, r.size, r.base_price, r.waste_tolerance, co.cost,
       coalesce(list({{'ingredient_id': c.ingredient_id, 'name': c.ingredient_name, 'unit': c.unit, 'qty': c.qty,
                      'unit_cost': c.unit_cost}} ORDER BY {_FOLD.format('c.ingredient_name')}, c.line_id)
                FILTER (WHERE c.line_id IS NOT NULL), []) AS ingredients
FROM recipes r JOIN ({_COST}) co ON co.recipe_id = r.id LEFT JOIN ({_COMPONENTS}) c ON c.recipe_id = r.id
WHERE r.active GROUP BY r.id, r.name, r.type, r.size, r.base_price, r.waste_tolerance, co.cost
ORDER BY {_FOLD.format('r.type')}, {_FOLD.format('r.size')}, r.id"""

RECIPE_FEASIBILITY_SQL = f"""
WITH req AS (
    SELECT request_id,
           CASE WHEN json_type(body, '$.receta_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(trim(json_extract_string(body, '$.receta_id')) AS DECIMAL(38,10)) END AS rid,
           CASE WHEN coalesce(json_type(body, '$.cantidad'), 'NULL') = 'NULL' THEN 1
                WHEN json_type(body, '$.cantidad') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(trim(json_extract_string(body, '$.cantidad')) AS DECIMAL(38,10)) END AS cnt
    FROM api_requests
    WHERE method = 'POST' AND path = '/api/validaciones/stock-suficiente'
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), ok AS (
    SELECT request_id, CAST(rid AS BIGINT) AS recipe_id, CAST(cnt AS INTEGER) AS count FROM req
    WHERE rid > 0 AND rid = trunc(rid) AND cnt > 0 AND cnt = trunc(cnt)
      AND CAST(rid AS BIGINT) IN (SELECT id FROM recipes WHERE active)
), lines AS (
    SELECT ok.request_id, c.ingredient_name AS name, c.unit, CAST(c.qty * ok.count AS DECIMAL(21,2)) AS need,
           coalesce(s.on_hand, 0) < c.qty * ok.count AS short
    FROM ok JOIN ({_COMPONENTS}) c ON c.recipe_id = ok.recipe_id LEFT JOIN ({_STOCK}) s ON s.ingredient_id = c.ingredient_id
)
SELECT ok.request_id, ok.recipe_id, ok.count, coalesce(bool_and(NOT l.short), true) AS feasible,
       coalesce(list({{'name': l.name, 'need': l.need, 'unit': l.unit}} ORDER BY {_FOLD.format('l.name')}, l.need)
                FILTER (WHERE l.short), []) AS missing
FROM ok LEFT JOIN lines l ON l.request_id = ok.request_id
GROUP BY ok.request_id, ok.recipe_id, ok.count"""

MATCH_RECIPE_BY_TYPE_SIZE_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT regexp_replace(json_extract_string(body, '$.pizza_name'), '^Pizza ', '') AS type,
           json_extract_string(body, '$.pizza_size') AS size
    FROM api_requests WHERE method = 'POST' AND path = '/api/ordenes' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.pizza_name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pizza_size'), 'NULL') <> 'NULL'
), firsts AS (
    SELECT lower(type) AS lt, upper(size) AS us,
           arg_min(id, ({_FOLD.format('type')}, {_FOLD.format('size')}, id)) AS recipe_id
    FROM recipes WHERE active GROUP BY 1, 2
)
SELECT p.type, p.size, f.recipe_id, c.cost, r.base_price
FROM pairs p LEFT JOIN firsts f ON f.lt = lower(p.type) AND f.us = upper(p.size)
LEFT JOIN ({_COST}) c ON c.recipe_id = f.recipe_id LEFT JOIN recipes r ON r.id = f.recipe_id"""

DUPLICATE_ACTIVE_RECIPES_SQL = f"""
SELECT recipe_id, type, size, keeper_id, recipe_id = keeper_id AS is_keeper FROM (
    SELECT id AS recipe_id, type, size,
           min(id) OVER (PARTITION BY {_FOLD.format('trim(type)')}, {_FOLD.format('trim(size)')}) AS keeper_id,
           count(*) OVER (PARTITION BY {_FOLD.format('trim(type)')}, {_FOLD.format('trim(size)')}) AS n
    FROM recipes WHERE active
) WHERE n >= 2"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def _components(t: Tables) -> DataFrame:
    return rec.recipe_components(t.recipe_lines, t.ingredients)


def _costs(t: Tables) -> DataFrame:
    return rec.recipe_cost(t.recipes, _components(t))


def recipe_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(_t(spark, data_dir))


def recipe_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _costs(_t(spark, data_dir))


def recipe_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rec.recipe_margin(t.recipes, _costs(t))


def recipe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return rec.recipe_catalog(t.recipes, _components(t))


def _availability(t: Tables) -> DataFrame:
    return rec.recipe_availability(t.recipes, _components(t), t.stock_lots, _costs(t))


def recipe_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _availability(_t(spark, data_dir))


def availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.availability_summary(_availability(_t(spark, data_dir)))


def menu_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.menu_by_type(_availability(_t(spark, data_dir)))


def duplicate_active_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.duplicate_active_recipes(_t(spark, data_dir).recipes)


def stock_check_requests(requests: DataFrame) -> DataFrame:
    """Stock-check requests with a positive integer recipe id and count (default 1)."""
    df = rq.for_route(requests, "POST", "/api/validaciones/stock-suficiente").filter(F.col("is_obj"))
    v = F.col("v")
    rid = J.integer(v, "receta_id")
    cnt = F.when(J.absent(v, "cantidad"), F.lit(1)).otherwise(J.integer(v, "cantidad"))
    return df.select("request_id", rid.alias("recipe_id"), cnt.cast("bigint").alias("count")).filter(
        (F.col("recipe_id") > 0) & (F.col("count") > 0)
    )


def recipe_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer stock checks once per distinct (recipe, count), then join back to every request.

    A count too large for its column is shown as NULL; its answer still counts all of it."""
    t = _t(spark, data_dir)
    req = stock_check_requests(t.api_requests)
    active = t.recipes.filter(F.col("active")).select(F.col("id").alias("recipe_id"))
    req = req.join(active, "recipe_id", "left_semi")
    pairs = req.select("recipe_id", "count").distinct()
    feas = rec.feasibility(pairs, _components(t), t.stock_lots)
    return req.join(feas, ["recipe_id", "count"], "inner").select(
        "request_id", "recipe_id", F.col("count").try_cast("int").alias("count"), "feasible", "missing"
    )


def order_bodies(requests: DataFrame) -> DataFrame:
    """New-order requests whose body is a JSON object, body kept as VARIANT in ``v``."""
    return rq.for_route(requests, "POST", "/api/ordenes").filter(F.col("is_obj"))


def match_recipe_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    v = F.col("v")
    terms = (
        order_bodies(t.api_requests)
        .filter(J.absent(v, "receta_id"))
        .select(J.text(v, "pizza_name").alias("term"))
        .filter(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )
    return rec.match_recipe_by_name(terms, t.recipes)


def match_recipe_by_type_size(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    v = F.col("v")
    pairs = (
        order_bodies(t.api_requests)
        .select(
            F.regexp_replace(J.any_text(v, "pizza_name"), "^Pizza ", "").alias("type"),
            J.any_text(v, "pizza_size").alias("size"),
        )
        .filter(F.col("type").isNotNull() & F.col("size").isNotNull())
        .distinct()
    )
    return rec.match_recipe_by_type_size(pairs, t.recipes, _costs(t))


def recipe_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recipe earned on its sold units, to decide prices and what stays on the menu."""
    t = _t(spark, data_dir)
    return rec.recipe_profit(t.order_lines, t.recipes, _components(t))


def recipe_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recipes whose cost or availability changes with the log's price and stock updates.

    The status of all active recipes is kept as a table under ``out_dir``. Only recipes that use a changed
    ingredient are calculated again, and the table's next version has their new values.
    """
    t = _t(spark, data_dir)
    checkpoint_dir(spark)
    out_dir = out_dir or default_out(spark, "recipe_changes")
    if STATUS not in catalog(spark, out_dir):
        publish(spark, out_dir, {STATUS: rec.recipe_status(t.recipes, rec.recipe_components(t.recipe_lines, t.ingredients), t.stock_lots)})
    status = read_latest(spark, out_dir, STATUS)
    update_ingredients = rq.for_route(t.api_requests, "PUT", "/api/ingredientes/{id}")
    ingredients = ch.replace_ingredients(
        update_ingredients, t.ingredients, q.validate_ingredient_requests(t.api_requests), q.duplicate_ingredient_names(t.api_requests, t.ingredients)
    ).result.checkpoint()
    lots = lg.upsert_lots(lot_changes(t.api_requests, t.ingredients), t.stock_lots).lots.checkpoint()
    changed = rec.changed_ingredients((t.ingredients, t.stock_lots), (ingredients, lots))
    components = rec.recipe_components(t.recipe_lines, ingredients)
    changes = rec.refresh_recipes(status, changed, t.recipes, components, lots, t.recipe_lines).checkpoint()
    new = changes.select("recipe_id", "new_cost", "new_available")
    publish(spark, out_dir, {STATUS: status.join(new, "recipe_id", "left").select(
        "recipe_id", F.coalesce("new_cost", "cost").alias("cost"), F.coalesce("new_available", "available").alias("available")
    )})
    return changes
