"""Staff user jobs and catalogue change jobs (ingredients, recipes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.text import strip
from hornero.operators import changes as ch
from hornero.operators import inventory as inv
from hornero.operators import parties as pt
from hornero.operators import quality as q
from hornero.session import use_utc
from hornero.sources import requests as rq
from hornero.sources.tables import Tables
from hornero.sources.versions import default_out, publish


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.
_EMAIL = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

USER_DIRECTORY_SQL = f"""
SELECT id, name, {_EMAIL.format('email')} AS email, phone, role, status,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'activo' AS is_active, created_at
FROM app_users"""

FIND_USERS_SQL = f"""
WITH contacts AS (
    SELECT DISTINCT 'email' AS kind, actor_email AS contact FROM api_requests WHERE actor_email IS NOT NULL
    UNION
    SELECT DISTINCT 'phone', json_extract_string(body, '$.telefono') FROM api_requests
    WHERE method = 'POST' AND path = '/usuarios' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.telefono') = 'VARCHAR'
      AND length(regexp_replace(json_extract_string(body, '$.telefono'), '^\\s+|\\s+$', '', 'g')) > 0
)
SELECT c.kind, c.contact, arg_min(u.id, u.id) AS user_id, arg_min(u.name, u.id) AS name,
       arg_min(u.role, u.id) AS role, arg_min(u.status, u.id) AS status
FROM contacts c LEFT JOIN app_users u ON
    (c.kind = 'email' AND {_EMAIL.format('u.email')} = {_EMAIL.format('c.contact')})
    OR (c.kind = 'phone' AND regexp_replace(u.phone, '^\\s+|\\s+$', '', 'g')
                             = regexp_replace(c.contact, '^\\s+|\\s+$', '', 'g'))
GROUP BY c.kind, c.contact"""

AUDIT_ACTOR_ROLES_SQL = f"""
SELECT r.request_id,
       CASE WHEN r.path = '/api/ingredientes' OR r.path LIKE '/api/ingredientes/%' OR r.path = '/api/recetas'
                 OR r.path LIKE '/api/recetas/%' OR r.path = '/api/stock' OR r.path LIKE '/api/stock/%' THEN 'admin'
            WHEN r.path = '/api/validaciones/preparar-receta' THEN 'any'
            WHEN r.path = '/api/ordenes' OR r.path LIKE '/api/ordenes/%' THEN 'cajero' END AS required_role,
       u.role,
       CASE WHEN required_role IS NULL THEN 'open'
            WHEN r.actor_email IS NULL OR u.role IS NULL THEN 'unknown_user'
            WHEN required_role <> 'any' AND lower(u.role) <> required_role THEN 'wrong_role'
            ELSE 'allowed' END AS verdict
FROM api_requests r LEFT JOIN (
    SELECT {_EMAIL.format('email')} AS ek, arg_min(role, id) AS role FROM app_users GROUP BY 1
) u ON u.ek = {_EMAIL.format('r.actor_email')}"""


def _t(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def _publish(spark: SparkSession, job: str, change: ch.Change, out_dir: str | None) -> None:
    publish(spark, out_dir or default_out(spark, job), dict(change.tables) | {"rejects": change.rejects})


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.user_directory(_t(spark, data_dir).app_users)


def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every caller email of the log and every phone sent to user registration."""
    t = _t(spark, data_dir)
    emails = t.api_requests.filter(F.col("actor_email").isNotNull()).select(
        F.lit("email").alias("kind"), F.col("actor_email").alias("contact")
    )
    phones = (
        rq.for_route(t.api_requests, "POST", "/usuarios").filter(F.col("is_obj"))
        .select(F.lit("phone").alias("kind"), J.text(F.col("v"), "telefono").alias("contact"))
        .filter(F.col("contact").isNotNull() & (F.length(strip(F.col("contact"))) > 0))
    )
    return pt.find_users(emails.unionByName(phones).distinct(), t.app_users)


def append_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "POST", "/usuarios")
    change = ch.append_users(events, t.app_users, q.validate_user_requests(t.api_requests),
                             q.duplicate_user_emails(t.api_requests, t.app_users))
    _publish(spark, "append_users", change, out_dir)
    return change.result


def replace_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PUT", "/usuarios/{id}")
    change = ch.replace_users(events, t.app_users, q.validate_user_requests(t.api_requests),
                              q.duplicate_user_emails(t.api_requests, t.app_users))
    _publish(spark, "replace_users", change, out_dir)
    return change.result


def append_ingredients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "POST", "/api/ingredientes")
    change = ch.append_ingredients(events, t.ingredients, q.validate_ingredient_requests(t.api_requests),
                                   q.duplicate_ingredient_names(t.api_requests, t.ingredients))
    _publish(spark, "append_ingredients", change, out_dir)
    return change.result


def replace_ingredients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    events = rq.for_route(t.api_requests, "PUT", "/api/ingredientes/{id}")
    change = ch.replace_ingredients(events, t.ingredients, q.validate_ingredient_requests(t.api_requests),
                                    q.duplicate_ingredient_names(t.api_requests, t.ingredients))
    _publish(spark, "replace_ingredients", change, out_dir)
    return change.result


def soft_delete_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    ie = rq.for_route(t.api_requests, "DELETE", "/api/ingredientes/{id}")
    re_ = rq.for_route(t.api_requests, "DELETE", "/api/recetas/{id}")
    deletable = inv.deletable_ingredients(t.ingredients, t.stock_lots, t.recipe_lines, t.recipes)
    change = ch.soft_delete_rows(ie, re_, t.ingredients, t.recipes, deletable)
    _publish(spark, "soft_delete_rows", change, out_dir)
    return change.result


def save_recipes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    post = rq.for_route(t.api_requests, "POST", "/api/recetas").withColumn("target_id", F.lit(None).cast("string"))
    put = rq.for_route(t.api_requests, "PUT", "/api/recetas/{id}")
    events = post.unionByName(put)
    change = ch.save_recipes(events, t.recipes, t.recipe_lines, t.ingredients, q.validate_recipe_requests(t.api_requests))
    _publish(spark, "save_recipes", change, out_dir)
    return change.result
