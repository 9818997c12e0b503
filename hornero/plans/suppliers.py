"""Supplier jobs: purchase order detail, and the supplier service's log of new rows, restocks and
status changes applied to its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.operators import suppliers as sup
from hornero.session import use_utc
from hornero.sources import requests as rq
from hornero.sources.tables import Tables
from hornero.sources.versions import default_out, publish


def _t(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def _asked(t: Tables, method: str, path: str) -> DataFrame:
    """Requests of one route, with the id in their path and the parsed body ``v``."""
    shape = "^" + path.replace("{id}", "([^/]+)") + "$"
    asked = t.supplier_requests.filter((F.col("method") == method) & F.col("path").rlike(shape))
    target = F.regexp_extract("path", shape, 1) if "{id}" in path else F.lit(None).cast("string")
    return asked.select("request_id", target.alias("target_id"), J.parse("body").alias("v"))


def _orders(t: Tables) -> DataFrame:
    return t.purchase_orders.withColumnRenamed("quantity", "qty")


def _restocks(t: Tables) -> DataFrame:
    """Restock requests with the item in their path; quantities that aren't whole are missing."""
    asked = _asked(t, "PATCH", "/api/ingredientes/{id}/stock")
    return asked.select(
        "request_id", rq.target_int(F.col("target_id")).alias("item_id"), J.integer(F.col("v"), "cantidad").alias("qty")
    )


def _new_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """New items and new purchase orders as sent."""
    v = F.col("v")
    items = _asked(t, "POST", "/api/ingredientes").select(
        "request_id", J.text(v, "nombre").alias("name"), J.integer(v, "stock_actual").alias("stock"),
        J.text(v, "proveedor").alias("supplier"),
    )
    orders = _asked(t, "POST", "/api/pedidos").select(
        "request_id", J.integer(v, "ingrediente_id").alias("item_id"), J.integer(v, "cantidad").alias("qty"),
        J.text(v, "estado").alias("status"),
    )
    return items, orders


def _status_changes(t: Tables) -> DataFrame:
    return _asked(t, "PATCH", "/api/pedidos/{id}/estado").select(
        "request_id", rq.target_int(F.col("target_id")).alias("order_id"), J.text(F.col("v"), "estado").alias("status")
    )


def purchase_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sup.purchase_order_detail(_orders(t), t.supplier_items)


def restock_supplier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supplier item with its stock after all accepted restocks of the log."""
    t = _t(spark, data_dir)
    return sup.restock_supplier_items(t.supplier_items, _restocks(t)).result


def set_purchase_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase order with the status that the log's latest valid change gives it."""
    t = _t(spark, data_dir)
    return sup.set_purchase_order_status(_orders(t), _status_changes(t)).result


def validate_supplier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field errors of every new item, new purchase order and restock in the log."""
    t = _t(spark, data_dir)
    items, orders = _new_rows(t)
    checked = [
        sup.validate_supplier_rows(rows, kind).select(F.lit(kind).alias("kind"), "request_id", "errors", "valid")
        for kind, rows in (("item", items), ("purchase_order", orders), ("restock", _restocks(t)))
    ]
    return checked[0].unionByName(checked[1]).unionByName(checked[2])


def replay_supplier_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly job: replay the supplier service's log into current stock and goods on order.

    Publishes supplier_items, purchase_orders and rejects as one version.
    """
    t = _t(spark, data_dir)
    log = t.supplier_requests
    change = sup.replay_supplier_requests(t.supplier_items, _orders(t), *_new_rows(t), _status_changes(t), _restocks(t))
    known = F.lit(False)
    for path in ("/api/ingredientes", "/api/pedidos", "/api/pedidos/[^/]+/estado", "/api/ingredientes/[^/]+/stock"):
        method = "PATCH" if "[" in path else "POST"
        known = known | ((F.col("method") == method) & F.col("path").rlike(f"^{path}$"))
    unknown = log.where(~known).select("request_id", F.lit("unknown_route").alias("reason"))
    publish(spark, out_dir or default_out(spark, "replay_supplier_requests"), dict(change.tables) | {"rejects": change.rejects.union(unknown)})
    return change.result
