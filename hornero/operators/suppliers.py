"""Supplier items and purchase orders: detail, restocks, row checks and status changes.

Supplier stock is separate from the kitchen's lots: a delivered purchase order changes its
status only and adds no stock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions.scan import running_sum
from hornero.functions.text import strip
from hornero.operators.changes import Change, _next_ids, _rejects, _winners

PURCHASE_STATUSES = ("pendiente", "en_proceso", "entregado", "cancelado")


def purchase_order_detail(purchase_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Id, item id, item name, quantity and status of every purchase order with a known item."""
    i = items.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"))
    return purchase_orders.join(i, "item_id", "inner").select("id", "item_id", "item_name", "qty", "status")


def _blank(c: str):
    return F.col(c).isNull() | (F.length(strip(F.col(c).cast("string"))) == 0)


def validate_supplier_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Rows plus ``errors`` ('field:rule' codes) and ``valid``; purchase orders without a status
    get 'pendiente'. kind is 'item' (name, stock, supplier required), 'purchase_order' (item and
    quantity required) or 'restock' (quantity > 0)."""
    if kind == "item":
        codes = [F.when(_blank("name"), "name:required"), F.when(F.col("stock").isNull(), "stock:required"),
                 F.when(_blank("supplier"), "supplier:required")]
        out = rows
    elif kind == "purchase_order":
        codes = [F.when(F.col("item_id").isNull(), "item_id:required"), F.when(F.col("qty").isNull(), "qty:required")]
        out = rows.withColumn("status", F.coalesce(F.nullif(strip(F.col("status")), F.lit("")), F.lit("pendiente")))
    elif kind == "restock":
        codes = [F.when(F.col("qty").isNull(), "qty:required").when(F.col("qty") <= 0, "qty:positive")]
        out = rows
    else:
        raise ValueError(f"unknown supplier row kind {kind!r}")
    errors = F.array_compact(F.array(*codes))
    return out.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def restock_supplier_items(items: DataFrame, restocks: DataFrame) -> Change:
    """Add positive restock quantities to item stock; several restocks of one item add up.

    restocks: request_id, item_id, qty. Refused: qty missing or not positive ('invalid'), item
    unknown ('not_found')."""
    known = items.select(F.col("id").alias("item_id"), F.lit(True).alias("_known"))
    r = restocks.join(known, "item_id", "left").withColumn(
        "reason", F.when(F.col("qty").isNull() | (F.col("qty") <= 0), "invalid").when(F.col("_known").isNull(), "not_found")
    )
    add = r.filter(F.col("reason").isNull()).groupBy("item_id").agg(F.sum("qty").alias("added"))
    out = items.join(add, items["id"] == add["item_id"], "left").select(
        "id", "name", (F.col("stock") + F.coalesce(F.col("added"), F.lit(0))).cast("bigint").alias("stock"),
        "supplier", F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
    )
    return Change(out, _rejects(r, F.col("reason")), {"supplier_items": out.drop("added")})


def set_purchase_order_status(purchase_orders: DataFrame, events: DataFrame) -> Change:
    """events: request_id, order_id, status. The latest valid event per order sets its status;
    statuses outside the purchase enum are refused ('bad_status'), unknown orders 'not_found'."""
    known = purchase_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    ev = events.join(known, "order_id", "left").withColumn(
        "reason",
        F.when(~F.coalesce(F.col("status").isin(*PURCHASE_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_known").isNull(), "not_found"),
    )
    win = _winners(ev.filter(F.col("reason").isNull()).withColumnRenamed("status", "new_status"), "order_id", ["new_status"])
    out = purchase_orders.join(win, purchase_orders["id"] == win["order_id"], "left").select(
        "id", "item_id", "qty", F.coalesce(F.col("new_status"), F.col("status")).alias("status"), "set_by"
    )
    return Change(out, _rejects(ev, F.col("reason")), {"purchase_orders": out.drop("set_by")})


def append_supplier_rows(table: DataFrame, rows: DataFrame, kind: str) -> Change:
    """Insert new supplier items or purchase orders that pass their row checks, with fresh ids
    (the table's maximum plus the request id). rows: request_id plus the table's columns except
    id; purchase orders get status 'pendiente' when none is given. kind is 'item' or
    'purchase_order'."""
    checked = validate_supplier_rows(rows, kind)
    checked = checked.withColumn("reason", F.when(~F.col("valid"), F.lit("invalid")))
    ok = checked.filter(F.col("reason").isNull()).drop("errors", "valid", "reason")
    new = _next_ids(table, ok)
    out = table.unionByName(new.select(*table.columns))
    return Change(new.select("request_id", *table.columns), _rejects(checked, F.col("reason")), {kind: out})


def delete_supplier_items(items: DataFrame, purchase_orders: DataFrame, keys: DataFrame) -> Change:
    """Hard-delete supplier items by id; their purchase orders go with them (cascade).
    keys: request_id, item_id. Unknown items are refused ('not_found')."""
    known = items.select(F.col("id").alias("item_id"), F.lit(True).alias("_known"))
    k = keys.join(known, "item_id", "left").withColumn("reason", F.when(F.col("_known").isNull(), "not_found"))
    gone = k.filter(F.col("reason").isNull()).select("item_id").distinct()
    left_items = items.join(gone, items["id"] == gone["item_id"], "left_anti")
    left_orders = purchase_orders.join(gone, "item_id", "left_anti")
    return Change(left_items, _rejects(k, F.col("reason")), {"supplier_items": left_items, "purchase_orders": left_orders})


def _numbered(rows: DataFrame, top: DataFrame) -> DataFrame:
    """Give rows the ids after ``top`` (one row, one column) in request order, without a gap."""
    nth = running_sum(rows.withColumn("all", F.lit(0)), "all", [F.asc("request_id")], F.lit(1), "nth", F.floor(F.col("request_id") / 100_000))
    return nth.crossJoin(F.broadcast(top.toDF("top"))).withColumn("id", F.col("top") + F.col("nth")).drop("all", "nth", "top")


def replay_supplier_requests(items: DataFrame, purchase_orders: DataFrame, new_items: DataFrame, new_orders: DataFrame,
                             statuses: DataFrame, restocks: DataFrame) -> Change:
    """Apply supplier requests one after the other by request id.

    new_items: name, stock, supplier. new_orders: item_id, qty, status. statuses: order_id, status. restocks:
    item_id, qty. All have request_id; values that can't be read are NULL. Whether a request is accepted
    depends only on itself and on rows created before it, so ids follow from counting, and the rest is
    joins and sums. Refused: 'invalid' values, and 'not_found' for rows that don't exist yet.

    Result: every item with its stock, the quantity on order and the quantity delivered.
    """
    known = F.coalesce(F.col("status").isin(*PURCHASE_STATUSES), F.lit(False))

    def invalid(good: Column) -> Column:
        return F.when(~F.coalesce(good, F.lit(False)), F.lit("invalid"))

    made = new_items.withColumn("reason", invalid(~_blank("name") & ~_blank("supplier") & (F.col("stock") >= 0)))
    highest = items.select("id").union(purchase_orders.select("item_id")).agg(F.coalesce(F.max("id"), F.lit(0)))
    added = _numbered(made.where("reason IS NULL").drop("reason"), highest)
    all_items = items.select("id", "name", "supplier", F.col("stock").cast("bigint").alias("stock"), F.lit(-1).cast("bigint").alias("since")).union(
        added.select("id", "name", "supplier", "stock", "request_id")
    )
    item_since = all_items.select(F.col("id").alias("item_id"), "since")

    def checked(rows: DataFrame, since: DataFrame, key: str, good: Column) -> DataFrame:
        exists = F.coalesce(F.col("since") < F.col("request_id"), F.lit(False))
        return rows.join(since, key, "left").withColumn("reason", F.coalesce(invalid(good), F.when(~exists, "not_found"))).drop("since")

    asked = new_orders.withColumn("status", F.when(_blank("status"), "pendiente").otherwise(F.col("status")))
    asked = checked(asked, item_since, "item_id", known & (F.col("qty") >= 1))
    placed = _numbered(asked.where("reason IS NULL").drop("reason"), purchase_orders.agg(F.coalesce(F.max("id"), F.lit(0))))
    orders = purchase_orders.select("id", "item_id", F.col("qty").cast("bigint").alias("qty"), "status", F.lit(-1).cast("bigint").alias("since")).union(
        placed.select("id", "item_id", "qty", "status", "request_id")
    )
    told = checked(statuses, orders.select(F.col("id").alias("order_id"), "since"), "order_id", known)
    latest = _winners(told.where("reason IS NULL").withColumnRenamed("status", "new_status"), "order_id", ["new_status"])
    orders = orders.join(latest, orders["id"] == latest["order_id"], "left").select(
        "id", "item_id", "qty", F.coalesce("new_status", "status").alias("status")
    )
    stocked = checked(restocks, item_since, "item_id", F.col("qty") >= 1)
    gained = stocked.where("reason IS NULL").groupBy("item_id").agg(F.sum("qty").alias("gained"))
    ordered = orders.groupBy("item_id").agg(
        F.sum(F.when(F.col("status").isin("pendiente", "en_proceso"), F.col("qty"))).alias("on_order"),
        F.sum(F.when(F.col("status") == "entregado", F.col("qty"))).alias("delivered"),
    )
    full = all_items.withColumnRenamed("id", "item_id").join(gained, "item_id", "left").join(ordered, "item_id", "left").select(
        "item_id", "name", "supplier", (F.col("stock") + F.coalesce("gained", F.lit(0))).alias("stock"),
        F.coalesce("on_order", F.lit(0)).alias("on_order"), F.coalesce("delivered", F.lit(0)).alias("delivered"),
    )
    refused = [df.select("request_id", "reason") for df in (made, asked, told, stocked)]
    rejects = reduce(DataFrame.union, refused).where("reason IS NOT NULL")
    return Change(full, rejects, {
        "supplier_items": full.select(F.col("item_id").alias("id"), "name", "stock", "supplier"),
        "purchase_orders": orders.withColumnRenamed("qty", "quantity"),
    })
