"""Order requests replayed in arrival order: each sees the orders as the earlier ones left them.

Orders are placed line by line, edited, deleted and given a status. What a request may do depends on the
order's owner, the cashier of its first line, who changes only when the order is deleted and placed anew.
So an order's history falls into spans, from the line that starts it to the delete that its owner sends.
Every placed line knows the span it would start, the delete that would end it and the line that would
start the next one. Following these links from an order's first line, twice as far in each round, finds
the spans that came about. All other answers then follow from the span that a request falls into.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hornero.operators.changes import ORDER_EDIT_COLUMNS
from hornero.session import checkpoint_dir

#: Stands for the time before the first request: stored lines were there already.
STORED = -1
PLACE, DELETE, EDIT, STATUS = "place", "delete", "edit", "status"
LINE = (
    "pizza_id", "quantity", "unit_price", "total_price", "pizza_size", "pizza_category", "pizza_name", "address",
    "recipe_id", "status", "mode", "customer",
)


class OrderReplay(NamedTuple):
    """lines: the order book afterwards, with changed_by. rejects: request_id, reason."""

    lines: DataFrame
    rejects: DataFrame


def _first_after(flag: Column, keys: list[str]) -> Column:
    """The lowest request id after this row, among rows of the same keys where ``flag`` holds."""
    later = Window.partitionBy(*keys).orderBy(F.desc("request_id")).rowsBetween(Window.unboundedPreceding, -1)
    return F.min(F.when(flag, F.col("request_id"))).over(later)


def order_spans(events: DataFrame) -> DataFrame:
    """The spans in which each order existed: order_id, start, owner, end (NULL if it still exists).

    ``events`` has the lines placed (``STORED`` for stored orders) and the deletes: order_id, request_id,
    kind and caller, the email of the cashier who sent it.
    """
    is_place, is_delete = F.col("kind") == PLACE, F.col("kind") == DELETE
    linked = events.where(is_place | is_delete).select(
        "order_id", "request_id", "kind", "caller",
        _first_after(is_delete & F.col("caller").isNotNull(), ["order_id", "caller"]).alias("end"),
        _first_after(is_place, ["order_id"]).alias("restart"),
    )
    restarts = linked.where(is_delete).select("order_id", F.col("request_id").alias("end"), F.col("restart").alias("next"))
    possible = (
        linked.where(is_place)
        .select("order_id", F.col("request_id").alias("start"), F.col("caller").alias("owner"),
                F.when(F.col("caller").isNotNull(), F.col("end")).alias("end"))
        .join(restarts, ["order_id", "end"], "left")
        .checkpoint()
    )
    reached = possible.groupBy("order_id").agg(F.min("start").alias("start"))
    links = possible.where("next IS NOT NULL").select("order_id", "start", "next")
    while True:
        found = reached.join(links, ["order_id", "start"]).select("order_id", F.col("next").alias("start")).checkpoint()
        if found.isEmpty():
            return possible.drop("next").join(reached, ["order_id", "start"], "left_semi")
        reached = reached.union(found).checkpoint()
        further = links.select("order_id", F.col("start").alias("next"), F.col("next").alias("last"))
        links = links.join(further, ["order_id", "next"]).select("order_id", "start", F.col("last").alias("next")).checkpoint()


def replay_orders(spark: SparkSession, order_lines: DataFrame, placed: DataFrame, events: DataFrame, edits: DataFrame) -> OrderReplay:
    """Apply order requests one after the other by request id.

    placed: accepted new lines, with request_id and the columns of order_lines except line_no.
    events: deletes, edits and status changes as order_id, request_id, kind, caller (the stored email of
    the sender, NULL if unknown), status (what a status event or edit sets), reject (NULL if the request
    passed the checks that don't depend on the order) and late (a reason that only counts when the order
    exists and belongs to the caller). Status events don't need an owner; those with ``optional`` are no
    error when the order is gone. edits: request_id and the values an edit gives every line.

    A request on an order without lines is refused as 'not_found', an edit or delete by someone else than
    the cashier of its first line as 'forbidden'. A new line comes after the order's last one.
    """
    checkpoint_dir(spark)
    owners = order_lines.groupBy("order_id").agg(
        F.min_by("cashier_email", "line_no").alias("caller"), F.max("line_no").alias("last_line")
    )
    starts = owners.select("order_id", F.lit(STORED).cast("bigint").alias("request_id"), F.lit(PLACE).alias("kind"), "caller").union(
        placed.select("order_id", "request_id", F.lit(PLACE), "cashier_email")
    )
    deletes = events.where((F.col("kind") == DELETE) & F.col("reject").isNull()).select("order_id", "request_id", "kind", "caller")
    spans = order_spans(starts.union(deletes)).checkpoint()

    # The latest span that started before a request is the only one that can hold it.
    begun = Window.partitionBy("order_id").orderBy("request_id", "kind").rowsBetween(Window.unboundedPreceding, 0)
    marks = spans.select("order_id", F.col("start").alias("request_id"), F.lit("").alias("kind"), F.struct("start", "owner", "end").alias("span"))
    placed_events = placed.select("order_id", "request_id", F.lit(PLACE).alias("kind"))
    told = (
        events.unionByName(placed_events, allowMissingColumns=True)
        .unionByName(marks, allowMissingColumns=True)
        .withColumn("span", F.last("span", ignorenulls=True).over(begun))
        .where("kind <> ''")
    )
    exists = F.col("span").isNotNull() & (F.col("span.end").isNull() | (F.col("request_id") <= F.col("span.end")))
    own = F.coalesce(F.col("caller") == F.col("span.owner"), F.lit(False))
    reason = (
        F.when(F.col("kind") == PLACE, F.lit(None).cast("string"))
        .when(F.col("reject").isNotNull(), F.col("reject"))
        .when(~exists, F.when(~F.coalesce("optional", F.lit(False)), F.lit("not_found")))
        .when(F.col("kind").isin(EDIT, DELETE) & ~own, "forbidden")
        .otherwise(F.col("late"))
    )
    told = told.withColumns({"reason": reason, "exists": exists}).checkpoint()

    # Of the requests since an order's last start, the latest edit and the latest status count.
    last = told.where("exists AND reason IS NULL AND span.end IS NULL").groupBy("order_id").agg(
        F.max(F.when(F.col("kind") == EDIT, F.col("request_id"))).alias("edit_id"),
        F.max(F.when(F.col("kind").isin(EDIT, STATUS), F.struct("request_id", "status"))).alias("set"),
    )
    alive = spans.where("end IS NULL").select("order_id", "start")
    kept = order_lines.join(alive.where(F.col("start") == STORED), "order_id", "left_semi").withColumn("made", F.lit(STORED).cast("bigint"))
    turn = F.row_number().over(Window.partitionBy("order_id").orderBy("request_id"))
    added = (
        placed.join(alive, "order_id").where("request_id >= start")
        .join(owners.select("order_id", "last_line"), "order_id", "left")
        .withColumn("line_no", F.when(F.col("start") == STORED, F.col("last_line")).otherwise(0) + turn)
        .withColumnRenamed("request_id", "made").select(*kept.columns)
    )
    changes = edits.select(F.col("request_id").alias("edit_id"), *[F.col(c).alias(f"new_{c}") for c in ORDER_EDIT_COLUMNS])
    final = kept.unionByName(added).join(last, "order_id", "left").join(changes, "edit_id", "left")
    edited, changed = F.col("edit_id") > F.col("made"), F.col("set.request_id") > F.col("made")
    values = {c: F.when(edited, F.col(f"new_{c}")).otherwise(F.col(c)) for c in LINE}
    values["status"] = F.when(changed, F.col("set.status")).otherwise(F.col("status"))
    changed_by = F.greatest(F.when(F.col("made") != STORED, F.col("made")), F.when(edited, F.col("edit_id")), F.when(changed, F.col("set.request_id")))
    lines = final.select(
        "order_id", F.col("line_no").cast("bigint").alias("line_no"), *[value.alias(c) for c, value in values.items()],
        "cashier_email", changed_by.alias("changed_by"),
    )
    return OrderReplay(lines, told.where("reason IS NOT NULL").select("request_id", "reason"))
