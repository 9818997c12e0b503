"""Ingredient and stock-lot reads: listings, low-stock alerts, reorder suggestions, ledger views.

Ingredients are a catalogue-sized dimension; lots and movements grow with the business. Joins
are plain equi-joins on the ingredient id, so the planner broadcasts the ingredient side when
its measured size allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornero.functions.scan import running_sum
from hornero.functions.text import fold
from hornero.functions.units import round_places, unit_places

LOT_COLUMNS = (
    "lot_id", "ingredient_id", "ingredient_name", "unit", "lot", "qty", "min_threshold",
    "expires_on", "created_at",
)
URGENCY_ORDER = ("CRITICA", "ALTA", "MEDIA")


def active_ingredients(ingredients: DataFrame) -> DataFrame:
    """Active ingredients by folded name, then id."""
    return ingredients.filter(F.col("active")).orderBy(fold(F.col("name")), "id")


def _lots_with_ingredient(lots: DataFrame, ingredients: DataFrame, active_only: bool = True) -> DataFrame:
    ing = ingredients.filter(F.col("active")) if active_only else ingredients
    ing = ing.select(
        F.col("id").alias("i_id"), F.col("name").alias("ingredient_name"), "unit", "supplier"
    )
    return lots.join(ing, lots["ingredient_id"] == ing["i_id"], "inner").withColumnRenamed("id", "lot_id")


def stock_detail(lots: DataFrame, ingredients: DataFrame, ingredient_id: int | None = None) -> DataFrame:
    """Lots with the name and unit of their active ingredient, by folded name then lot id."""
    df = _lots_with_ingredient(lots, ingredients)
    if ingredient_id is not None:
        df = df.filter(F.col("ingredient_id") == ingredient_id)
    return df.select(*LOT_COLUMNS).orderBy(fold(F.col("ingredient_name")), "lot_id")


def _low(lots: DataFrame, ingredients: DataFrame) -> DataFrame:
    # Per lot against its own threshold, never an ingredient's total.
    return _lots_with_ingredient(lots.filter(F.col("qty") <= F.col("min_threshold")), ingredients)


def low_stock(lots: DataFrame, ingredients: DataFrame) -> DataFrame:
    return _low(lots, ingredients).select(*LOT_COLUMNS).orderBy(fold(F.col("ingredient_name")), "lot_id")


def _urgency(qty: Column, threshold: Column) -> Column:
    return F.when(qty == 0, "CRITICA").when(qty < threshold / 2, "ALTA").otherwise("MEDIA")


def stock_alerts(lots: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Low lots with supplier, deficit and urgency; most urgent first, then by name."""
    df = _low(lots, ingredients).select(
        "lot_id", "ingredient_id", "ingredient_name", "supplier", "lot", "qty", "min_threshold",
        F.greatest(F.lit(0), F.col("min_threshold") - F.col("qty")).cast("decimal(11,2)").alias("deficit"),
        _urgency(F.col("qty"), F.col("min_threshold")).alias("urgency"),
    )
    rank = F.array_position(F.array(*[F.lit(u) for u in URGENCY_ORDER]), F.col("urgency"))
    return df.orderBy(rank, fold(F.col("ingredient_name")), "lot_id")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Counts of alerting lots (not ingredients) by urgency, in one aggregation."""
    u = F.col("urgency")
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(u == "CRITICA").alias("critical"),
        F.count_if(u == "ALTA").alias("high"),
        F.count_if(u == "MEDIA").alias("medium"),
    )


def reorder_suggestions(lots: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Receipt requests that lift each low lot past its threshold.

    deficit = max(0, threshold - qty) rounded to the unit's places; lots with a deficit get
    deficit + max(10 % of the threshold, 1), to 3 places.
    """
    low = _low(lots, ingredients)
    places = unit_places(F.col("unit"))
    deficit = F.greatest(F.lit(0), round_places(F.col("min_threshold") - F.col("qty"), places, "decimal(12,3)"))
    margin = F.greatest(F.col("min_threshold") * F.lit(0.10).cast("decimal(3,2)"), F.lit(1))
    return (
        low.select("lot_id", "ingredient_id", "lot", "unit", deficit.cast("decimal(12,3)").alias("deficit"), "min_threshold")
        .filter(F.col("deficit") > 0)
        .select(
            "lot_id", "ingredient_id", "lot", "unit", "deficit",
            F.round(F.col("deficit") + margin, 3).cast("decimal(12,3)").alias("suggested_qty"),
            F.lit("ENTRADA").alias("kind"),
        )
    )


def display_lot_quantities(lots: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Quantities rounded for display by the ingredient's unit (active or not)."""
    df = _lots_with_ingredient(lots, ingredients, active_only=False)
    places = unit_places(F.col("unit"))
    return df.select(
        "lot_id", "unit", places.alias("places"),
        round_places(F.col("qty"), places).alias("qty_shown"),
        round_places(F.col("min_threshold"), places).alias("threshold_shown"),
    )


def deletable_ingredients(ingredients: DataFrame, lots: DataFrame, lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Ingredients with no lot holding stock and no line in an active recipe (two anti-joins)."""
    stocked = lots.filter(F.col("qty") > 0).select(F.col("ingredient_id").alias("k"))
    active_recipes = recipes.filter(F.col("active")).select(F.col("id").alias("r"))
    used = lines.join(active_recipes, lines["recipe_id"] == active_recipes["r"], "left_semi").select(
        F.col("ingredient_id").alias("k")
    )
    ing = ingredients.select("id", "name", "active")
    return ing.join(stocked, ing["id"] == stocked["k"], "left_anti").join(used, ing["id"] == used["k"], "left_anti")


def lookup_rows(table: DataFrame, keys: DataFrame, key: str = "id", active_col: str | None = "active") -> DataFrame:
    """Rows of ``table`` whose key is among ``keys`` (once however often requested); soft-deleted
    rows are hidden when the table has an active flag."""
    k = keys.select(F.col(keys.columns[0]).alias("_k"))
    df = table.join(k, table[key] == k["_k"], "left_semi")
    if active_col:
        df = df.filter(F.col(active_col))
    return df


def movement_detail(movements: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Movements with ingredient name and unit, inactive ingredients included."""
    ing = ingredients.select(F.col("id").alias("i_id"), F.col("name").alias("ingredient_name"), "unit")
    return movements.join(ing, movements["ingredient_id"] == ing["i_id"], "inner").select(
        "id", "ingredient_id", "ingredient_name", "unit", "kind", "reason", "qty", "reference", "actor", "ts"
    )


def _bound(value: str | _dt.date | _dt.datetime) -> Column:
    """A period bound; a date-only bound means midnight UTC of that date."""
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def movement_summary(movements: DataFrame, ingredients: DataFrame, start, end) -> DataFrame:
    """Per ingredient within [start, end]: received, issued and movement count, by folded name."""
    if start is None or end is None:
        raise ValueError("both period bounds are required")
    inside = movements.filter(F.col("ts").between(_bound(start), _bound(end)))
    ing = ingredients.select(F.col("id").alias("i_id"), F.col("name").alias("ingredient_name"))
    per = inside.groupBy("ingredient_id").agg(
        F.sum(F.when(F.col("kind") == "ENTRADA", F.col("qty")).otherwise(0)).cast("decimal(20,2)").alias("total_in"),
        F.sum(F.when(F.col("kind") == "SALIDA", F.col("qty")).otherwise(0)).cast("decimal(20,2)").alias("total_out"),
        F.count(F.lit(1)).alias("movement_count"),
    )
    return (
        per.join(ing, per["ingredient_id"] == ing["i_id"], "inner")
        .select("ingredient_id", "ingredient_name", "total_in", "total_out", "movement_count")
        .orderBy(fold(F.col("ingredient_name")), "ingredient_id")
    )


def movement_history(
    movements: DataFrame,
    ingredients: DataFrame,
    ingredient_id: int | None = None,
    kind: str | None = None,
    start=None,
    end=None,
    limit: int = 50,
) -> DataFrame:
    """Newest movements under optional ANDed filters; a top-k (the limit is the feature)."""
    df = movement_detail(movements, ingredients)
    if ingredient_id is not None:
        df = df.filter(F.col("ingredient_id") == ingredient_id)
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    if start is not None:
        df = df.filter(F.col("ts") >= _bound(start))
    if end is not None:
        df = df.filter(F.col("ts") <= _bound(end))
    return df.orderBy(F.desc_nulls_last("ts"), F.asc("id")).limit(limit)


def on_hand(lots: DataFrame) -> DataFrame:
    """Total quantity per ingredient over all its lots, expired ones included."""
    return lots.groupBy("ingredient_id").agg(F.sum("qty").cast("decimal(20,2)").alias("on_hand"))


def stock_coverage(lots: DataFrame, movements: DataFrame, ingredients: DataFrame, days: int = 30) -> DataFrame:
    """Days of stock left per active ingredient at its recent rate of issue.

    The window is the ``days`` UTC days ending at the ledger's last movement day. daily_out is
    the ingredient's issued (SALIDA) quantity in the window divided by ``days``; coverage_days
    is on_hand / daily_out to 1 place, NULL when nothing was issued. Ordered by coverage, the
    shortest first (NULLs last), then name.
    """
    last = movements.filter(F.col("ts").isNotNull()).agg(F.max(F.to_date("ts")).alias("last_day"))
    recent = movements.filter(F.col("kind") == "SALIDA").join(F.broadcast(last), how="cross").filter(
        (F.to_date("ts") > F.date_sub(F.col("last_day"), days)) & (F.to_date("ts") <= F.col("last_day"))
    )
    out = recent.groupBy("ingredient_id").agg(F.sum("qty").alias("issued"))
    ing = ingredients.filter(F.col("active")).select(F.col("id").alias("ingredient_id"), "name", "unit")
    df = ing.join(on_hand(lots), "ingredient_id", "left").join(out, "ingredient_id", "left")
    daily = (F.coalesce(F.col("issued"), F.lit(0)) / F.lit(days)).cast("decimal(20,4)")
    stock = F.coalesce(F.col("on_hand"), F.lit(0)).cast("decimal(20,2)")
    return df.select(
        "ingredient_id", "name", "unit", stock.alias("on_hand"), daily.alias("daily_out"),
        F.round(F.try_divide(stock, F.when(daily > 0, daily)), 1).cast("decimal(20,1)").alias("coverage_days"),
    ).orderBy(F.asc_nulls_last("coverage_days"), fold(F.col("name")), "ingredient_id")


def expiring_stock(lots: DataFrame, movements: DataFrame, ingredients: DataFrame, days: int = 30) -> DataFrame:
    """What each lot of an active ingredient will still hold on its expiry day, and its value.

    From the ledger's last day on, an ingredient's stock is used at its average rate of the last
    ``days`` days, lots without an expiry date first, then the first to expire. Sums are in
    cents times ``days``, so that only the results are rounded.
    """
    last = movements.agg(F.max(F.to_date("ts")).alias("today")).where("today IS NOT NULL")
    rate = (
        movements.where("kind = 'SALIDA'").crossJoin(F.broadcast(last))
        .where((F.to_date("ts") > F.date_sub("today", days)) & (F.to_date("ts") <= F.col("today")))
        .groupBy("ingredient_id").agg((F.sum("qty") * 100).cast("bigint").alias("rate"))
    )
    costs = ingredients.where("active").select(F.col("id").alias("ingredient_id"), (F.col("unit_cost") * 100).cast("decimal(12,0)").alias("cost"))
    held = lots.where("qty > 0").join(costs, "ingredient_id").crossJoin(F.broadcast(last)).select(
        F.col("id").alias("lot_id"), "ingredient_id", "qty", "cost", (F.col("qty") * 100 * days).cast("bigint").alias("size"),
        F.greatest(F.datediff("expires_on", "today"), F.when(F.col("expires_on").isNotNull(), F.lit(0))).alias("days_left"), "expires_on",
    )
    # Lots of one day share what is used of that day's stock; there are only so many days.
    in_turn = Window.partitionBy("ingredient_id").orderBy(F.asc_nulls_first("expires_on"))
    by_day = held.groupBy("ingredient_id", "expires_on", "days_left").agg(F.sum("size").alias("day_size"))
    undated = F.coalesce(F.sum(F.when(F.col("expires_on").isNull(), F.col("day_size"))).over(Window.partitionBy("ingredient_id")), F.lit(0))
    by_day = by_day.join(rate, "ingredient_id", "left").withColumns({
        "end": F.sum("day_size").over(in_turn), "undated": undated,
    })
    # The use reached by the end of a day's stock: all before it, less what had expired by then.
    most = F.greatest(F.coalesce("rate", F.lit(0)) * F.col("days_left"), F.col("undated"))
    by_day = by_day.withColumn("reached", F.col("end") + F.least(F.lit(0), F.min(most - F.col("end")).over(in_turn)))
    by_day = by_day.withColumn("used", F.col("reached") - F.coalesce(F.lag("reached").over(in_turn), F.lit(0)))
    day = F.coalesce("expires_on", F.to_date(F.lit("0001-01-01")))
    held = running_sum(held, "ingredient_id", [F.asc_nulls_first("expires_on"), F.asc("lot_id")], "size", "before", day, inclusive=False)
    by_day = by_day.select("ingredient_id", F.col("expires_on").alias("day"), "used", (F.col("end") - F.col("day_size")).alias("start"))
    df = held.join(by_day, (held["ingredient_id"] == by_day["ingredient_id"]) & held["expires_on"].eqNullSafe(by_day["day"]), "inner").drop(by_day["ingredient_id"])
    used = F.greatest(F.lit(0), F.least("size", F.col("used") - (F.col("before") - F.col("start"))))
    df = df.withColumn("left", F.when(F.col("expires_on").isNull(), 0).otherwise(F.col("size") - used).cast("decimal(20,0)"))
    return df.select(
        "lot_id", "ingredient_id", "qty", "days_left",
        (F.expr(f"(2 * left + {days}) div {2 * days}") / 100).cast("decimal(20,2)").alias("lost"),
        (F.expr(f"(2 * left * cost + {100 * days}) div {200 * days}") / 100).cast("decimal(38,2)").alias("lost_value"),
    )
