"""Typing, validation and the five sales reports over the raw point-of-sale export.

The export arrives with every column as text. Typing is a projection of native expressions
(``try_cast``, ``try_to_timestamp``), so it stays inside whole-stage code generation and never
throws on dirty values; a row is valid for reporting when it has both an order time and an amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornero.functions.units import divide_half_up

RAW_COLUMNS = (
    "order_details_id", "order_id", "pizza_id", "quantity", "order_date", "order_time",
    "unit_price", "total_price", "pizza_size", "pizza_category", "pizza_ingredients", "pizza_name",
)

# Formats tried in order on "date time", then on the date alone (midnight). Day-first comes
# before month-first, so an ambiguous 1/2/2015 reads as 1 February.
DATETIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "d/M/yyyy H:m:s", "dd/MM/yyyy HH:mm:ss", "M/d/yyyy H:m:s")
DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy")

MONEY = "decimal(18,4)"

TYPED_COLUMNS = (
    "order_details_id", "order_id", "pizza_name", "pizza_category", "pizza_size", "quantity_i",
    "unit_price_f", "total_price_f", "amount", "order_ts", "order_date_std", "order_hour", "valid",
)


def money(c: Column) -> Column:
    """Text price to decimal: every comma becomes a point, so '1.234,50' is unreadable (NULL)."""
    return F.regexp_replace(c, ",", ".").try_cast(MONEY)


def truncated_quantity(c: Column) -> Column:
    """Quantity read as a decimal and truncated toward zero ('2.7' gives 2, 'dos' NULL)."""
    return F.trim(c).try_cast("decimal(38,10)").try_cast("int")


def shape_of(fmt: str) -> str | None:
    """An anchored regex every text parseable under ``fmt`` matches, or None when unknown.

    Doubled letters take exactly that many digits, single letters one or two, 'yyyy' four or
    more. A failed parse is expensive (the parser throws internally), so each format is only
    tried on texts of its shape; a shape never rejects a text the format would accept.
    """
    out = ""
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        n = j - i
        if ch == "y":
            out += r"[+-]?[0-9]{4,}" if n >= 4 else r"[0-9]{%d}" % n
        elif ch in "MdHms":
            out += r"[0-9]{1,2}" if n == 1 else r"[0-9]{%d}" % n
        elif ch.isalpha():
            return None
        else:
            out += "\\" + ch if ch in r".^$*+?()[]{}|\/" else ch
        i = j
    return "^" + out + "$"


def _parse(text: Column, fmt: str) -> Column:
    attempt = F.try_to_timestamp(text, F.lit(fmt))
    shape = shape_of(fmt)
    return attempt if shape is None else F.when(text.rlike(shape), attempt)


def order_timestamp(
    date: Column,
    time: Column,
    datetime_formats: Sequence[str] = DATETIME_FORMATS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> Column:
    """First format that parses "date time", then the date alone at midnight."""
    joined = F.concat(date, F.lit(" "), time)
    tries = [_parse(joined, f) for f in datetime_formats]
    tries += [_parse(date, f) for f in date_formats]
    return F.coalesce(*tries)


def type_sales(raw: DataFrame, keep_raw: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Typed sales rows: prices, truncated quantity, order time, amount and the ``valid`` flag.

    ``amount`` is the stated total when readable, else unit price times quantity; a stated total
    wins even when it disagrees.
    """
    unit = money(F.col("unit_price"))
    total = money(F.col("total_price"))
    qty = truncated_quantity(F.col("quantity"))
    ts = order_timestamp(F.col("order_date"), F.col("order_time"))
    typed = raw.select(
        *[F.col(c) for c in (RAW_COLUMNS if keep_raw else ("order_details_id", "order_id", "pizza_name", "pizza_category", "pizza_size"))],
        *[F.col(c) for c in extra if not keep_raw],
        qty.alias("quantity_i"),
        unit.alias("unit_price_f"),
        total.alias("total_price_f"),
        ts.alias("order_ts"),
    )
    amount = F.coalesce(F.col("total_price_f"), F.col("unit_price_f") * F.col("quantity_i")).cast("decimal(38,4)")
    typed = typed.select(
        "*",
        amount.alias("amount"),
        F.to_date("order_ts").alias("order_date_std"),
        F.hour("order_ts").alias("order_hour"),
    ).withColumn("valid", F.col("order_ts").isNotNull() & F.col("amount").isNotNull())
    if keep_raw:
        return typed
    return typed.select(*TYPED_COLUMNS, *extra)


def valid_sales(typed: DataFrame) -> DataFrame:
    """Rows usable by the reports. NULL quantities, NULL keys, negative amounts and repeats stay."""
    return typed.filter(F.col("valid"))


def _totals(sales: DataFrame, key: str, sales_name: str, qty_name: str) -> DataFrame:
    return sales.groupBy(key).agg(
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias(sales_name),
        F.sum("quantity_i").cast("bigint").alias(qty_name),
    )


def sales_by_category(valid: DataFrame) -> DataFrame:
    return _totals(valid, "pizza_category", "total_sales", "total_qty").orderBy(
        F.desc("total_sales"), F.asc_nulls_first("pizza_category")
    )


def sales_by_size(valid: DataFrame) -> DataFrame:
    """Per size as exported: no normalisation, so ' M' and 'M' are different groups."""
    return _totals(valid, "pizza_size", "total_sales", "total_qty").orderBy(
        F.desc("total_sales"), F.asc_nulls_first("pizza_size")
    )


def hourly_sales(valid: DataFrame) -> DataFrame:
    return _totals(valid, "order_hour", "sales", "qty").orderBy("order_hour")


def top_pizzas(valid: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling names; the limit is the report's purpose (a top-k)."""
    return (
        _totals(valid, "pizza_name", "total_sales", "total_qty")
        .orderBy(F.desc("total_sales"), F.asc_nulls_first("pizza_name"))
        .limit(n)
    )


def _ticket(daily_sales: Column, orders: Column) -> Column:
    return divide_half_up(daily_sales, F.greatest(orders, F.lit(1)), 2).cast("decimal(38,2)")


def daily_kpis(valid: DataFrame) -> DataFrame:
    """Per day: sales, units, exact distinct orders, and average ticket from the rounded sales."""
    per_order = valid.groupBy("order_date_std", "order_id").agg(
        F.sum("amount").alias("amount"), F.sum("quantity_i").alias("qty")
    )
    return _daily_from_orders(per_order)


def _daily_from_orders(per_order: DataFrame) -> DataFrame:
    """Second level of the distinct count: per-(day, order) partial sums folded into days."""
    daily = per_order.groupBy("order_date_std").agg(
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("daily_sales"),
        F.sum("qty").cast("bigint").alias("daily_qty"),
        F.count("order_id").cast("bigint").alias("orders"),
    )
    return daily.withColumn("avg_ticket", _ticket(F.col("daily_sales"), F.col("orders"))).orderBy(
        "order_date_std"
    )


def daily_orders_approx(valid: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per day: estimated distinct orders (one shuffle, no state per order) and exact sales.

    The sketch counts days with few orders exactly; a busy day's error stays well inside 5 %.
    """
    return (
        valid.groupBy("order_date_std")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_buckets)), F.lit(0)).cast("bigint").alias("approx_orders"),
            F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("daily_sales"),
        )
        .orderBy("order_date_std")
    )


def ingest_audit(typed: DataFrame) -> DataFrame:
    """One row: all rows and valid rows, in a single aggregation."""
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("valid")).cast("bigint").alias("valid_rows"),
    )


def invalid_sales(typed_with_raw: DataFrame) -> DataFrame:
    """Rows the reports drop, with the original text columns and the reasons they fail."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("order_ts").isNull(), F.lit("order_ts")),
            F.when(F.col("amount").isNull(), F.lit("amount")),
        )
    )
    return typed_with_raw.filter(~F.col("valid")).select(*RAW_COLUMNS, reasons.alias("reasons"))


# --- all five reports from one pass -------------------------------------------------------------

_REPORT_SETS = {
    "sales_by_category": ("pizza_category",),
    "sales_by_size": ("pizza_size",),
    "top_pizzas": ("pizza_name",),
    "hourly_sales": ("order_hour",),
    "daily_kpis": ("order_date_std", "order_id"),
}


def report_rollup(typed: DataFrame) -> DataFrame:
    """One scan and one shuffle for every report and the ingest counts.

    A single GROUPING SETS aggregation over (valid) x each report key; partial aggregation runs
    map-side, so a hot product or category costs nothing extra. The daily set keeps one row per
    (day, order), which the daily report folds again to count orders exactly.
    """
    keys = ["valid", "pizza_category", "pizza_size", "pizza_name", "order_hour", "order_date_std", "order_id"]
    sets = [[F.col("valid")]] + [[F.col("valid")] + [F.col(k) for k in ks] for ks in _REPORT_SETS.values()]
    return typed.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount"),
        F.sum("quantity_i").alias("qty"),
    )


def _gid(present: Sequence[str]) -> int:
    keys = ["valid", "pizza_category", "pizza_size", "pizza_name", "order_hour", "order_date_std", "order_id"]
    gid = 0
    for i, k in enumerate(keys):
        if k not in present:
            gid |= 1 << (len(keys) - 1 - i)
    return gid


def reports_from_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    """Split the one-pass aggregate into the five reports and the ingest audit."""
    out: dict[str, DataFrame] = {}
    valid = F.col("valid")
    for name, ks in _REPORT_SETS.items():
        part = rollup.filter((F.col("gid") == _gid(("valid",) + ks)) & valid)
        if name == "daily_kpis":
            out[name] = _daily_from_orders(part.select("order_date_std", "order_id", "amount", "qty"))
            continue
        key = ks[0]
        sales_name, qty_name = ("sales", "qty") if name == "hourly_sales" else ("total_sales", "total_qty")
        rep = part.select(
            F.col(key),
            F.round(F.col("amount"), 2).cast("decimal(38,2)").alias(sales_name),
            F.col("qty").cast("bigint").alias(qty_name),
        )
        if name == "hourly_sales":
            rep = rep.orderBy(key)
        else:
            rep = rep.orderBy(F.desc(sales_name), F.asc_nulls_first(key))
            if name == "top_pizzas":
                rep = rep.limit(5)
        out[name] = rep
    counts = rollup.filter(F.col("gid") == _gid(("valid",)))
    out["ingest_audit"] = counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("rows"))), F.lit(0)).cast("bigint").alias("valid_rows"),
    )
    return out


def ingredient_demand(valid: DataFrame) -> DataFrame:
    """Units sold and sales per ingredient named in the export's ingredient lists.

    Each valid line's comma-separated ``pizza_ingredients`` is exploded (names trimmed, empty
    names dropped); an ingredient's units are the summed quantities of the lines naming it and
    its sales the summed amounts, so a line counts once for each ingredient it lists. Partial
    aggregation runs before the shuffle, so a best-selling pizza costs no more than any other.
    """
    names = F.filter(
        F.transform(F.split(F.coalesce(F.col("pizza_ingredients"), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: F.length(x) > 0,
    )
    exploded = valid.select(F.explode(F.array_distinct(names)).alias("ingredient"), "quantity_i", "amount")
    return (
        exploded.groupBy("ingredient")
        .agg(
            F.sum("quantity_i").cast("bigint").alias("units"),
            F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("sales"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy(F.desc("units"), F.asc("ingredient"))
    )


def pizza_pairs(valid: DataFrame) -> DataFrame:
    """Pairs of pizzas bought in one order, and how far that exceeds chance (``lift``).

    Pairs come from each order's own set of names, so the work grows with the orders' sizes.
    """
    name = F.trim("pizza_name")
    orders = valid.filter(F.col("order_id").isNotNull() & F.col("pizza_name").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set(name)).alias("names")
    )
    single = orders.select(F.explode("names").alias("name")).groupBy("name").count()
    first = orders.select("names", F.posexplode("names").alias("place", "name_a"))
    pairs = first.select("name_a", F.explode(F.expr("slice(names, place + 2, size(names))")).alias("name_b"))
    both = pairs.groupBy("name_a", "name_b").agg(F.count("*").alias("orders_both"))
    total = orders.agg(F.count("*").alias("n"))
    return (
        both.join(single.select(F.col("name").alias("name_a"), F.col("count").alias("orders_a")), "name_a")
        .join(single.select(F.col("name").alias("name_b"), F.col("count").alias("orders_b")), "name_b")
        .crossJoin(F.broadcast(total))
        .select("name_a", "name_b", "orders_both", "orders_a", "orders_b",
                (F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def demand_forecast(valid: DataFrame, test_days: int = 28, coming_days: int = 7) -> DataFrame:
    """Units expected per pizza for the days after the last one, and for the latest trading days
    from those before them, beside the units really sold.

    A forecast is the pizza's average of as many trading days before, times how busy that weekday is
    for all pizzas. With fewer than twice ``test_days`` trading days there are no rows.
    """
    sold = valid.where("order_date_std IS NOT NULL").select(
        F.trim("pizza_name").alias("pizza_name"), F.col("order_date_std").alias("day"), F.col("quantity_i").alias("units")
    ).groupBy("pizza_name", "day").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    # One row for each calendar day: small at any number of sales.
    trading = sold.groupBy("day").agg(F.sum("units").alias("total"))
    trading = trading.withColumn("place", F.row_number().over(Window.orderBy(F.desc("day"))))
    enough = trading.agg(F.max("place").alias("n"), F.max("day").alias("last")).where(F.col("n") >= 2 * test_days)
    tests = trading.where(F.col("place") <= test_days).crossJoin(enough).select("day", F.lit(True).alias("is_test"))
    coming = F.sequence(F.date_add("last", 1), F.date_add("last", coming_days))
    wanted = tests.union(enough.select(F.explode(coming), F.lit(False))).withColumn("weekday", F.dayofweek("day"))

    known = trading.withColumn("is_test", F.explode(F.array(F.lit(True), F.lit(False)))).where(
        ~F.col("is_test") | (F.col("place") > test_days)
    )
    every = Window.partitionBy("is_test")
    busy = known.groupBy("is_test", F.dayofweek("day").alias("weekday")).agg(F.sum("total").alias("u"), F.count("*").alias("n"))
    busy = busy.select("is_test", "weekday", (F.col("u") / F.col("n") / (F.sum("u").over(every) / F.sum("n").over(every))).alias("factor"))

    def level(first: int) -> Column:
        units = F.when(F.col("place").between(first, first + test_days - 1), F.col("units"))
        return F.coalesce(F.sum(units), F.lit(0)) / test_days

    pizzas = sold.where("pizza_name IS NOT NULL").join(F.broadcast(trading), "day").groupBy("pizza_name").agg(
        level(test_days + 1).alias("before"), level(1).alias("lately"), F.max("place").alias("first_sold")
    ).where(F.col("first_sold") > test_days)
    expected = F.when(F.col("is_test"), F.col("before")).otherwise(F.col("lately")) * F.coalesce("factor", F.lit(1.0))
    return (
        pizzas.crossJoin(F.broadcast(wanted.join(busy, ["is_test", "weekday"], "left")))
        .join(sold, ["pizza_name", "day"], "left")
        .select("pizza_name", "day", "is_test", F.when(F.col("is_test"), F.coalesce("units", F.lit(0))).cast("bigint").alias("actual"),
                expected.cast("double").alias("forecast"))
    )
