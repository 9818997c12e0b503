"""Sales kept over time: a history without repeats, figures per day that add up, and mended dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hornero.functions.text import col_
from hornero.operators.sales import RAW_COLUMNS
from hornero.session import checkpoint_dir
from hornero.sources.versions import Append, catalog, publish, read_folders

HISTORY, DAYS = "sales_history", "sales_days"
#: Error of a distinct count is about 1.04 / sqrt(2 ** 14), under 1%.
SKETCH = 14


def _digest() -> Column:
    """One value for all columns of a sales line; null differs from empty text."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in RAW_COLUMNS]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def add_delivery(spark: SparkSession, root: str, delivery: DataFrame) -> str:
    """Add the lines of an export delivery that the history under ``root`` doesn't have yet.

    Two lines are the same when all their columns are, so re-sent lines never count twice. Of the stored
    history only the digests are read, and only new lines are written. Returns the new version's folder.
    """
    folders = catalog(spark, root).get(HISTORY, [])
    rows = delivery.select(*RAW_COLUMNS, _digest().alias("digest")).dropDuplicates(["digest"])
    if folders:
        rows = rows.join(read_folders(spark, folders).select("digest"), "digest", "left_anti")
    return publish(spark, root, {HISTORY: Append(folders, rows.select(*RAW_COLUMNS, "digest"))})


def add_sales_days(spark: SparkSession, root: str, valid: DataFrame) -> str:
    """Store the figures of new sales by day, in a form that can be added up for any period."""
    days = valid.groupBy(F.col("order_date_std").alias("day")).agg(
        F.sum("amount").alias("sales"), F.sum(F.coalesce("quantity_i", F.lit(0))).alias("units"),
        F.hll_sketch_agg("order_id", SKETCH).alias("orders"),
    )
    return publish(spark, root, {DAYS: Append(catalog(spark, root).get(DAYS, []), days)})


def period_kpis(days: DataFrame) -> DataFrame:
    """Sales, units and distinct orders of every week, month, quarter and year, from stored days alone.

    An order with lines on several days counts once in a period; the number of orders is an estimate
    within 5%.
    """
    periods = F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.trunc("day", kind).alias("start")) for kind in ("week", "month", "quarter", "year")
    )))
    return days.select("*", periods.alias("p")).groupBy("p.kind", "p.start").agg(
        F.round(F.sum("sales"), 2).cast("decimal(38,2)").alias("sales"), F.sum("units").cast("bigint").alias("units"),
        F.round(F.hll_sketch_estimate(F.hll_union_agg("orders"))).cast("bigint").alias("orders"),
    )


def possible_dates(text: Column | str) -> tuple[Column, Column]:
    """The date a text stands for, day first where that is open, and the one with day and month swapped."""
    text = col_(text)

    def date(pattern: str, year: int, month: int, day: int) -> Column:
        parts = [F.regexp_extract(text, pattern, group).try_cast("int") for group in (year, month, day)]
        made = F.try_make_timestamp(*parts, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")).cast("date")
        return F.when(text.rlike(pattern), made)

    slashed = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    first = F.coalesce(
        date("^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3), date("^([0-9]{4})/([0-9]{2})/([0-9]{2})$", 1, 2, 3),
        date("^([0-9]{2})-([0-9]{2})-([0-9]{4})$", 3, 2, 1), date(slashed, 3, 2, 1),
    )
    return first, date(slashed, 3, 1, 2)


def _last_clear_day(numbers: DataFrame) -> DataFrame:
    """Fill in each order number's ``day`` from the highest number up to it that has one.

    The numbers are dealt out by range. Each range is filled by itself, and what a range starts with
    comes from the small table of the ranges' last days.
    """
    ranged = numbers.repartitionByRange("number").withColumn("range", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ends = ranged.groupBy("range").agg(F.max_by("day", F.when(F.col("day").isNotNull(), F.col("number"))).alias("end"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    return ranged.join(carried, "range").select(
        "number", F.coalesce(F.last("day", ignorenulls=True).over(so_far), F.col("carried")).alias("near")
    )


def repair_dates(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """The true date of every sales line, also where day and month can be swapped.

    Order numbers rise with time, so of two possible dates the one closer to the last order with a clear
    date is taken; the one with the day first where that doesn't tell. ``reading`` is clear, chosen or
    none.
    """
    checkpoint_dir(spark)
    first, swapped = possible_dates("order_date")
    number = F.when(F.col("order_id").rlike("^[0-9]+$"), F.col("order_id").try_cast("decimal(38,0)"))
    lines = sales.select("order_details_id", "order_id", "order_date", first.alias("first"), swapped.alias("swapped"), number.alias("number"))
    lines = lines.withColumn("open", F.coalesce(F.col("first") != F.col("swapped"), F.lit(False)))
    clear = F.when(~F.col("open"), F.coalesce("first", "swapped"))
    numbers = lines.where("number IS NOT NULL").groupBy("number").agg(F.max(clear).alias("day"))
    near = _last_clear_day(numbers)
    apart = [F.abs(F.datediff(c, "near")) for c in ("first", "swapped")]
    chosen = F.when(apart[1] < apart[0], F.col("swapped")).otherwise(F.col("first"))
    return lines.join(near, "number", "left").select(
        "order_details_id", "order_id", "order_date", F.when(F.col("open"), chosen).otherwise(clear).alias("sales_date"),
        F.when(F.col("open"), "chosen").when(clear.isNotNull(), "clear").otherwise("none").alias("reading"),
    )
