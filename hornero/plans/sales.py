"""Sales jobs over the raw export table ``pizza_sales``."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.operators import sales as ops
from hornero.operators import sales_history as history
from hornero.session import use_utc
from hornero.sources import reports as report_io
from hornero.sources.tables import load_table
from hornero.sources.versions import default_out, read_latest, write_table

# Reference SQL (DuckDB, tables as views) stating what each report returns; the tests compare
# the jobs with it.
_TYPED_SQL = open(os.path.join(os.path.dirname(__file__), "typed_sales.sql"), encoding="utf-8").read()

SALES_BY_CATEGORY_SQL = _TYPED_SQL + """
SELECT pizza_category, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(quantity_i) AS BIGINT) AS total_qty
FROM valid GROUP BY pizza_category ORDER BY total_sales DESC, pizza_category NULLS FIRST"""

SALES_BY_SIZE_SQL = _TYPED_SQL + """
SELECT pizza_size, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(quantity_i) AS BIGINT) AS total_qty
FROM valid GROUP BY pizza_size ORDER BY total_sales DESC, pizza_size NULLS FIRST"""

HOURLY_SALES_SQL = _TYPED_SQL + """
SELECT order_hour, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS sales, CAST(sum(quantity_i) AS BIGINT) AS qty
FROM valid GROUP BY order_hour ORDER BY order_hour"""

TOP_PIZZAS_SQL = _TYPED_SQL + """
SELECT pizza_name, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(quantity_i) AS BIGINT) AS total_qty
FROM valid GROUP BY pizza_name ORDER BY total_sales DESC, pizza_name NULLS FIRST LIMIT 5"""

DAILY_KPIS_SQL = _TYPED_SQL + """
SELECT order_date_std, daily_sales, daily_qty, orders,
       -- exact half-up division in integer cents
       CAST(sign(c) * ((2 * abs(c) + o) // (2 * o)) AS DECIMAL(38,0)) / 100 AS avg_ticket
FROM (SELECT *, CAST(daily_sales * 100 AS HUGEINT) AS c, greatest(orders, 1) AS o FROM (
    SELECT order_date_std, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS daily_sales,
           CAST(sum(quantity_i) AS BIGINT) AS daily_qty, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM valid GROUP BY order_date_std
)) ORDER BY order_date_std"""

SALES_INGEST_AUDIT_SQL = _TYPED_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE order_ts IS NOT NULL AND amount IS NOT NULL) AS BIGINT) AS valid_rows
FROM sales"""

INVALID_SALES_ROWS_SQL = _TYPED_SQL + """
SELECT order_details_id, order_id, pizza_id, quantity, order_date, order_time, unit_price, total_price,
       pizza_size, pizza_category, pizza_ingredients, pizza_name,
       list_filter([CASE WHEN order_ts IS NULL THEN 'order_ts' END, CASE WHEN amount IS NULL THEN 'amount' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM sales WHERE order_ts IS NULL OR amount IS NULL"""


def _typed(spark: SparkSession, data_dir: str, keep_raw: bool = False) -> DataFrame:
    use_utc(spark)
    return ops.type_sales(load_table(spark, data_dir, "pizza_sales"), keep_raw=keep_raw)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_sales(_typed(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_category(_valid(spark, data_dir))


def sales_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_size(_valid(spark, data_dir))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_sales(_valid(spark, data_dir))


def top_pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_pizzas(_valid(spark, data_dir), 5)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_kpis(_valid(spark, data_dir))


def daily_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_orders_approx(_valid(spark, data_dir))


def sales_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ingest_audit(_typed(spark, data_dir))


def invalid_sales_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine: the dropped rows with their reasons, also written to their own table."""
    rows = ops.invalid_sales(_typed(spark, data_dir, keep_raw=True))
    out_dir = out_dir or default_out(spark, "invalid_sales_rows")
    write_table(rows, os.path.join(out_dir, "sales_quarantine"))
    return rows


def run_sales_reports(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Type ``raw`` and write the five reports from one pass over it.

    The one-pass rollup (a single GROUPING SETS aggregation) is small next to the input, so it is
    kept in memory or on local disk while the five reports and the counts are taken from it; a lost
    block is recomputed from the lineage.
    """
    use_utc(spark)
    typed = ops.type_sales(raw)
    rollup = ops.report_rollup(typed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = ops.reports_from_rollup(rollup)
        audit = reports["ingest_audit"].collect()[0]
        report_io.write_reports(spark, reports, out_dir, has_rows=audit["valid_rows"] > 0)
        return reports | {"typed": typed}
    finally:
        rollup.unpersist()


def sales_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch job: type and validate every export row and write the five reports.

    Returns the typed rows (one per export row, repeats kept).
    """
    out_dir = out_dir or default_out(spark, "sales_reports")
    raw = load_table(spark, data_dir, "pizza_sales")
    return run_sales_reports(spark, raw, out_dir)["typed"]


def read_report_files(spark: SparkSession, data_dir: str, name: str = "sales_by_category",
                      out_dir: str | None = None) -> DataFrame:
    """Serve one report: run the report job into ``out_dir`` and read the report's part files
    back (no rows for a missing folder, unreadable files skipped)."""
    out_dir = out_dir or default_out(spark, "sales_reports")
    run_sales_reports(spark, load_table(spark, data_dir, "pizza_sales"), out_dir)
    return report_io.read_report(spark, out_dir, name)


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and sales per ingredient named in the valid export lines (purchasing signal)."""
    use_utc(spark)
    typed = ops.type_sales(load_table(spark, data_dir, "pizza_sales"), extra=("pizza_ingredients",))
    return ops.ingredient_demand(ops.valid_sales(typed))


def pizza_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pizzas are bought together, to design combos and offers."""
    return ops.pizza_pairs(_typed(spark, data_dir).filter(F.col("valid")))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to expect per pizza in the coming week, with a back-test, to plan purchases and staff."""
    return ops.demand_forecast(_typed(spark, data_dir).filter(F.col("valid")))


def period_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Figures of every week, month, quarter and year, from days stored under ``out_dir``.

    The export in ``data_dir`` is added to the stored days first. Run the job again with the same folder
    for each new export; earlier sales aren't read again.
    """
    out_dir = out_dir or default_out(spark, "period_kpis")
    history.add_sales_days(spark, out_dir, _valid(spark, data_dir))
    return history.period_kpis(read_latest(spark, out_dir, history.DAYS))


def repair_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true date of each sales line whose day and month can be swapped."""
    use_utc(spark)
    return history.repair_dates(spark, load_table(spark, data_dir, "pizza_sales"))
