"""Sales typing and reports: hand-worked rows, odd rows, and the DuckDB reference SQL.
The small export rows built here, junk dates and prices included, are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from hornero.functions.units import divide_half_up
from hornero.operators import sales as ops
from hornero.plans import sales as plans
from hornero.sources.reports import read_report
from hornero.sources.sales_export import read_sales_csv, write_sales_csv
from hornero.sources.tables import schema
from tests.compare import diff, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck, sf_dir

RAW = list(ops.RAW_COLUMNS)


def raw_rows(spark, rows):
    full = [dict(zip(RAW, [None] * len(RAW))) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW) for r in full], schema("pizza_sales"))


def test_prices_and_quantity(spark):
    df = raw_rows(spark, [
        {"unit_price": "12,50", "quantity": "2.7", "total_price": "1.234,50"},
        {"unit_price": "N/A", "quantity": "dos", "total_price": " 9 "},
        {"unit_price": "4.25", "quantity": " 2", "total_price": None},
    ])
    got = [(r.unit_price_f, r.quantity_i, r.total_price_f, r.amount) for r in ops.type_sales(df).collect()]
    assert got[0] == (Decimal("12.5000"), 2, None, Decimal("25.0000"))
    assert got[1] == (None, None, Decimal("9.0000"), Decimal("9.0000"))
    assert got[2] == (Decimal("4.2500"), 2, None, Decimal("8.5000"))


def test_order_time_formats(spark):
    df = raw_rows(spark, [
        {"order_date": "1/2/2015", "order_time": "11:38:36"},   # day-first wins: 1 February
        {"order_date": "1/13/2015", "order_time": None},        # date only, month-first
        {"order_date": "13-01-2015", "order_time": "10:00:00"},  # no format matches
        {"order_date": "31/2/2015", "order_time": None},         # impossible date
        {"order_date": "2024-01-05", "order_time": "9:05:00"},   # HH needs two digits; date-only fallback
    ])
    got = [(r.order_ts, r.order_hour) for r in ops.type_sales(df).collect()]
    assert got[0] == (dt.datetime(2015, 2, 1, 11, 38, 36), 11)
    assert got[1] == (dt.datetime(2015, 1, 13), 0)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == (dt.datetime(2024, 1, 5), 0)


def test_daily_ticket_rounds_after_summing(spark):
    df = raw_rows(spark, [
        {"order_id": "1", "order_date": "2024-01-01", "order_time": "10:00:00", "total_price": "10.00", "quantity": "1"},
        {"order_id": "1", "order_date": "2024-01-01", "order_time": "10:00:00", "total_price": "5.00", "quantity": "1"},
        {"order_id": "2", "order_date": "2024-01-01", "order_time": "11:00:00", "total_price": "5.01", "quantity": "1"},
    ])
    row = ops.daily_kpis(ops.valid_sales(ops.type_sales(df))).collect()[0]
    assert (row.daily_sales, row.orders, row.avg_ticket) == (Decimal("20.01"), 2, Decimal("10.01"))


@pytest.mark.parametrize("name,sql,ordered", [
    ("sales_by_category", plans.SALES_BY_CATEGORY_SQL, True),
    ("sales_by_size", plans.SALES_BY_SIZE_SQL, True),
    ("hourly_sales", plans.HOURLY_SALES_SQL, True),
    ("top_pizzas", plans.TOP_PIZZAS_SQL, True),
    ("daily_kpis", plans.DAILY_KPIS_SQL, True),
    ("sales_ingest_audit", plans.SALES_INGEST_AUDIT_SQL, True),
    ("invalid_sales_rows", plans.INVALID_SALES_ROWS_SQL, False),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, name, sql, ordered, scale, tmp_path):
    data = sf_dir(scale)
    fn = getattr(plans, name)
    df = fn(spark, data, str(tmp_path)) if name == "invalid_sales_rows" else fn(spark, data)
    got, want = rows_of_spark(df), rows_of_duck(duck(data), sql)
    assert same_rows(got, want, ordered), diff(got, want)


def test_one_pass_reports_reconcile(spark, tmp_path):
    data = sf_dir("sf0.01")
    out = str(tmp_path / "reports")
    typed = plans.sales_report_job(spark, data, out)
    valid_total = typed.filter("valid").agg(F.sum("amount")).collect()[0][0]
    for name, col in [("sales_by_category", "total_sales"), ("sales_by_size", "total_sales"), ("hourly_sales", "sales")]:
        total = read_report(spark, out, name).agg(F.sum(col)).collect()[0][0]
        assert abs(total - valid_total) < Decimal("0.01") * 50
    direct = rows_of_spark(plans.daily_kpis(spark, data))
    assert same_rows(rows_of_spark(read_report(spark, out, "daily_kpis")), direct)


def test_empty_run_keeps_old_reports(spark, tmp_path):
    out = str(tmp_path / "reports")
    data = sf_dir("sf0.001")
    plans.run_sales_reports(spark, spark.read.schema(schema("pizza_sales")).parquet(f"{data}/pizza_sales.parquet"), out)
    before = rows_of_spark(read_report(spark, out, "sales_by_size"))
    empty = raw_rows(spark, [{"order_date": "junk", "total_price": "1"}])
    plans.run_sales_reports(spark, empty, out)
    runs = sorted((tmp_path / "reports").iterdir())
    assert [(run / "_EMPTY_OUTPUT.txt").exists() for run in runs] == [False, True]
    assert not (runs[1] / "sales_by_size").exists()
    assert rows_of_spark(read_report(spark, out, "sales_by_size")) == before
    plans.run_sales_reports(spark, raw_rows(spark, [{"order_date": "2024-01-01", "total_price": "1"}]), out)
    newest = max((tmp_path / "reports").iterdir())
    assert not (newest / "_EMPTY_OUTPUT.txt").exists()
    assert [row.total_sales for row in read_report(spark, out, "sales_by_size").collect()] == [1]
    assert read_report(spark, str(tmp_path / "nowhere"), "sales_by_size").count() == 0


def test_approximate_orders_within_five_percent(spark):
    data = sf_dir("sf0.01")
    exact = {r.order_date_std: r.orders for r in plans.daily_kpis(spark, data).collect()}
    for r in plans.daily_orders_approx(spark, data).collect():
        assert abs(r.approx_orders - exact[r.order_date_std]) <= 0.05 * exact[r.order_date_std]


def test_averages_round_once(spark):
    rows = [("20100.99", 20001), ("0.05", 10), ("-0.05", 10), ("1.00", 3), ("9999999999999.99", 1), ("0", 5)]
    df = spark.createDataFrame(rows, "a string, n bigint").select(F.col("a").cast("decimal(38,2)").alias("a"), "n")
    got = [r[0] for r in df.select(divide_half_up(F.col("a"), F.col("n"), 2)).collect()]
    exact = [(Decimal(a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, n in rows]
    assert got == exact
    assert df.select(divide_half_up(F.col("a"), F.lit(0), 2).alias("x")).where("x is not null").count() == 0


def test_approximate_orders_on_quiet_days(spark, small):
    exact = {r.order_date_std: r.orders for r in plans.daily_kpis(spark, small).collect()}
    found = {r.order_date_std: r.approx_orders for r in plans.daily_orders_approx(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - n) <= 0.05 * n for day, n in exact.items())


def test_written_export_is_compressed_and_reads_back(spark, scratch):
    rows = [("1", " M ", None), ("2", 'a "b"; c, ñ', "x")] * 3
    df = spark.createDataFrame(rows, "order_id string, pizza_size string, pizza_name string")
    write_sales_csv(df, scratch + "/export", ";")
    files = [name for name in os.listdir(scratch + "/export") if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert sorted(map(str, read_sales_csv(spark, scratch + "/export").collect())) == sorted(map(str, df.collect()))
