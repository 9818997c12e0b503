"""Streaming jobs: the final result equals the batch computation, and a restart from saved
progress after more files arrive counts every row exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hornero.plans import orders as order_plans
from hornero.plans import sales as sales_plans
from hornero.sources.tables import load_table
from hornero.streaming import ledger as ledger_stream
from hornero.streaming import orders as order_stream
from hornero.streaming import sales as sales_stream
from tests.compare import rows_of_spark, same_rows
from tests.conftest import sf_dir


def split_table(spark, data, name, folder, parts=2):
    """Write a table as ``parts`` files in id-ish order, returning the file paths in order."""
    df = load_table(spark, data, name)
    key = df.columns[0]
    if dict(df.dtypes)[key] == "string":  # no numeric order: split rows by hash
        df = df.withColumn("_k", F.abs(F.xxhash64(*df.columns)) % parts)
        key, lo, hi = "_k", 0, parts - 1
    else:
        lo, hi = df.agg(F.min(key), F.max(key)).collect()[0]
    cut = [lo + (hi - lo + 1) * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        part = df.filter((F.col(key) >= cut[i]) & (F.col(key) < cut[i + 1]))
        part.drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, upto, target):
    """Move the first ``upto`` written parts into the watched folder (files arrive in order)."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def test_balance_restart_counts_each_row_once(spark, tmp_path):
    data = sf_dir("sf0.01")
    parts = split_table(spark, data, "movements", str(tmp_path / "parts"))
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    stage(parts, 1, watched)
    first = ledger_stream.run_balance(spark, watched, out)
    assert first.count() > 0
    stage(parts, 2, watched)
    final = ledger_stream.run_balance(spark, watched, out)
    mv = load_table(spark, data, "movements")
    want = mv.groupBy("ingredient_id").agg(
        F.sum(F.when(F.col("kind") == "ENTRADA", F.col("qty")).otherwise(0)).cast("decimal(20,2)"),
        F.sum(F.when(F.col("kind") == "SALIDA", F.col("qty")).otherwise(0)).cast("decimal(20,2)"),
        F.count(F.lit(1)),
    )
    got = final.select("ingredient_id", "received", "issued", "movement_count")
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_daily_flow_equals_batch(spark, tmp_path):
    data = sf_dir("sf0.01")
    parts = split_table(spark, data, "movements", str(tmp_path / "parts"), parts=3)
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    for k in (1, 2, 3):
        stage(parts, k, watched)
        final = ledger_stream.run_daily_flow(spark, watched, out)
    mv = load_table(spark, data, "movements").filter(F.col("ts").isNotNull())
    want = mv.groupBy("ingredient_id", F.to_date("ts").alias("day")).agg(
        F.sum(F.when(F.col("kind") == "ENTRADA", F.col("qty")).otherwise(0)).cast("decimal(20,2)"),
        F.sum(F.when(F.col("kind") == "SALIDA", F.col("qty")).otherwise(0)).cast("decimal(20,2)"),
        F.count(F.lit(1)),
    )
    assert same_rows(rows_of_spark(final), rows_of_spark(want))


def test_sales_stream_equals_batch_after_restart(spark, tmp_path):
    data = sf_dir("sf0.01")
    parts = split_table(spark, data, "pizza_sales", str(tmp_path / "parts"))
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    stage(parts, 1, watched)
    sales_stream.run_daily_kpis(spark, watched, out)
    stage(parts, 2, watched)
    final = sales_stream.run_daily_kpis(spark, watched, out)
    assert same_rows(rows_of_spark(final), rows_of_spark(sales_plans.daily_kpis(spark, data)))


def test_more_sales_are_added_up_by_more_tasks(spark, tmp_path, monkeypatch):
    data, out = sf_dir("sf0.01"), str(tmp_path / "out")
    monkeypatch.setattr(sales_stream, "TASK_ROWS", 1000)
    final = sales_stream.sales_stream_daily_kpis(spark, data, out)
    assert same_rows(rows_of_spark(final), rows_of_spark(sales_plans.daily_kpis(spark, data)))
    files = spark.read.parquet(out + "/partials").groupBy(F.input_file_name()).count()
    assert max(row["count"] for row in files.collect()) < 1000


def test_order_status_stream_equals_batch_merge(spark, tmp_path):
    data = sf_dir("sf0.01")
    parts = split_table(spark, data, "api_requests", str(tmp_path / "parts"))
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    lines = load_table(spark, data, "order_lines")
    # The later half arrives first: an older event arriving late must not override a newer one.
    stage(parts[1:], 1, watched)
    order_stream.run_order_status(spark, watched, lines, out)
    stage(parts, 2, watched)
    final = order_stream.run_order_status(spark, watched, lines, out)
    batch = order_plans.set_order_status(spark, data, str(tmp_path / "batch"))
    assert same_rows(rows_of_spark(final), rows_of_spark(batch))


def test_daily_flow_final_rows_only_after_lateness(spark, tmp_path):
    data = sf_dir("sf0.01")
    parts = split_table(spark, data, "movements", str(tmp_path / "parts"), parts=2)
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    stage(parts, 2, watched)
    current = ledger_stream.run_daily_flow(spark, watched, out)
    final = spark.read.parquet(str(tmp_path / "out" / "final"))
    last = load_table(spark, data, "movements").agg(F.max("ts")).collect()[0][0]
    # every final row is a closed day (ended more than the allowance before the newest event)
    assert final.filter(F.col("day") >= F.to_date(F.lit(last) - F.expr("INTERVAL 3 DAYS"))).count() == 0
    assert final.count() > 0 and final.subtract(current).count() == 0
