"""Streaming views of the stock ledger: running balance and daily flow per ingredient."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornero.session import use_utc
from hornero.sources.tables import schema, table_path
from hornero.sources.versions import default_out
from hornero.streaming.sinks import batch_writer, latest, read_batches, stream_files

BALANCE_DDL = "ingredient_id bigint, received decimal(20,2), issued decimal(20,2), net decimal(21,2), movement_count bigint"
DAILY_DDL = "ingredient_id bigint, day date, received decimal(20,2), issued decimal(20,2), movements bigint"


def movement_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return stream_files(spark, source, schema("movements"), max_files)


def _flows() -> list:
    return [
        F.sum(F.when(F.col("kind") == "ENTRADA", F.col("qty")).otherwise(0)).cast("decimal(20,2)").alias("received"),
        F.sum(F.when(F.col("kind") == "SALIDA", F.col("qty")).otherwise(0)).cast("decimal(20,2)").alias("issued"),
    ]


def run_balance(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Running received, issued, net and count per ingredient; every row counts once whatever
    its event time (no watermark, nothing dropped). Resumable from ``out_dir``."""
    use_utc(spark)
    agg = movement_stream(spark, source, max_files).groupBy("ingredient_id").agg(
        *_flows(), F.count(F.lit(1)).alias("movement_count")
    ).withColumn("net", (F.col("received") - F.col("issued")).cast("decimal(21,2)"))
    query = (
        agg.select("ingredient_id", "received", "issued", "net", "movement_count")
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(batch_writer(os.path.join(out_dir, "balance")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest(read_batches(spark, os.path.join(out_dir, "balance"), StructType.fromDDL(BALANCE_DDL)), ["ingredient_id"])


def run_daily_flow(spark: SparkSession, source: str, out_dir: str, lateness: str = "3 days",
                   max_files: int | None = None) -> DataFrame:
    """Received and issued per ingredient and UTC day of the event time.

    The watermark lets rows up to ``lateness`` behind the newest event still land in their day.
    Two outputs: ``daily`` is kept current (every batch writes the days it changed), and
    ``final`` receives each day's row exactly once, when the watermark passes the day's end plus
    the allowance (append mode into a file sink, which commits each batch exactly once). Rows
    with no event time are left out. Returns the current table.
    """
    use_utc(spark)

    def daily_rows():
        stream = movement_stream(spark, source, max_files).filter(F.col("ts").isNotNull()).withWatermark("ts", lateness)
        agg = stream.groupBy("ingredient_id", F.window("ts", "1 day").alias("w")).agg(
            *_flows(), F.count(F.lit(1)).alias("movements")
        )
        return agg.select("ingredient_id", F.to_date(F.col("w.start")).alias("day"), "received", "issued", "movements")

    current = (
        daily_rows().writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(batch_writer(os.path.join(out_dir, "daily")))
        .trigger(availableNow=True)
        .start()
    )
    final = (
        daily_rows().writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(out_dir, "final"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_final"))
        .trigger(availableNow=True)
        .start()
    )
    current.awaitTermination()
    final.awaitTermination()
    return latest(read_batches(spark, os.path.join(out_dir, "daily"), StructType.fromDDL(DAILY_DDL)), ["ingredient_id", "day"])


def stock_balance_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_out(spark, "stock_balance_stream")
    return run_balance(spark, table_path(data_dir, "movements"), out_dir)


def daily_movement_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_out(spark, "daily_movement_stream")
    return run_daily_flow(spark, table_path(data_dir, "movements"), out_dir)
