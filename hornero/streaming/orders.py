"""Streaming order status: status-change requests applied to stored orders as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornero.functions import json_body as J
from hornero.operators.orders import ORDER_STATUSES
from hornero.session import use_utc
from hornero.sources.tables import load_table, schema, table_path
from hornero.sources.versions import default_out
from hornero.streaming.sinks import BATCH_COL, read_batches, stream_files

EVENT_DDL = "order_id string, estado string, request_id bigint"
REJECT_DDL = "request_id bigint, reason string"
STATUS_PATH = "/api/ordenes/domicilio/estado"


def run_order_status(spark: SparkSession, requests_source: str, order_lines: DataFrame, out_dir: str,
                     max_files: int | None = None) -> DataFrame:
    """Apply PATCH status events continuously; the final snapshot equals the batch merge over the
    whole log. Valid events are kept per batch; the current status of an order is its valid
    event with the highest request id, so an older event arriving late never overrides a newer
    one. Rejected events go to ``out_dir/rejects``."""
    use_utc(spark)
    events_path = os.path.join(out_dir, "events")
    rejects_path = os.path.join(out_dir, "rejects")
    known = order_lines.select("order_id").distinct().withColumn("_known", F.lit(True))

    def process(batch: DataFrame, batch_id: int) -> None:
        v = J.parse(F.col("body"))
        ev = batch.select("request_id", v.alias("v")).select(
            "request_id", J.is_object(F.col("v")).alias("ok"),
            J.any_text(F.col("v"), "order_id").alias("order_id"), J.any_text(F.col("v"), "estado").alias("estado"),
        ).join(known, "order_id", "left")
        reason = (
            F.when(~F.col("ok"), "bad_body")
            .when(~F.coalesce(F.col("estado").isin(*ORDER_STATUSES), F.lit(False)), "bad_status")
            .when(F.col("_known").isNull(), "not_found")
        )
        ev = ev.withColumn("reason", reason).persist()
        ev.filter(F.col("reason").isNull()).select("order_id", "estado", "request_id").write.mode("overwrite").parquet(
            os.path.join(events_path, f"{BATCH_COL}={batch_id}")
        )
        ev.filter(F.col("reason").isNotNull()).select("request_id", "reason").write.mode("overwrite").parquet(
            os.path.join(rejects_path, f"{BATCH_COL}={batch_id}")
        )
        ev.unpersist()

    stream = stream_files(spark, requests_source, schema("api_requests"), max_files).filter(
        (F.col("method") == "PATCH") & (F.col("path") == STATUS_PATH)
    )
    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    events = read_batches(spark, events_path, StructType.fromDDL(EVENT_DDL))
    win = events.groupBy("order_id").agg(F.max_by("estado", "request_id").alias("estado"), F.max("request_id").alias("set_by"))
    return order_lines.join(win, "order_id", "left").select(
        "order_id", "line_no", F.coalesce(F.col("estado"), F.col("status")).alias("status"), "set_by"
    )


def order_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_out(spark, "order_status_stream")
    return run_order_status(spark, table_path(data_dir, "api_requests"), load_table(spark, data_dir, "order_lines"), out_dir)
