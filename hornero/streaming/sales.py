"""Streaming daily sales KPIs over export files as they arrive."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornero.operators import sales as ops
from hornero.session import use_utc
from hornero.sources.tables import schema, table_path
from hornero.sources.versions import default_out
from hornero.streaming.sinks import BATCH_COL, latest, read_batches, stream_files

LOG = logging.getLogger(__name__)
#: Rows that a task adds up by order.
TASK_ROWS = 200_000
PARTIAL_DDL = "order_date_std date, order_id string, amount decimal(38,4), qty bigint, month date"
DAILY_DDL = (
    "order_date_std date, daily_sales decimal(38,2), daily_qty bigint, orders bigint, avg_ticket decimal(38,2)"
)


def _by_order(lines: DataFrame, rows: int, amount: str, qty: str) -> DataFrame:
    """Sums of each day's orders. The lines are dealt out first, to more tasks the more ``rows`` there are:
    nearly each line has an order of its own, and a task that reads them would hold all of its part."""
    keys = ["order_date_std", "order_id"]
    return lines.repartition(1 + rows // TASK_ROWS, *keys).groupBy(*keys).agg(
        F.sum(amount).cast("decimal(38,4)").alias("amount"), F.sum(qty).cast("bigint").alias("qty")
    )


def run_daily_kpis(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep per-day KPIs current as export files arrive; late rows for any past day update it.

    Distinct order counts cannot live in a streaming aggregate, so each micro-batch stores its
    per-(day, order) partial sums (partitioned by month) and then recomputes only the days it
    touched from the partials of all batches so far. Batch outputs are keyed by batch id, so a
    replayed batch overwrites itself; progress is in ``out_dir/_checkpoint``.
    """
    use_utc(spark)
    partial_path = os.path.join(out_dir, "partials")
    daily_path = os.path.join(out_dir, "daily")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = ops.valid_sales(ops.type_sales(batch))
        partial = _by_order(valid, batch.count(), "amount", "quantity_i").withColumn("month", F.trunc("order_date_std", "month"))
        batch_partials = os.path.join(partial_path, f"{BATCH_COL}={batch_id}")
        LOG.debug("batch %d: writing partials", batch_id)
        partial.write.mode("overwrite").partitionBy("month").parquet(batch_partials)
        LOG.debug("batch %d: partials written", batch_id)
        # Only the months and days this batch touched are read back (partition pruning on month);
        # they come from the partials just written, so the batch is typed once.
        written = batch.sparkSession.read.schema(StructType.fromDDL(PARTIAL_DDL)).parquet(batch_partials)
        touched = written.select("month", "order_date_std").distinct()
        history = read_batches(batch.sparkSession, partial_path, StructType.fromDDL(PARTIAL_DDL)).filter(
            F.col(BATCH_COL) <= batch_id
        )
        history = history.join(touched, ["month", "order_date_std"], "left_semi")
        per_order = _by_order(history, history.count(), "amount", "qty")
        ops._daily_from_orders(per_order).write.mode("overwrite").parquet(
            os.path.join(daily_path, f"{BATCH_COL}={batch_id}")
        )
        LOG.debug("batch %d: days written", batch_id)

    query = (
        stream_files(spark, source, schema("pizza_sales"), max_files)
        .writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    LOG.debug("stream caught up")
    current = latest(read_batches(spark, daily_path, StructType.fromDDL(DAILY_DDL)), ["order_date_std"])
    return current.select(*[f.name for f in StructType.fromDDL(DAILY_DDL).fields]).orderBy("order_date_std")


def sales_stream_daily_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_out(spark, "sales_stream_daily_kpis")
    return run_daily_kpis(spark, table_path(data_dir, "pizza_sales"), out_dir)
