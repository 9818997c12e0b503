"""Live stock admission: stock issue requests answered as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornero.functions.scan import running_sum
from hornero.operators import ledger as lg
from hornero.plans.ledger import movement_requests
from hornero.session import use_utc
from hornero.sources.tables import Tables, schema, table_path
from hornero.sources.versions import default_out
from hornero.streaming.sinks import BATCH_COL, batch_writer, read_batches, stream_files

ISSUES = "/api/stock/salida"
ANSWER_DDL = (
    "request_id bigint, ingredient_id bigint, qty decimal(38,2), accepted boolean, reason string, remaining decimal(38,2)"
)
TAKEN_DDL = "ingredient_id bigint, taken decimal(38,2)"


def run_admission(spark: SparkSession, requests_source: str, lots: DataFrame, ingredients: DataFrame, out_dir: str,
                  max_files: int | None = None) -> DataFrame:
    """Answer every issue request of the log, which arrives in request id order; no answer changes later.

    ``lots`` is the stock before the first request. Each batch stores its answers and what it took of each
    ingredient under its own number, and starts from what earlier batches took. So a batch that is
    repeated after a failure gives the same answers and takes nothing twice. Within a batch, requests are
    admitted as in the batch job, however many name one ingredient.
    """
    use_utc(spark)
    answers_path, taken_path = os.path.join(out_dir, "answers"), os.path.join(out_dir, "taken")
    start = lots.groupBy("ingredient_id").agg(F.sum("qty").cast(lg.NEED).alias("start")).checkpoint()

    def answer(batch: DataFrame, batch_id: int) -> None:
        asked = movement_requests(batch, ingredients, ISSUES, lg.NEED).select("request_id", "ingredient_id", "qty", "reject").checkpoint()
        before = read_batches(spark, taken_path, StructType.fromDDL(TAKEN_DDL)).where(F.col(BATCH_COL) < batch_id)
        taken = before.groupBy("ingredient_id").agg(F.sum("taken").alias("taken"))
        left = start.join(taken, "ingredient_id", "left").select(
            "ingredient_id", (F.col("start") - F.coalesce("taken", F.lit(0))).cast(lg.NEED).alias("avail")
        ).checkpoint()
        sound = asked.where("reject IS NULL").select("request_id", "ingredient_id", F.col("qty").alias("need"))
        decided = asked.join(lg.admit(spark, sound, left), "request_id", "left").join(left, "ingredient_id", "left")
        used = F.when(F.col("accepted"), F.col("qty")).otherwise(0)
        told = running_sum(decided, "ingredient_id", [F.asc("request_id")], used, "used", F.floor(F.col("request_id") / lg.ARRIVAL_CHUNK))
        remaining = F.when(~F.col("reject").eqNullSafe("not_found"), F.coalesce("avail", F.lit(0)) - F.col("used"))
        told = told.select(
            "request_id", "ingredient_id", "qty", F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce("reject", F.when(~F.col("accepted"), "stock_insuficiente")).alias("reason"), remaining.cast(lg.NEED).alias("remaining"),
        ).checkpoint()
        batch_writer(taken_path)(told.where("accepted").groupBy("ingredient_id").agg(F.sum("qty").cast(lg.NEED).alias("taken")), batch_id)
        batch_writer(answers_path)(told, batch_id)

    query = (
        stream_files(spark, requests_source, schema("api_requests"), max_files)
        .writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(answer)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_batches(spark, answers_path, StructType.fromDDL(ANSWER_DDL)).drop(BATCH_COL)


def stock_admission_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out_dir = out_dir or default_out(spark, "stock_admission_stream")
    return run_admission(spark, table_path(data_dir, "api_requests"), t.stock_lots, t.ingredients, out_dir)
