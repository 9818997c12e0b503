"""Idempotent micro-batch sinks and readers for the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH_COL = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's rows to ``path/_batch=<id>``.

    A batch replayed after a failure overwrites its own folder, so the table never holds a
    batch twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by ``batch_writer`` with their batch id; empty when nothing was written."""
    full = StructType(list(schema.fields)).add(BATCH_COL, LongType())
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest(df: DataFrame, keys: Sequence[str], order: str = BATCH_COL) -> DataFrame:
    """The row of the highest ``order`` per key (the current state of an upsert log)."""
    cols = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a table stored as a folder of Parquet files, or as a single file (then
    its folder is watched for that file name only). New files are picked up as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
