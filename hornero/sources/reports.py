"""Report folders: each run writes its own folder, with one JSON-lines folder per report."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hornero.sources.versions import new_version_id

REPORT_NAMES = ("sales_by_category", "top_pizzas", "sales_by_size", "daily_kpis", "hourly_sales")
EMPTY_MARKER = "_EMPTY_OUTPUT.txt"
STATUS = "_STATUS"

REPORT_DDL = {
    "sales_by_category": "pizza_category string, total_sales decimal(38,2), total_qty bigint",
    "sales_by_size": "pizza_size string, total_sales decimal(38,2), total_qty bigint",
    "top_pizzas": "pizza_name string, total_sales decimal(38,2), total_qty bigint",
    "hourly_sales": "order_hour int, sales decimal(38,2), qty bigint",
    "daily_kpis": (
        "order_date_std date, daily_sales decimal(38,2), daily_qty bigint, orders bigint, "
        "avg_ticket decimal(38,2)"
    ),
}


def _write_text(spark: SparkSession, path: str, line: str) -> None:
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(path)


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, has_rows: bool) -> str:
    """Write each report as a single JSON-lines file in its own folder under a new run's folder.

    Reports are small aggregates, so one file each is cheap. With no valid rows a run has only the
    empty-output marker, and readers stay with the reports of the run before. ``_STATUS``, written last,
    names the run and says 'ok' or 'empty'. Returns the run's folder.
    """
    run = new_version_id()
    folder = os.path.join(out_dir, run)
    if has_rows:
        for name in REPORT_NAMES:
            reports[name].coalesce(1).write.json(os.path.join(folder, name))
    else:
        _write_text(spark, os.path.join(folder, EMPTY_MARKER), "no valid rows")
    _write_text(spark, os.path.join(folder, STATUS), f"{run} {'ok' if has_rows else 'empty'}")
    return folder


def read_report(spark: SparkSession, out_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """All rows of a report's JSON-lines part files, from the newest run that had any rows.

    Reads with a declared schema (the JSON writer omits NULL fields), skips lines and files it
    cannot read, and gives an empty frame when no run wrote reports.
    """
    schema = schema or REPORT_DDL[name]
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = (
        spark.read.schema(schema)
        .option("mode", "DROPMALFORMED")
        .option("pathGlobFilter", "*.json")
        .option("ignoreCorruptFiles", True)
        .option("ignoreMissingFiles", True)
    )
    try:
        runs = spark.read.text(os.path.join(out_dir, "*", STATUS)).where("value LIKE '% ok'")
        newest = runs.agg(F.max(F.split("value", " ")[0])).first()[0]
        if newest:
            return reader.json(os.path.join(out_dir, newest, name))
    except AnalysisException as problem:  # a missing folder serves no rows
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)
