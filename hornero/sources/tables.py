"""Declared schemas of the stored tables and a loader that applies them.

Each table is one Parquet dataset named after the table inside a data folder. Reading with the
declared schema fixes the column types (so a job's plan does not depend on what a writer
inferred) and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DDL = {
    "pizza_sales": (
        "order_details_id string, order_id string, pizza_id string, quantity string, "
        "order_date string, order_time string, unit_price string, total_price string, "
        "pizza_size string, pizza_category string, pizza_ingredients string, pizza_name string"
    ),
    "ingredients": (
        "id bigint, name string, unit string, unit_cost decimal(10,2), allergens string, "
        "shelf_life int, supplier string, active boolean, created_at timestamp"
    ),
    "stock_lots": (
        "id bigint, ingredient_id bigint, qty decimal(10,2), min_threshold decimal(10,2), "
        "lot string, expires_on date, created_at timestamp"
    ),
    "recipes": (
        "id bigint, name string, type string, size string, base_price decimal(10,2), "
        "waste_tolerance decimal(5,2), active boolean, created_at timestamp"
    ),
    "recipe_lines": "id bigint, recipe_id bigint, ingredient_id bigint, qty decimal(10,2)",
    "movements": (
        "id bigint, ingredient_id bigint, kind string, reason string, qty decimal(10,2), "
        "reference string, actor string, ts timestamp"
    ),
    "order_lines": (
        "order_id string, line_no bigint, pizza_id bigint, quantity int, unit_price decimal(10,2), "
        "total_price decimal(10,2), pizza_size string, pizza_category string, pizza_name string, "
        "address string, recipe_id bigint, status string, mode string, customer string, "
        "cashier_email string"
    ),
    "couriers": "id bigint, name string, email string, phone string, status string",
    "deliveries": (
        "id bigint, order_id string, address string, customer string, assigned_on date, "
        "promised_time string, courier_id bigint, status string"
    ),
    "app_users": (
        "id bigint, name string, email string, phone string, role string, status string, "
        "created_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, method string, path string, actor_email string, body string"
    ),
    "supplier_items": "id bigint, name string, stock int, supplier string",
    "purchase_orders": "id bigint, item_id bigint, quantity int, status string",
    "order_patches": "patch_id bigint, ts timestamp, order_id string, fields string",
    "supplier_requests": "request_id bigint, ts timestamp, method string, path string, body string",
}

TABLES = tuple(_DDL)


def schema(name: str) -> StructType:
    return StructType.fromDDL(_DDL[name])


def ddl(name: str) -> str:
    return _DDL[name]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of one stored table under its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).stock_lots``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in _DDL:
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name)


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    source_table: str,
    properties: dict[str, str],
    partition_column: str = "id",
    lower: int = 0,
    upper: int = 1_000_000,
    partitions: int = 8,
) -> DataFrame:
    """Full scan of an operational table read over JDBC in ``partitions`` parallel id ranges,
    cast to the table's declared schema (columns not in the schema are not read)."""
    df = spark.read.jdbc(
        url, source_table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties,
    )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema(name).fields])
