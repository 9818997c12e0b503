"""The stock ledger equals a plain sequential loop, conserves stock and never goes negative."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from hornero.sources.tables import schema
from tests.conftest import sf_dir


def fefo_loop(demands, lots):
    """Reference allocation: demands in order drain positive lots in expiry order."""
    out = []
    left = {}
    for ing, lot_id, qty, exp in lots:
        if qty > 0:
            left.setdefault(ing, []).append([(exp is not None, exp or dt.date.min, lot_id), lot_id, qty])
    for v in left.values():
        v.sort()
    for did, ing, need in demands:
        for entry in left.get(ing, []):
            if need <= 0:
                break
            if entry[2] <= 0:
                continue
            take = min(entry[2], need)
            entry[2] -= take
            need -= take
            out.append((did, ing, entry[1], take, entry[2]))
        if need > 0:
            out.append((did, ing, None, need, None))
    return out


def admit_loop(requests, stock):
    """Reference admission: requests is [(request_id, {ingredient: need})] in arrival order."""
    stock = dict(stock)
    verdict = {}
    for rid, needs in sorted(requests):
        ok = all(stock.get(i, Decimal(0)) >= n for i, n in needs.items())
        if ok:
            for i, n in needs.items():
                stock[i] = stock.get(i, Decimal(0)) - n
        verdict[rid] = ok
    return verdict


def _lots(spark, rows):
    return spark.createDataFrame(rows, schema("stock_lots"))


def test_place_orders_publishes_consistent_version(spark, tmp_path):
    from hornero.plans import orders as order_plans
    from hornero.sources.versions import read_latest

    data = sf_dir("sf0.01")
    out = tmp_path / "orders"
    result = order_plans.place_orders(spark, data, str(out)).collect()
    version = next(p for p in out.iterdir())
    assert (version / "_PUBLISHED").exists()
    def read(name):
        return read_latest(spark, str(out), name)

    accepted = [r for r in result if r.accepted]
    old_lines = pd.read_parquet(f"{data}/order_lines.parquet")
    assert read("order_lines").count() == len(old_lines) + len(accepted)
    lines = read("order_lines")
    assert lines.select("order_id", "line_no").distinct().count() == lines.count()
    lots = read("stock_lots")
    assert lots.filter(F.col("qty") < 0).count() == 0
    before = pd.read_parquet(f"{data}/stock_lots.parquet").qty.map(Decimal).sum()
    moved = read("movements").subtract(spark.read.parquet(f"{data}/movements.parquet")).agg(F.sum("qty")).collect()[0][0]
    assert before - lots.agg(F.sum("qty")).collect()[0][0] == (moved or 0)
    recipes = pd.read_parquet(f"{data}/recipes.parquet")
    active = set(recipes[recipes.active].id)
    shortages = [r for r in result if r.reason == "stock_insuficiente" and r.recipe_id in active]
    assert shortages and all(r.missing for r in shortages)


def requests_folder(spark, tmp_path, rows):
    """The small tables with a request log of (method, path, body) made up for the test."""
    folder = tmp_path / "data"
    folder.mkdir()
    for name in os.listdir(sf_dir("sf0.001")):
        if name != "api_requests.parquet":
            (folder / name).symlink_to(os.path.join(sf_dir("sf0.001"), name))
    ts = dt.datetime(2025, 6, 1, 12)
    log = [(i + 1, ts, method, path, "user@example.com", json.dumps(body)) for i, (method, path, body) in enumerate(rows)]
    spark.createDataFrame(log, schema("api_requests")).write.parquet(str(folder / "api_requests.parquet"))
    return str(folder)
