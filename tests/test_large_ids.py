"""Stored rows get new, distinct ids in order of arrival, however large the ids of the requests are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hornero.plans import orders, parties
from hornero.sources.tables import Tables, table_path
from hornero.sources.versions import read_latest
from tests.requests_util import log

FAR = 10**15


@pytest.fixture(scope="module")
def data_dir(spark, small, tmp_path_factory):
    """The small tables; request ids lie far up."""
    path = str(tmp_path_factory.mktemp("far"))
    for name in os.listdir(small):
        if name != "api_requests.parquet":
            os.symlink(os.path.join(small, name), os.path.join(path, name))
    requests = Tables(spark, small).api_requests
    requests.withColumn("request_id", F.col("request_id") + FAR).write.parquet(table_path(path, "api_requests"))
    return path


def same_apart_from_ids(spark, job, small, data_dir, scratch):
    near, far = job(spark, small, scratch + "/near"), job(spark, data_dir, scratch + "/far")
    if "request_id" in far.columns:
        far = far.withColumn("request_id", F.col("request_id") - FAR)
    # An order's own id holds the request's.
    near, far = (sorted(map(str, df.drop("order_id").collect())) for df in (near, far))
    assert near == far and near


@pytest.mark.parametrize("job", [ orders.place_orders])
def test_movements(spark, small, data_dir, scratch, job):
    same_apart_from_ids(spark, job, small, data_dir, scratch)
    old = {row.id for row in Tables(spark, small).movements.select("id").collect()}
    new = [row for row in read_latest(spark, scratch + "/far", "movements").orderBy("id").collect() if row.id not in old]
    assert new and len({row.id for row in new}) == len(new) and min(row.id for row in new) > max(old)
    assert [row.ts for row in new] == sorted(row.ts for row in new)


def test_recipe_lines(spark, small, scratch):
    """Two made-up recipes, saved by requests with ids far up."""
    t = Tables(spark, small)
    parts = [row.id for row in t.ingredients.where("active").orderBy("id").limit(3).collect()]
    asked = [{"ingrediente_id": part, "cantidad_requerida": 2} for part in parts]
    recipe = {"nombre": "Prueba", "tipo_pizza": "Prueba", "precio_base": 20, "ingredientes": asked}
    rows = [(n, "POST", "/api/recetas", None, recipe | {"tamano": size}) for n, size in enumerate(["GRANDE", "MEDIANA"])]
    for name in os.listdir(small):
        if name != "api_requests.parquet":
            os.symlink(os.path.join(small, name), os.path.join(scratch, name))
    log(spark, rows).withColumn("request_id", F.col("request_id") + FAR).write.parquet(table_path(scratch, "api_requests"))
    assert parties.save_recipes(spark, scratch, scratch + "/out").count() == 2
    old = {row.id for row in t.recipe_lines.collect()}
    lines = read_latest(spark, scratch + "/out", "recipe_lines").orderBy("id").collect()
    assert len({row.id for row in lines}) == len(lines) == len(old) + 6
    assert [row.ingredient_id for row in lines[-6:]] == parts * 2
