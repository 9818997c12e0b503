"""Tables as logs of immutable versions.

A job never writes over the tables it read. Each run writes its output under a new version folder and
then a ``_PUBLISHED`` manifest: the folders that every table consists of in this version. Readers take the
newest version that has a manifest, so a multi-table result (new lots plus new movements, say) appears all
at once or not at all, and a crashed run leaves only an unpublished folder.

A table that only grows is published as an ``Append``: the version lists the folders that the table had and
adds one with the new rows. Once several folders of one size have come together, they are merged into a
larger one, so that a table of n appends has about log(n) folders and each row is rewritten as often.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornero.session import scratch_path
from hornero.sources.tables import Tables, table_path

MARKER = "_PUBLISHED"
#: Folders of one size that are merged.
MERGE = 8
#: Size of a folder that isn't ours; it is never merged.
FOREIGN = 99
_MANIFEST = "version string, name string, place int, size int, folder string"


class Folder(NamedTuple):
    """Part of a table. ``size`` counts how often its rows were merged."""

    size: int
    path: str


class Append(NamedTuple):
    """New rows for a table that already consists of ``folders``."""

    folders: list[Folder]
    rows: DataFrame


def new_version_id() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def default_out(spark: SparkSession, job: str) -> str:
    """A fresh output root for one run of ``job`` under the shared checkpoint folder."""
    return scratch_path(spark, "hornero-out", job, new_version_id())


def read_folders(spark: SparkSession, folders: list[Folder]) -> DataFrame:
    """All rows of a table; columns that some folders hold with less precision are widened."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(folder.path) for folder in folders])


def _append(spark: SparkSession, path: str, table: Append) -> list[Folder]:
    table.rows.write.mode("errorifexists").parquet(path)
    folders, merged = [*table.folders, Folder(0, path)], 0
    while len(folders) >= MERGE and folders[-MERGE].size == folders[-1].size != FOREIGN:
        merged += 1
        size, last = folders[-1].size + 1, folders[-MERGE:]
        whole = f"{path}-merged{merged}"
        read_folders(spark, last).write.mode("errorifexists").parquet(whole)
        folders[-MERGE:] = [Folder(size, whole)]
    return folders


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame | Append], version: str | None = None) -> str:
    """Write ``tables`` as Parquet under ``root/<version>/<name>`` and then the version's manifest."""
    version = version or new_version_id()
    base, manifest = os.path.join(root, version), []
    for name, table in tables.items():
        path = os.path.join(base, name)
        if isinstance(table, Append):
            folders = _append(spark, path, table)
        else:
            table.write.mode("errorifexists").parquet(path)
            folders = [Folder(0, path)]
        manifest += [(version, name, place, *folder) for place, folder in enumerate(folders)]
    spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.mode("errorifexists").json(os.path.join(base, MARKER))
    return base


def _manifests(spark: SparkSession, root: str, version: str = "*") -> DataFrame | None:
    """The manifests under ``root``; None where nothing was published yet."""
    try:
        return spark.read.schema(_MANIFEST).json(os.path.join(root, version, MARKER))
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def versions(spark: SparkSession, root: str) -> list[str]:
    """The versions published under ``root``, oldest first."""
    found = _manifests(spark, root)
    return sorted(row.version for row in found.select("version").distinct().collect()) if found else []


def catalog(spark: SparkSession, root: str, version: str = "*") -> dict[str, list[Folder]]:
    """The folders of each table, in one version or in the newest that has the table."""
    found, tables = _manifests(spark, root, version), {}
    if found:
        newest = found.groupBy("name").agg(F.max("version").alias("version"))
        for row in found.join(newest, ["name", "version"]).orderBy("name", "place").collect():
            tables.setdefault(row.name, []).append(Folder(row.size, row.folder))
    return tables


def read_latest(spark: SparkSession, root: str, name: str, version: str = "*") -> DataFrame:
    """Table ``name`` as published under ``root``: in the newest version, or as it was in ``version``."""
    return read_folders(spark, catalog(spark, root, version)[name])


class State(Tables):
    """Tables as the jobs before left them: the newest version under ``root``, else those of ``data_dir``.

    The version is settled when the object is made, whatever is published afterwards.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        super().__init__(spark, data_dir)
        self.root, self.published = root, catalog(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.published:
            return read_folders(self.spark, self.published[name])
        return super().__getattr__(name)

    def append(self, name: str, rows: DataFrame) -> Append:
        """``rows`` to add to table ``name``; only they are written."""
        given = [Folder(FOREIGN, table_path(self.data_dir, name))]
        return Append(self.published.get(name, given), rows)


def write_table(df: DataFrame, path: str) -> str:
    """Write one side table (rejects, quarantine) as Parquet at a new path."""
    df.write.mode("errorifexists").parquet(path)
    return path
