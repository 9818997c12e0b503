"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hornero", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (all stored instants are UTC), ANSI mode on, AQE on so joins against
    small dimensions become broadcasts only when their measured size allows it, and skewed
    shuffle partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Stored instants and parsed sales times are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered with the context.

    Iterative jobs cut their lineage there so a lost executor never forces a recompute from the
    first round. The folder must be on storage every executor can reach; the jobs never pick one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster"
            )
        # Local mode runs every task in this process, so a private folder is shared by all.
        configured = tempfile.mkdtemp(prefix="hornero-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for tables a job writes and reads back."""
    return os.path.join(checkpoint_dir(spark), *parts)
