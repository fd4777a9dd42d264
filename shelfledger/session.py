"""A local SparkSession for trying the engine on one machine."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  app_name: str = "shelfledger") -> SparkSession:
    """A local session with the settings the engine expects.

    UTC session time, adaptive execution with skew-join splitting, Arrow
    batches for the allocation pass, and no web UI. On a cluster, build the
    session with the cluster's own settings instead; the engine only needs
    ``spark.checkpoint.dir`` to name a shared folder.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="shelfledger-"))
    )
    return builder.getOrCreate()
