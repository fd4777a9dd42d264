"""Typed readers and writers of the engine's tables.

Readers project to the engine's fixed column types right at the scan, so
filters and column pruning reach the Parquet reader. Writers go to folders
under a shared root; a job that is interrupted and rerun overwrites the same
folder, so reruns are safe.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.operators.merge import insert_only_null_safe
from shelfledger.schemas import BASELINE_SCHEMA, RAW_SCHEMA

# Write options for event tables. Values of these columns hardly repeat, so that Parquet builds
# a dictionary of them for every file only to drop it: about a third of the time of a write.
EVENT_WRITE_OPTIONS = {f"parquet.enable.dictionary#{name}": "false" for name in ("event_id", "event_time", "_ingested_at")}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw sale and restock deliveries, cast to the landing schema."""
    return _typed(spark.read.parquet(path), RAW_SCHEMA)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Opening and minimum stock per (store_id, product_id)."""
    return _typed(spark.read.parquet(path), BASELINE_SCHEMA)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Positions proposed for insert-only loading into the baseline."""
    seed_schema = T.StructType([f for f in BASELINE_SCHEMA.fields if f.name != "updated_at"])
    return _typed(spark.read.parquet(path), seed_schema)


def read_market_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of external market price files: file_name, line_no, line."""
    return spark.read.parquet(path).select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string")
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a machine-local temporary folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own
        # temporary folder is visible to all of its (local) executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfledger-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/shelfledger/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode).options(**EVENT_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the content of the table under ``root``, and read it back.

    Every version has a folder of its own and counts from the moment its name is
    added to the table's list of versions, so readers never see half a table and
    a failed run leaves the previous version in place.
    """
    version = uuid.uuid4().hex
    write_table(df, f"{root}/{version}")
    entry = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
    write_table(entry, f"{root}/versions", mode="append")
    return current_table(df.sparkSession, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table kept by ``replace_table``."""
    newest = spark.read.parquet(f"{root}/versions").orderBy(F.desc("written_at")).first()
    return spark.read.parquet(f"{root}/{newest['version']}")


def add_unseen(rows: DataFrame, root: str, keys: tuple[str, ...]) -> DataFrame:
    """Append the rows whose ``keys`` the table under ``root`` lacks, and read it back; null equals null."""
    rows.limit(0).write.mode("ignore").parquet(root)
    table = rows.sparkSession.read.schema(rows.schema)
    insert_only_null_safe(table.parquet(root), rows, keys).write.mode("append").parquet(root)
    return table.parquet(root)


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that the caller itself wrote earlier in this run; missing ones are passed over."""
    settings = spark._jsc.hadoopConfiguration()
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(settings).delete(folder, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used for results that several later steps read (the resolved ledger, for
    example), so that they are computed once and a lost executor only costs
    the re-read of a file, not the recomputation of the whole plan.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
