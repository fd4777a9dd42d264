"""Incremental ingest of the raw landing table with Structured Streaming.

The landing table is read as a file stream; each micro-batch is validated,
deduplicated and appended to two append-only tables, clean events and
quarantine, each partitioned by the micro-batch id:

* batch N keeps, per event id, the best valid row of its first load, and
  inserts it only if no batch below N inserted that id (the first load wins,
  even against a better channel later);
* rejected rows are grouped by fingerprint and inserted only if no batch
  below N holds that fingerprint.

Batch N overwrites only its own partition and compares only with partitions
below N, so a batch that is retried after a failure -- even one that failed
between the clean write and the quarantine write -- writes exactly the same
rows again. Progress lives in the stream's checkpoint beside the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.config import DEFAULT_CONFIG, InventoryConfig
from shelfledger.operators import quality
from shelfledger.operators.merge import insert_only, insert_only_null_safe
from shelfledger.schemas import CLEAN_COLUMNS, FINGERPRINT_COLUMNS, QUARANTINE_COLUMNS, RAW_SCHEMA
from shelfledger.sources.tables import EVENT_WRITE_OPTIONS

BATCH_COLUMN = "_batch"

CLEAN_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("channel_priority", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("resolution_status", T.StringType()),
    T.StructField("stock_before", T.LongType()),
    T.StructField("stock_after", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("_load_id", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("row_hash", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
    T.StructField("_load_id", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])


@dataclass
class IngestTables:
    """Folders of the ingest: landing input, two outputs and the checkpoint."""

    landing: str
    clean: str
    quarantine: str
    checkpoint: str
    baseline: str
    positions: int | None = None
    withdrawn: tuple[int, ...] = ()


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty partitioned table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(BATCH_COLUMN).parquet(path)


def read_clean(spark: SparkSession, path: str, withdrawn: tuple[int, ...] = ()) -> DataFrame:
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return rows.filter(~F.coalesce(F.col("_load_id").isin(*withdrawn), F.lit(False))) if withdrawn else rows


def read_quarantine(spark: SparkSession, path: str, withdrawn: tuple[int, ...] = ()) -> DataFrame:
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return rows.filter(~F.coalesce(F.col("_load_id").isin(*withdrawn), F.lit(False))) if withdrawn else rows


def _overwrite_partition(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .options(**EVENT_WRITE_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _write_batch(rows: DataFrame, columns: tuple[str, ...], batch_id: int, path: str) -> None:
    batch = F.lit(batch_id).cast("bigint")
    _overwrite_partition(rows.select(*columns, "_load_id").withColumn(BATCH_COLUMN, batch), path)


def add_batch(
    spark: SparkSession, tables: IngestTables, batch_id: int, clean: DataFrame, rejects: DataFrame | None = None
) -> DataFrame:
    """Write the rows of a batch that doesn't come from the stream; returns its clean rows."""
    _write_batch(clean, CLEAN_COLUMNS, batch_id, tables.clean)
    if rejects is not None:
        _write_batch(rejects, QUARANTINE_COLUMNS, batch_id, tables.quarantine)
    return read_clean(spark, tables.clean).filter(F.col(BATCH_COLUMN) == batch_id)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    tables: IngestTables,
    config: InventoryConfig = DEFAULT_CONFIG,
    now=None,
    after_clean: Callable[[int], None] | None = None,
) -> None:
    """Validate, deduplicate and append one micro-batch (idempotent)."""
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    baseline = spark.read.parquet(tables.baseline)
    # Read twice rather than cached: holding every row of a load costs more than labelling it again.
    labelled = quality.label_events(batch, baseline, config, positions=tables.positions)
    earlier_clean = read_clean(spark, tables.clean, tables.withdrawn).filter(F.col(BATCH_COLUMN) < batch_id)
    candidates = quality.clean_by_load(labelled, config, now=now, digest=True)
    new_clean = insert_only(quality.with_digest(earlier_clean), candidates, (quality.ID_DIGEST, "event_id"))
    _write_batch(new_clean, CLEAN_COLUMNS, batch_id, tables.clean)
    if after_clean is not None:
        after_clean(batch_id)
    earlier_rejects = read_quarantine(spark, tables.quarantine, tables.withdrawn).filter(F.col(BATCH_COLUMN) < batch_id)
    rejects = quality.quarantine_table(labelled, now=now)
    new_rejects = insert_only_null_safe(earlier_rejects, rejects, FINGERPRINT_COLUMNS)
    _write_batch(new_rejects, QUARANTINE_COLUMNS, batch_id, tables.quarantine)


def run_ingest(
    spark: SparkSession,
    tables: IngestTables,
    config: InventoryConfig = DEFAULT_CONFIG,
    now=None,
    after_clean: Callable[[int], None] | None = None,
) -> None:
    """Process everything landed since the last run, then stop.

    ``availableNow`` reads all new files from the checkpointed position; a
    run after a crash resumes after the last committed micro-batch and
    repeats the interrupted one.
    """
    ensure_table(spark, tables.clean, CLEAN_SCHEMA)
    ensure_table(spark, tables.quarantine, QUARANTINE_SCHEMA)
    stream = spark.readStream.schema(RAW_SCHEMA).parquet(tables.landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, tables, config, now=now, after_clean=after_clean)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


__all__ = [
    "BATCH_COLUMN",
    "CLEAN_SCHEMA",
    "QUARANTINE_SCHEMA",
    "IngestTables",
    "add_batch",
    "ensure_table",
    "ingest_batch",
    "read_clean",
    "read_quarantine",
    "run_ingest",
]
