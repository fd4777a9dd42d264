"""Streaming consumers that keep running results up to date.

Each consumer reads an append-only table as a file stream and keeps its
result in a versioned table: micro-batch N reads the newest version below N,
folds in the batch, and writes version N. No state store and no watermark
are involved, so no event is ever dropped for lateness, and a retried batch
rewrites the same version. Progress lives in each consumer's checkpoint.

* hourly channel sales: new clean sales are added to their (store, channel,
  hour) cell, so a late event updates an old hour;
* reject counts: rejected raw rows are counted per reason;
* stock levels: the positions that received new clean events are re-folded
  over their whole history, and only their rows are replaced.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.config import DEFAULT_CONFIG, SALE, InventoryConfig
from shelfledger.functions.columns import utc_hour
from shelfledger.operators import allocation, marts, quality
from shelfledger.schemas import RAW_SCHEMA
from shelfledger.streaming.ingest import BATCH_COLUMN, CLEAN_SCHEMA, read_clean

VERSION = "v"


def read_version(spark: SparkSession, path: str, schema: T.StructType, below: int | None = None) -> DataFrame | None:
    """The newest version of a versioned table (optionally below a batch id)."""
    full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
    try:
        table = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # nothing is written yet
            return None
        raise
    if below is not None:
        table = table.filter(F.col(VERSION) < below)
    latest = table.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return None
    return table.filter(F.col(VERSION) == latest).drop(VERSION)


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


HOURLY_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("sale_events", T.LongType()),
    T.StructField("units_requested", T.LongType()),
])
#: With each version: the newest ingest batch that it holds.
THROUGH = T.StructField("_through", T.LongType())


def run_hourly_channel_sales(spark: SparkSession, clean_path: str, target: str, checkpoint: str) -> None:
    """Add each micro-batch of new clean sales to its hourly cells.

    An ingest batch that is retried writes the same rows to new files, which the
    stream delivers again; rows of ingest batches already counted are left out.
    """
    keys = ["store_id", "channel", "hour_start"]
    schema = T.StructType([*HOURLY_SCHEMA.fields, THROUGH])

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(batch.sparkSession, target, schema, below=batch_id)
        through = previous.agg(F.max(THROUGH.name)).first()[0] if previous is not None else None
        if through is not None:
            batch = batch.filter(F.col(BATCH_COLUMN) > through)
        newest = batch.agg(F.max(BATCH_COLUMN)).first()[0]
        if newest is None:
            return
        sales = batch.filter(F.col("event_type") == F.lit(SALE)).withColumn("hour_start", utc_hour("event_time"))
        merged = sales.select(*keys, F.lit(1).cast("bigint").alias("sale_events"), F.col("quantity").cast("bigint").alias("units_requested"))
        if previous is not None:
            merged = merged.unionByName(previous.drop(THROUGH.name))
        merged = merged.groupBy(*keys).agg(
            F.sum("sale_events").cast("bigint").alias("sale_events"),
            F.sum("units_requested").cast("bigint").alias("units_requested"),
        )
        _write_version(merged.withColumn(THROUGH.name, F.lit(newest)), target, batch_id)

    _run(spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_path), handle, checkpoint)


REJECT_COUNT_SCHEMA = T.StructType([
    T.StructField("reject_reason", T.StringType()),
    T.StructField("rejected_rows", T.LongType()),
])


def run_reject_counts(
    spark: SparkSession, landing_path: str, baseline_path: str, target: str, checkpoint: str,
    config: InventoryConfig = DEFAULT_CONFIG,
) -> None:
    """Count rejected raw rows per reason as deliveries land."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        baseline = batch.sparkSession.read.parquet(baseline_path)
        labelled = quality.label_events(batch, baseline, config)
        delta = labelled.filter(F.col("reject_reason").isNotNull()).groupBy("reject_reason").agg(
            F.count(F.lit(1)).cast("bigint").alias("rejected_rows")
        )
        previous = read_version(batch.sparkSession, target, REJECT_COUNT_SCHEMA, below=batch_id)
        merged = delta if previous is None else previous.unionByName(delta).groupBy("reject_reason").agg(
            F.sum("rejected_rows").cast("bigint").alias("rejected_rows")
        )
        _write_version(merged, target, batch_id)

    _run(spark.readStream.schema(RAW_SCHEMA).parquet(landing_path), handle, checkpoint)


STOCK_LEVEL_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("current_stock", T.LongType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("units_rejected", T.LongType()),
])


def run_stock_levels(
    spark: SparkSession, clean_path: str, baseline_path: str, target: str, checkpoint: str
) -> None:
    """Keep live stock per position; each micro-batch re-folds only the
    positions it touched, over their whole clean history, so a late event
    restates its position's stock."""
    keys = ["store_id", "product_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        baseline = session.read.parquet(baseline_path)
        previous = read_version(session, target, STOCK_LEVEL_SCHEMA, below=batch_id)
        if previous is None:
            previous = baseline.select(
                *keys,
                F.col("initial_stock").cast("bigint").alias("current_stock"),
                F.lit(0).cast("bigint").alias("units_sold"),
                F.lit(0).cast("bigint").alias("units_rejected"),
            )
        touched = batch.select(*keys).distinct()
        # Ingest numbers its batches independently of this stream's.
        newest = batch.agg(F.max(BATCH_COLUMN)).first()[0]
        history = read_clean(session, clean_path).filter(F.col(BATCH_COLUMN) <= newest).join(
            touched, keys, "left_semi"
        )
        positions = baseline.join(touched, keys, "left_semi")
        ledger = allocation.allocate(history.select(*allocation.FOLD_COLUMNS), positions)
        fresh = marts.inventory_by_store(ledger, positions).select(*STOCK_LEVEL_SCHEMA.fieldNames())
        kept = previous.join(touched, keys, "left_anti")
        _write_version(kept.unionByName(fresh), target, batch_id)

    _run(spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_path), handle, checkpoint)
