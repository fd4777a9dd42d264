"""Streaming consumers stay right when ingest and consumer batches drift apart
and when an ingest batch is written twice. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shelfledger.schemas import BASELINE_SCHEMA
from shelfledger.streaming import consumers
from shelfledger.streaming.ingest import CLEAN_SCHEMA, _overwrite_partition
from tests.helpers import baseline_frame

NOON = datetime(2025, 6, 2, 12)


def sale(event_id: str, batch: int) -> tuple:
    return (event_id, "P1", "S1", "POS", 1, "SALE", 1, NOON, NOON, NOON, "pos-terminals", "PENDING", None, None, NOON, batch, batch)


def write(spark, path, *rows):
    _overwrite_partition(spark.createDataFrame(rows, CLEAN_SCHEMA), path)


def test_stock_counts_every_event_when_batch_numbers_drift(spark, workdir):
    clean, baseline, target = (f"{workdir}/{name}" for name in ("clean", "baseline", "levels"))
    values = {"store_id": "S1", "product_id": "P1", "initial_stock": 10, "min_stock": 1}
    spark.createDataFrame([tuple(values.get(f.name, NOON if "_at" in f.name else "x") for f in BASELINE_SCHEMA)], BASELINE_SCHEMA).write.parquet(baseline)
    write(spark, clean, sale("a", 0))
    consumers.run_stock_levels(spark, clean, baseline, target, f"{workdir}/progress")
    write(spark, clean, sale("b", 5))
    consumers.run_stock_levels(spark, clean, baseline, target, f"{workdir}/progress")
    levels = consumers.read_version(spark, target, consumers.STOCK_LEVEL_SCHEMA)
    assert [r["current_stock"] for r in levels.collect()] == [8]


def test_rewritten_ingest_batch_counts_once(spark, workdir):
    clean, target = f"{workdir}/clean", f"{workdir}/hourly"
    for _ in range(2):
        write(spark, clean, sale("a", 0))
        consumers.run_hourly_channel_sales(spark, clean, target, f"{workdir}/progress")
    write(spark, clean, sale("b", 1))
    consumers.run_hourly_channel_sales(spark, clean, target, f"{workdir}/progress")
    hourly = consumers.read_version(spark, target, consumers.HOURLY_SCHEMA)
    assert hourly.agg(F.sum("sale_events")).first()[0] == 2


def test_stock_walk_gets_only_the_columns_it_reads(spark, workdir, monkeypatch):
    walked, allocate = [], consumers.allocation.allocate
    monkeypatch.setattr(consumers.allocation, "allocate", lambda events, *rest: walked.append(events.columns) or allocate(events, *rest))
    clean, baseline, target = (f"{workdir}/{name}" for name in ("clean", "baseline", "levels"))
    baseline_frame(spark, [("S1", "P1", 10, 1)]).write.parquet(baseline)
    write(spark, clean, sale("a", 0))
    consumers.run_stock_levels(spark, clean, baseline, target, f"{workdir}/progress")
    assert walked == [list(consumers.allocation.FOLD_COLUMNS)]
    assert [r["current_stock"] for r in consumers.read_version(spark, target, consumers.STOCK_LEVEL_SCHEMA).collect()] == [9]
