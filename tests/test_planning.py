"""Opening stock needed and rounded alerts on worked cases; all codes are made up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfledger.operators import planning, quality
from shelfledger.plans import jobs
from tests.conftest import data_folder
from tests.helpers import baseline_frame, event, raw_frame


def test_opening_stock_covers_the_lowest_point(spark, workdir):
    base = baseline_frame(spark, [("S1", "P1", 1, 0), ("S1", "P2", 9, 0), ("S1", "P3", 0, 0)])
    rows = [
        event("sale", "S1", "P1", "POS", "SALE", 2, 1),
        event("restock", "S1", "P1", "POS", "RESTOCK", 2, 5),  # same window: comes first
        event("later", "S1", "P1", "WEB", "SALE", 3, 30),
        event("after", "S1", "P1", "POS", "RESTOCK", 50, 60),
        event("only", "S1", "P2", "APP", "SALE", 4, 1),
    ]
    clean = quality.clean_by_load(quality.label_events(raw_frame(spark, rows), base))
    for slices in (1, 5):
        needed = planning.opening_stock_needed(clean, base, f"{workdir}/{slices}", slices=slices)
        assert sorted(tuple(r) for r in needed.collect()) == [
            ("S1", "P1", 1, 3, 2), ("S1", "P2", 9, 4, 0), ("S1", "P3", 0, 0, 0),
        ]


def test_stock_falls_short_exactly_where_sales_are_refused(spark):
    folder = data_folder("sf0.001")
    short = jobs.opening_stock_needed(spark, folder).filter("shortfall > 0").select("store_id", "product_id")
    refused = jobs.allocate_stock(spark, folder).filter(F.col("resolution_status") == "REJECTED_NO_STOCK")
    assert {tuple(r) for r in short.collect()} == {tuple(r) for r in refused.select("store_id", "product_id").distinct().collect()}


def test_rounded_velocity_can_lower_an_alert(spark):
    stock = spark.createDataFrame(
        [("S1", "A", 8, 2), ("S1", "B", 8, 2), ("S1", "C", 0, 2), ("S1", "D", 12, 2)],
        "store_id string, product_id string, current_stock bigint, min_stock int",
    )
    sold = spark.createDataFrame([("S1", "A", 8), ("S1", "C", 3), ("S1", "D", 24)], "store_id string, product_id string, units_last_24h bigint")
    rows = {r["product_id"]: tuple(r)[2:] for r in planning.alert_rounding_comparison(stock, sold).collect()}
    day, half, none = Decimal("24.0"), Decimal("12.0"), Decimal("0.0")
    assert rows == {
        "A": (day, day, "CRITICAL", "WARNING", True),
        "B": (None, None, "OK", "OK", False),
        "C": (none, none, "OUT_OF_STOCK", "OUT_OF_STOCK", False),
        "D": (half, half, "CRITICAL", "CRITICAL", False),
    }


def test_ingest_recovers_from_its_planned_stop(spark):
    from shelfledger.plans import pipeline_jobs

    folder, columns = data_folder("sf0.001"), ["event_id", "channel", "_ingested_at"]
    recovered = pipeline_jobs.stream_restart_recovery(spark, folder).select(*columns)
    expected = jobs._batch(spark, folder).clean.select(*columns)
    assert recovered.exceptAll(expected).count() == 0 and expected.exceptAll(recovered).count() == 0
