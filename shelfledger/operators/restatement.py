"""Restatement from the first window that changed.

Nothing before a position's earliest new (or withdrawn) event can change, so its
fold resumes there. It opens with the baseline's stock and what the ledger's events
up to that point added to it: day by day, then window by window on the day itself.
Sums need no order, so that no event has to be sorted for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import PENDING
from shelfledger.functions.columns import utc_day
from shelfledger.operators import allocation
from shelfledger.operators.merge import changed

POSITION = ["store_id", "product_id"]
RESULTS = allocation.RESULT_COLUMNS


def resume_points(events: DataFrame) -> DataFrame:
    """Per position, the window of its earliest event: ``store_id, product_id, from_window``."""
    return events.groupBy(*POSITION).agg(F.min("window_start").alias("from_window"))


def day_changes(ledger: DataFrame) -> DataFrame:
    """Units that each day's events added to the stock of every position; a refused sale adds none."""
    added = F.sum(F.col("stock_after") - F.col("stock_before")).alias("stock_change")
    return ledger.groupBy(*POSITION, utc_day("window_start").alias("change_day")).agg(added)


def opening_stock(points: DataFrame, baseline: DataFrame, changes: DataFrame, recent: DataFrame) -> DataFrame:
    """Stock of every position in ``points`` where its fold resumes, as ``initial_stock``.

    ``recent`` holds the ledger of at least the days that the folds resume in.
    """
    resume_day = utc_day("from_window")
    before = changes.join(points, POSITION).filter(F.col("change_day") < resume_day)
    same_day = (utc_day("window_start") == resume_day) & (F.col("window_start") < F.col("from_window"))
    within = day_changes(recent.join(points, POSITION).filter(same_day))
    names = [*POSITION, "stock_change"]
    earlier = before.select(*names).unionByName(within.select(*names)).groupBy(*POSITION).agg(F.sum("stock_change").alias("stock_change"))
    known = points.join(baseline.select(*POSITION, "initial_stock"), POSITION)
    opening = F.col("initial_stock").cast("bigint") + F.coalesce("stock_change", F.lit(0).cast("bigint"))
    return known.join(earlier, POSITION, "left").select(*POSITION, opening.alias("initial_stock"))


def refold(events: DataFrame, openings: DataFrame, stamp: F.Column, **walk) -> DataFrame:
    """``events`` resolved anew, with ``_old_<column>`` of each result and ``_changed``.

    Rows whose results stay keep their ``processed_at``; the others get ``stamp``.
    """
    old = events.withColumnsRenamed({name: f"_old_{name}" for name in RESULTS})
    folded = allocation.allocate(old, openings, **walk)
    differs = changed([F.col(name) for name in RESULTS], [F.col(f"_old_{name}") for name in RESULTS])
    stamped = F.when(differs, stamp).otherwise(F.col("processed_at"))
    return folded.withColumn("_changed", differs).withColumn("processed_at", stamped)


def restated_events(refolded: DataFrame) -> DataFrame:
    """Events of earlier loads whose outcome or stock changed, old and new values side by side."""
    earlier = refolded.filter(F.col("_changed") & (F.col("_old_resolution_status") != F.lit(PENDING)))
    names = {"resolution_status": "status", "stock_before": "stock_before", "stock_after": "stock_after"}
    pairs = [F.col(f"{prefix}{name}").alias(f"{age}_{short}") for name, short in names.items() for prefix, age in (("_old_", "old"), ("", "new"))]
    return earlier.select("event_id", *pairs)


def withdrawal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean events that a withdrawal removed, replaced by a later delivery, or restated."""
    delivery = F.struct("product_id", "store_id", "channel", "event_type", "quantity", "event_time", "_ingested_at", "_source")
    old = before.select("event_id", delivery.alias("old"), *[F.col(name).alias(f"old_{name}") for name in RESULTS])
    new = after.select("event_id", delivery.alias("new"), *[F.col(name).alias(f"new_{name}") for name in RESULTS])
    restated = changed([F.col(f"old_{name}") for name in RESULTS], [F.col(f"new_{name}") for name in RESULTS])
    change = (
        F.when(F.col("new").isNull(), F.lit("REMOVED"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("REPLACED"))
        .when(restated, F.lit("RESTATED"))
    )
    return old.join(new, "event_id", "left").withColumn("change", change).filter("change is not null").select(
        "event_id", "change",
        F.col("old_resolution_status").alias("old_status"), F.col("new_resolution_status").alias("new_status"),
        "old_stock_after", "new_stock_after",
    )
