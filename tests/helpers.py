"""Builders of small made-up inputs for the tests.

All store, product and event codes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import BASELINE_SCHEMA, RAW_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SOURCES = {"POS": "pos-terminals", "APP": "mobile-api", "WEB": "web-checkout"}


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def event(event_id, store, product, channel, kind, qty, t, arrives=None, load=1, source=None):
    """One raw delivery; times are seconds after 2024-01-01 00:00 UTC."""
    event_time = at(t) if t is not None else None
    arrival = at(arrives if arrives is not None else (t or 0) + 2)
    return (
        event_id, product, store, channel, kind, qty, event_time, arrival,
        source or SOURCES.get(channel, "unknown"), load,
    )


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def baseline_frame(spark: SparkSession, rows) -> DataFrame:
    """rows: (store, product, initial_stock, min_stock)."""
    full = [(s, f"Store {s}", p, f"Product {p}", init, low, EPOCH) for s, p, init, low in rows]
    return spark.createDataFrame(full, BASELINE_SCHEMA)
