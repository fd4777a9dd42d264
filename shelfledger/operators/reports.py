"""Dashboard figures and review listings over the gold tables and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import CRITICAL, OK, OUT_OF_STOCK, WARNING


def dashboard_kpis(inventory: DataFrame, alerts: DataFrame) -> DataFrame:
    """Five headline figures in one row.

    total_stock is null on an empty inventory; oversell_prevented is 0.
    Alert counts are of positions, not distinct products.
    """
    inv = inventory.agg(
        F.sum("current_stock").cast("bigint").alias("total_stock"),
        F.coalesce(F.sum("units_rejected"), F.lit(0)).cast("bigint").alias("oversell_prevented"),
    )
    lvl = F.col("alert_level")
    al = alerts.agg(
        F.count_if(lvl == F.lit(OUT_OF_STOCK)).cast("bigint").alias("out_of_stock"),
        F.count_if(lvl == F.lit(CRITICAL)).cast("bigint").alias("critical"),
        F.count_if(lvl == F.lit(WARNING)).cast("bigint").alias("at_risk"),
    )
    return single_row_join(inv, al).select(
        "total_stock", "out_of_stock", "critical", "at_risk", "oversell_prevented"
    )


def single_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row global aggregates side by side (an equi-join on a
    constant key, one row per side)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def channel_ranking(channel_sales: DataFrame) -> DataFrame:
    """Units sold and refused per channel over all stores, most sold first."""
    return (
        channel_sales.groupBy("channel")
        .agg(
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("units_rejected").cast("bigint").alias("units_rejected"),
        )
        .orderBy(F.col("units_sold").desc(), F.col("channel"))
    )


def stock_per_store(inventory: DataFrame) -> DataFrame:
    """Total current stock per store name as stored, largest first.

    Stores sharing a name merge; names differing in case, spaces or Unicode
    form stay apart.
    """
    return (
        inventory.groupBy("store_name")
        .agg(F.sum("current_stock").cast("bigint").alias("stock_total"))
        .orderBy(F.col("stock_total").desc(), F.col("store_name"))
    )


def severity_rank(level) -> F.Column:
    lvl = F.col(level) if isinstance(level, str) else level
    return (
        F.when(lvl == F.lit(OUT_OF_STOCK), F.lit(0))
        .when(lvl == F.lit(CRITICAL), F.lit(1))
        .when(lvl == F.lit(WARNING), F.lit(2))
        .otherwise(F.lit(3))
    )


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Positions needing attention: most severe first, then soonest to run
    out (no-velocity rows first within a level)."""
    return (
        alerts.filter(F.col("alert_level") != F.lit(OK))
        .orderBy(
            severity_rank("alert_level"),
            F.col("hours_to_stockout").asc_nulls_first(),
            F.col("store_id"),
            F.col("product_id"),
        )
        .select(
            "store_id", "product_id", "store_name", "product_name", "current_stock",
            "units_per_hour", "hours_to_stockout", "alert_level",
        )
    )


def collision_feed(collision_log: DataFrame) -> DataFrame:
    """The collision log for review, newest window first."""
    return collision_log.orderBy(
        F.col("window_start").desc(), F.col("store_id"), F.col("product_id")
    ).select(
        "window_start", "store_id", "product_id", "collision_type", "channels_involved",
        "units_requested", "stock_available", "accepted_channels", "rejected_channels",
    )


def product_trace(ledger: DataFrame, product_id: str) -> DataFrame:
    """One product's resolved events across its stores, in event-time order."""
    return (
        ledger.filter(F.col("product_id") == F.lit(product_id))
        .orderBy("event_time", "event_id")
        .select(
            "event_id", "store_id", "channel", "channel_priority", "event_time", "event_type",
            "quantity", "resolution_status", "stock_before", "stock_after",
        )
    )
