"""Gold tables: stock per position, channel sales, sales velocity, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import (
    ACCEPTED,
    CRITICAL,
    DEFAULT_CONFIG,
    OK,
    OUT_OF_STOCK,
    REJECTED_NO_STOCK,
    RESTOCK,
    SALE,
    WARNING,
    InventoryConfig,
)
from shelfledger.functions.columns import MICROS_PER_HOUR, ratio_half_up, run_time
from shelfledger.schemas import ALERT_COLUMNS, INVENTORY_COLUMNS

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _units(event_type: str, status: str) -> F.Column:
    cond = (F.col("event_type") == F.lit(event_type)) & (F.col("resolution_status") == F.lit(status))
    return F.sum(F.when(cond, F.col("quantity").cast("bigint")).otherwise(_zero()))


def position_totals(ledger: DataFrame) -> DataFrame:
    """Accepted restock and sale units, refused sale units and the last event
    time (any type or status) per position."""
    return ledger.groupBy("store_id", "product_id").agg(
        _units(RESTOCK, ACCEPTED).alias("units_restocked"),
        _units(SALE, ACCEPTED).alias("units_sold"),
        _units(SALE, REJECTED_NO_STOCK).alias("units_rejected"),
        F.max("event_time").alias("last_event_time"),
    )


def inventory_by_store(ledger: DataFrame, baseline: DataFrame, now=None) -> DataFrame:
    """Current stock per baseline position, idle positions included.

    current_stock = initial_stock + units_restocked - units_sold, as bigint.
    """
    totals = position_totals(ledger)
    joined = baseline.join(totals, ["store_id", "product_id"], "left")
    restocked = F.coalesce(F.col("units_restocked"), _zero())
    sold = F.coalesce(F.col("units_sold"), _zero())
    return joined.select(
        "store_id", "store_name", "product_id", "product_name", "initial_stock", "min_stock",
        restocked.alias("units_restocked"),
        sold.alias("units_sold"),
        F.coalesce(F.col("units_rejected"), _zero()).alias("units_rejected"),
        (F.col("initial_stock").cast("bigint") + restocked - sold).alias("current_stock"),
        F.col("last_event_time"),
        run_time(now).alias("refreshed_at"),
    ).select(*INVENTORY_COLUMNS)


def sales_by_channel(ledger: DataFrame) -> DataFrame:
    """Units sold, units refused and sale attempts per (store, channel).

    A pair with only restocks yields a row of zeros.
    """
    is_sale = F.col("event_type") == F.lit(SALE)
    return ledger.groupBy("store_id", "channel").agg(
        _units(SALE, ACCEPTED).alias("units_sold"),
        _units(SALE, REJECTED_NO_STOCK).alias("units_rejected"),
        F.count(F.when(is_sale, F.lit(1))).cast("bigint").alias("sale_events"),
    )


def data_anchor(ledger: DataFrame):
    """The latest event time of the ledger (any type or status), in epoch
    microseconds, or None for an empty ledger. The data's clock, not the wall
    clock: one bounded scalar."""
    return ledger.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]


def sales_velocity(
    ledger: DataFrame,
    baseline: DataFrame,
    config: InventoryConfig = DEFAULT_CONFIG,
    anchor_micros: int | None = None,
) -> DataFrame:
    """Accepted sale units over the look-back before the anchor, per position.

    The look-back is (anchor - velocity_hours, anchor]: strict lower bound.
    units_per_hour divides by the full look-back and rounds half-up to 3
    places. Every baseline position gets a row (0 when it sold nothing).
    """
    if anchor_micros is None:
        anchor_micros = data_anchor(ledger)
    hours = config.velocity_hours
    keys = ["store_id", "product_id"]
    if anchor_micros is None:
        anchor = F.lit(None).cast("timestamp")
        recent = ledger.limit(0).groupBy(*keys).agg(_zero().alias("units_last_24h"))
    else:
        anchor = F.timestamp_micros(F.lit(anchor_micros))
        lower = F.timestamp_micros(F.lit(anchor_micros - hours * MICROS_PER_HOUR))
        sold = ledger.filter(
            (F.col("event_type") == F.lit(SALE))
            & (F.col("resolution_status") == F.lit(ACCEPTED))
            & (F.col("event_time") > lower)
            & (F.col("event_time") <= anchor)
        )
        recent = sold.groupBy(*keys).agg(F.sum(F.col("quantity").cast("bigint")).alias("units_last_24h"))
    units = F.coalesce(F.col("units_last_24h"), _zero())
    return baseline.select(*keys).join(recent, keys, "left").select(
        *keys,
        anchor.alias("anchor_time"),
        units.alias("units_last_24h"),
        ratio_half_up(units, F.lit(hours), 3).alias("units_per_hour"),
    )


def alert_level(stock: F.Column, min_stock: F.Column, units: F.Column, config: InventoryConfig = DEFAULT_CONFIG):
    """Alert level from exact values: hours left = stock * look-back / units.

    OUT_OF_STOCK at stock <= 0; CRITICAL at stock <= min_stock or at most
    critical_hours left; WARNING at most warning_hours left; else OK. With no
    recent sales only the two stock tests can fire.
    """
    v = config.velocity_hours
    selling = units > 0
    return (
        F.when(stock <= 0, F.lit(OUT_OF_STOCK))
        .when((stock <= min_stock) | (selling & (stock * v <= units * config.critical_hours)), F.lit(CRITICAL))
        .when(selling & (stock * v <= units * config.warning_hours), F.lit(WARNING))
        .otherwise(F.lit(OK))
    )


def stock_alerts(
    inventory: DataFrame, velocity: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, now=None
) -> DataFrame:
    """Stock-out alert per inventory position."""
    joined = inventory.join(
        velocity.select("store_id", "product_id", "units_last_24h"), ["store_id", "product_id"], "left"
    )
    u = F.coalesce(F.col("units_last_24h"), _zero())
    s = F.col("current_stock")
    v = config.velocity_hours
    return joined.select(
        "store_id", "store_name", "product_id", "product_name", "current_stock", "min_stock",
        ratio_half_up(u, F.lit(v), 3).alias("units_per_hour"),
        F.when(u > 0, ratio_half_up(s * v, u, 1)).alias("hours_to_stockout"),
        alert_level(s, F.col("min_stock"), u, config).alias("alert_level"),
        run_time(now).alias("generated_at"),
    ).select(*ALERT_COLUMNS)


def alert_changes(alerts: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Positions whose alert level differs from ``previous``; those it lacks count as OK."""
    keys = ["store_id", "product_id"]
    levels = alerts.select(*keys, F.col("alert_level").alias("new_level"), "current_stock")
    if previous is None:
        levels = levels.withColumn("old_level", F.lit(OK))
    else:
        levels = levels.join(previous.select(*keys, F.col("alert_level").alias("old_level")), keys, "left").fillna(OK, ["old_level"])
    return levels.filter("old_level != new_level").select(*keys, "old_level", "new_level", "current_stock")
