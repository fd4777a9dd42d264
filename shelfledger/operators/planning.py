"""Figures for planners: opening stock that would have served every sale, what
rounding the sales velocity does to stock-out alerts, and transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.config import ALERT_LEVELS, CRITICAL, DEFAULT_CONFIG, OK, OUT_OF_STOCK, SALE, WARNING, InventoryConfig
from shelfledger.functions.columns import ratio_half_up
from shelfledger.operators.allocation import event_order
from shelfledger.operators.marts import alert_level
from shelfledger.operators.ordered import running_sum

POSITION = ["store_id", "product_id"]


def opening_stock_needed(clean: DataFrame, baseline: DataFrame, scratch: str, slices: int | None = None) -> DataFrame:
    """The least opening stock with which no sale of a position is refused.

    While every sale is served, stock is the opening stock plus a running sum
    of movements, so the lowest point of that sum tells what was missing. The
    sum is taken per slice of a position, so a busy one spreads over tasks.
    Positions without sales need nothing.
    """
    if slices is None:
        slices = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units, is_sale = F.col("quantity").cast("bigint"), F.col("event_type") == F.lit(SALE)
    events = clean.select(*POSITION, "window_start", "event_type", "channel_priority", "event_time", "event_id", "quantity")
    order = event_order()
    moved = running_sum(events, POSITION, order, F.when(is_sale, -units).otherwise(units), "moved", slices, scratch)
    lowest = moved.filter(is_sale).groupBy(*POSITION).agg(F.min("moved").alias("lowest"))
    needed = F.greatest(F.coalesce(-F.col("lowest"), F.lit(0)), F.lit(0)).cast("bigint")
    return baseline.join(lowest, POSITION, "left").select(
        *POSITION, "initial_stock", needed.alias("opening_needed"),
        F.greatest(needed - F.col("initial_stock"), F.lit(0)).cast("bigint").alias("shortfall"),
    )


def alert_rounding_comparison(inventory: DataFrame, velocity: DataFrame, config: InventoryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts from exact figures beside those from a velocity rounded to six places.

    The rounded velocity is kept as whole millionths of a unit per hour, so
    its hours left are compared with the thresholds without further rounding.
    """
    joined = inventory.join(velocity.select(*POSITION, "units_last_24h"), POSITION, "left")
    stock, units = F.col("current_stock"), F.coalesce("units_last_24h", F.lit(0).cast("bigint"))
    millionths = ratio_half_up(units * 1_000_000, F.lit(config.velocity_hours), 0)
    stock_millionths = stock.cast("decimal(20,0)") * 1_000_000

    def at_most(hours: int):
        return (units > 0) & (stock_millionths <= millionths * hours)

    rounded_level = (
        F.when(stock <= 0, OUT_OF_STOCK)
        .when((stock <= F.col("min_stock")) | at_most(config.critical_hours), CRITICAL)
        .when(at_most(config.warning_hours), WARNING)
        .otherwise(OK)
    )
    both = joined.select(
        *POSITION,
        F.when(units > 0, ratio_half_up(stock * config.velocity_hours, units, 1)).alias("exact_hours"),
        F.when(units > 0, ratio_half_up(stock_millionths, millionths, 1)).alias("rounded_hours"),
        alert_level(stock, F.col("min_stock"), units, config).alias("exact_level"),
        rounded_level.alias("rounded_level"),
    )
    same = F.col("exact_hours").eqNullSafe(F.col("rounded_hours")) & (F.col("exact_level") == F.col("rounded_level"))
    return both.withColumn("changed", ~same)


def transfer_plan(inventory: DataFrame, velocity: DataFrame, config: InventoryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units to move between stores so that positions short of stock become OK.

    A position is OK above its threshold: its minimum stock, and what it sells
    within the warning horizon. Stores below need what lifts them just above it,
    stores above can spare what keeps them there. Needs queue by alert level, then
    size; spares by size. Laid end to end, both queues are rows of intervals, and
    units move where a need overlaps a spare. Every interval's end closes one
    stretch that lies in one need and one spare, so no pairs are formed.
    """
    keys = ["store_id", "product_id"]
    units = F.coalesce("units_last_24h", F.lit(0))
    stock = inventory.join(velocity.select(*keys, "units_last_24h"), keys, "left").select(
        *keys,
        F.col("current_stock").alias("stock"),
        F.greatest(F.lit(0), "min_stock", F.floor(units * config.warning_hours / config.velocity_hours)).alias("threshold"),
        alert_level(F.col("current_stock"), F.col("min_stock"), units, config).alias("level"),
    )
    severity = F.array_position(F.array(*[F.lit(level) for level in ALERT_LEVELS]), F.col("level"))
    over = F.col("stock") - F.col("threshold") - 1
    # A product has one row per store, so these windows stay small.
    needs = W.partitionBy("product_id").orderBy(severity, over, "store_id")
    spares = W.partitionBy("product_id").orderBy(F.desc("spare"), "store_id")
    short = stock.filter(over < 0).select("product_id", F.sum(-over).over(needs).alias("end"), F.struct("store_id", "level").alias("need"))
    plenty = stock.filter(over > 0).withColumn("spare", over)
    plenty = plenty.select("product_id", F.sum("spare").over(spares).alias("end"), F.col("store_id").alias("giver"))
    ends = short.unionByName(plenty, allowMissingColumns=True)
    in_order = W.partitionBy("product_id").orderBy("end", F.col("giver").asc_nulls_last())
    from_here = in_order.rowsBetween(W.currentRow, W.unboundedFollowing)
    stretches = ends.select(
        "product_id",
        F.first("giver", ignorenulls=True).over(from_here).alias("from_store_id"),
        F.first("need", ignorenulls=True).over(from_here).alias("need"),
        (F.col("end") - F.lag("end", 1, 0).over(in_order)).cast("bigint").alias("units"),
    )
    moved = stretches.filter("units > 0 and from_store_id is not null and need is not null")
    return moved.select("product_id", "from_store_id", F.col("need.store_id").alias("to_store_id"), "units", F.col("need.level").alias("to_alert_level"))
