"""The collision log: positions and windows where a sale was refused.

Channel sets are kept as bit masks (``bit_or``), which combine partially on
the map side like a sum and need no distinct count; they are turned into
priority-ordered, comma-joined lists only after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import (
    ACCEPTED,
    DEFAULT_CONFIG,
    OVERSELL_ATTEMPT,
    REJECTED_NO_STOCK,
    SALE,
    STOCK_COLLISION,
    InventoryConfig,
)
from shelfledger.functions.columns import channel_bit, channel_list, run_time
from shelfledger.schemas import COLLISION_COLUMNS


def sale_windows(ledger: DataFrame, config: InventoryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (store, product, window) with a sale: counts, units and channel masks."""
    sales = ledger.filter(F.col("event_type") == F.lit(SALE))
    bit = channel_bit("channel", config.channel_priority)
    is_acc = F.col("resolution_status") == F.lit(ACCEPTED)
    is_rej = F.col("resolution_status") == F.lit(REJECTED_NO_STOCK)
    qty = F.col("quantity").cast("bigint")
    return sales.groupBy("store_id", "product_id", "window_start").agg(
        F.count(F.lit(1)).alias("events_count"),
        F.sum(qty).alias("units_requested"),
        F.max("stock_before").alias("stock_available"),
        F.sum(F.when(is_acc, qty).otherwise(F.lit(0).cast("bigint"))).alias("units_accepted"),
        F.sum(F.when(is_rej, qty).otherwise(F.lit(0).cast("bigint"))).alias("units_rejected"),
        F.sum(F.when(is_rej, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("rejected_sales"),
        F.bit_or(bit).alias("_all_mask"),
        F.bit_or(F.when(is_acc, bit).otherwise(F.lit(0))).alias("_acc_mask"),
        F.bit_or(F.when(is_rej, bit).otherwise(F.lit(0))).alias("_rej_mask"),
    )


def collision_log(ledger: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, now=None) -> DataFrame:
    """One row per position and window with at least one refused sale.

    All measures cover the window's sales only. The type is STOCK_COLLISION
    when sales came from more than one channel, else OVERSELL_ATTEMPT (even
    for a single sale). ``stock_available`` is the greatest stock before any
    of the window's sales, i.e. the stock after that window's restocks.
    """
    windows = sale_windows(ledger, config).filter(F.col("rejected_sales") > 0)
    prio = config.channel_priority
    return windows.select(
        F.concat_ws(
            "|", F.col("store_id"), F.col("product_id"), F.unix_seconds("window_start").cast("string")
        ).alias("collision_id"),
        "store_id",
        "product_id",
        "window_start",
        F.when(F.bit_count("_all_mask") > 1, F.lit(STOCK_COLLISION)).otherwise(F.lit(OVERSELL_ATTEMPT)).alias(
            "collision_type"
        ),
        channel_list("_all_mask", prio).alias("channels_involved"),
        F.col("events_count").cast("bigint").alias("events_count"),
        F.col("units_requested").cast("bigint").alias("units_requested"),
        F.col("stock_available").cast("bigint").alias("stock_available"),
        F.col("units_accepted").cast("bigint").alias("units_accepted"),
        F.col("units_rejected").cast("bigint").alias("units_rejected"),
        channel_list("_acc_mask", prio).alias("accepted_channels"),
        channel_list("_rej_mask", prio).alias("rejected_channels"),
        run_time(now).alias("resolved_at"),
    ).select(*COLLISION_COLUMNS)
