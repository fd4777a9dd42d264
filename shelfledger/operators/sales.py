"""Sales, refusals and contention analytics over the resolved ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.config import (
    ACCEPTED,
    OVERSELL_ATTEMPT,
    REJECTED_NO_STOCK,
    RESTOCK,
    SALE,
    STOCK_COLLISION,
)
from shelfledger.functions.columns import utc_day, utc_hour, utc_hour_of_day


def _zero():
    return F.lit(0).cast("bigint")


def _qty():
    return F.col("quantity").cast("bigint")


def _is(status: str) -> F.Column:
    return F.col("resolution_status") == F.lit(status)


def _sales(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("event_type") == F.lit(SALE))


def top_k(df: DataFrame, k: int, order: list[F.Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total order, numbered 1..k.

    ``orderBy().limit()`` keeps a bounded top-k per partition before one
    final merge; the numbering then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_selling_products(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Products with most accepted sale units across stores."""
    sold = _sales(ledger).filter(_is(ACCEPTED))
    per_store = sold.groupBy("product_id", "store_id").agg(F.sum(_qty()).alias("_units"))
    per_product = per_store.groupBy("product_id").agg(
        F.sum("_units").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).cast("bigint").alias("stores_selling"),
    ).filter(F.col("units_sold") > 0)
    ranked = top_k(per_product, k, [F.col("units_sold").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "units_sold", "stores_selling")


def top_rejected_positions(ledger: DataFrame, collision_log: DataFrame, k: int = 20) -> DataFrame:
    """Positions that refused the most sale units for lack of stock."""
    refused = _sales(ledger).filter(_is(REJECTED_NO_STOCK))
    per_pos = refused.groupBy("store_id", "product_id").agg(
        F.sum(_qty()).alias("units_rejected"),
        F.count(F.lit(1)).cast("bigint").alias("rejected_sales"),
    )
    ranked = top_k(
        per_pos, k, [F.col("units_rejected").desc(), F.col("store_id").asc(), F.col("product_id").asc()]
    )
    coll = collision_log.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).cast("bigint").alias("collisions"))
    return ranked.join(coll, ["store_id", "product_id"], "left").select(
        "rank", "store_id", "product_id",
        F.col("units_rejected").cast("bigint").alias("units_rejected"),
        "rejected_sales",
        F.coalesce("collisions", _zero()).alias("collisions"),
    )


def store_fill_rate(ledger: DataFrame) -> DataFrame:
    """Share of requested sale units each store could serve."""
    return _sales(ledger).groupBy("store_id").agg(
        F.sum(_qty()).alias("units_requested"),
        F.sum(F.when(_is(ACCEPTED), _qty()).otherwise(_zero())).alias("units_accepted"),
    ).select(
        "store_id", "units_requested", "units_accepted",
        (F.col("units_accepted") / F.col("units_requested")).cast("double").alias("fill_rate"),
    )


def sell_through_by_position(inventory: DataFrame) -> DataFrame:
    """Share of the stock made available to a position that was sold."""
    available = F.col("initial_stock").cast("bigint") + F.col("units_restocked")
    return inventory.select(
        "store_id", "product_id",
        available.alias("available"),
        "units_sold",
        F.when(available != 0, F.col("units_sold") / available).cast("double").alias("sell_through"),
    )


def channel_win_rate(ledger: DataFrame, collision_log: DataFrame) -> DataFrame:
    """How each channel fares in windows where stock ran short."""
    contested_keys = collision_log.select("store_id", "product_id", "window_start")
    contested = _sales(ledger).join(contested_keys, ["store_id", "product_id", "window_start"], "left_semi")
    return contested.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("contested_sales"),
        F.count_if(_is(ACCEPTED)).cast("bigint").alias("accepted_sales"),
        F.count_if(_is(REJECTED_NO_STOCK)).cast("bigint").alias("rejected_sales"),
    ).withColumn("win_rate", (F.col("accepted_sales") / F.col("contested_sales")).cast("double"))


def collision_rate_by_store(ledger: DataFrame, collision_log: DataFrame) -> DataFrame:
    """Per store, the share of sale windows that ended in a refused sale."""
    windows = _sales(ledger).groupBy("store_id", "product_id", "window_start").agg(F.lit(1).alias("_w"))
    per_store = windows.groupBy("store_id").agg(F.count(F.lit(1)).cast("bigint").alias("sale_windows"))
    coll = collision_log.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("collisions"),
        F.count_if(F.col("collision_type") == F.lit(STOCK_COLLISION)).cast("bigint").alias("stock_collisions"),
        F.count_if(F.col("collision_type") == F.lit(OVERSELL_ATTEMPT)).cast("bigint").alias("oversell_attempts"),
    )
    out = per_store.join(coll, "store_id", "left")
    return out.select(
        "store_id", "sale_windows",
        F.coalesce("collisions", _zero()).alias("collisions"),
        F.coalesce("stock_collisions", _zero()).alias("stock_collisions"),
        F.coalesce("oversell_attempts", _zero()).alias("oversell_attempts"),
        (F.coalesce("collisions", _zero()) / F.col("sale_windows")).cast("double").alias("collision_rate"),
    )


def collision_pattern_counts(collision_log: DataFrame) -> DataFrame:
    """Collisions by type and by which channels won and lost."""
    return collision_log.groupBy(
        "collision_type", "channels_involved", "accepted_channels", "rejected_channels"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("collisions"),
        F.sum("units_requested").cast("bigint").alias("units_requested"),
        F.sum("units_accepted").cast("bigint").alias("units_accepted"),
        F.sum("units_rejected").cast("bigint").alias("units_rejected"),
    )


def lost_sales_by_day(ledger: DataFrame) -> DataFrame:
    """Sales refused for lack of stock, per store and UTC day."""
    refused = _sales(ledger).filter(_is(REJECTED_NO_STOCK)).withColumn("day", utc_day("event_time"))
    per_product = refused.groupBy("store_id", "day", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_qty()).alias("_u")
    )
    return per_product.groupBy("store_id", "day").agg(
        F.sum("_n").cast("bigint").alias("refused_sales"),
        F.sum("_u").cast("bigint").alias("refused_units"),
        F.count(F.lit(1)).cast("bigint").alias("positions_affected"),
    )


def hourly_sales_by_channel(ledger: DataFrame) -> DataFrame:
    """Sale attempts, accepted and refused units per store, channel and UTC hour."""
    sales = _sales(ledger).withColumn("hour_start", utc_hour("event_time"))
    return sales.groupBy("store_id", "channel", "hour_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("sale_events"),
        F.sum(F.when(_is(ACCEPTED), _qty()).otherwise(_zero())).alias("units_accepted"),
        F.sum(F.when(_is(REJECTED_NO_STOCK), _qty()).otherwise(_zero())).alias("units_refused"),
    )


def hourly_demand_profile(ledger: DataFrame) -> DataFrame:
    """Demand by UTC hour of day and channel over the whole period."""
    sales = _sales(ledger).withColumns({"hour_of_day": utc_hour_of_day("event_time"), "_day": utc_day("event_time")})
    per_day = sales.groupBy("channel", "hour_of_day", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_qty()).alias("_req"),
        F.sum(F.when(_is(ACCEPTED), _qty()).otherwise(_zero())).alias("_acc"),
    )
    return per_day.groupBy("channel", "hour_of_day").agg(
        F.sum("_n").cast("bigint").alias("sale_events"),
        F.sum("_req").cast("bigint").alias("units_requested"),
        F.sum("_acc").cast("bigint").alias("units_accepted"),
        F.count(F.lit(1)).cast("bigint").alias("days_active"),
    )


def channel_mix_by_store_day(ledger: DataFrame) -> DataFrame:
    """Each channel's share of a store's accepted sale units per UTC day."""
    sold = _sales(ledger).filter(_is(ACCEPTED)).withColumn("day", utc_day("event_time"))
    per_channel = sold.groupBy("store_id", "day", "channel").agg(F.sum(_qty()).alias("units_sold"))
    # At most one row per channel in each (store, day) group.
    total = F.sum("units_sold").over(Window.partitionBy("store_id", "day"))
    return per_channel.select(
        "store_id", "day", "channel", "units_sold", (F.col("units_sold") / total).cast("double").alias("share")
    )


def idle_stock_positions(inventory: DataFrame, velocity: DataFrame, ledger: DataFrame) -> DataFrame:
    """Positions holding stock that sold nothing in the velocity look-back."""
    last_sale = _sales(ledger).filter(_is(ACCEPTED)).groupBy("store_id", "product_id").agg(
        F.max("event_time").alias("last_accepted_sale")
    )
    idle = inventory.filter(F.col("current_stock") > 0).join(
        velocity.filter(F.col("units_last_24h") == 0).select("store_id", "product_id", "anchor_time"),
        ["store_id", "product_id"],
    )
    hours = F.floor(
        (F.unix_micros("anchor_time") - F.unix_micros("last_accepted_sale")) / F.lit(3_600_000_000)
    ).cast("bigint")
    return idle.join(last_sale, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "current_stock", "last_accepted_sale", hours.alias("hours_since_sale")
    )


def peak_windows(sale_windows: DataFrame, k: int = 50) -> DataFrame:
    """The busiest 10-second windows of any position by sale attempts."""
    measures = sale_windows.select(
        "store_id", "product_id", "window_start",
        F.col("events_count").cast("bigint").alias("sale_events"),
        F.bit_count("_all_mask").cast("bigint").alias("channels"),
        F.col("units_requested").cast("bigint").alias("units_requested"),
        F.col("units_rejected").cast("bigint").alias("units_refused"),
    )
    order = [F.col("sale_events").desc(), F.col("window_start"), F.col("store_id"), F.col("product_id")]
    return top_k(measures, k, order).select(
        "rank", "store_id", "product_id", "window_start", "sale_events", "channels", "units_requested",
        "units_refused",
    )


def fold_key(prefix: str = "") -> F.Column:
    """The allocation order of an event as one comparable struct."""
    return F.struct(
        F.col("window_start").alias("w"),
        F.when(F.col("event_type") == F.lit(RESTOCK), F.lit(0)).otherwise(F.lit(1)).alias("t"),
        F.col("channel_priority").alias("p"),
        F.col("event_time").alias("e"),
        F.col("event_id").alias("i"),
    )


def restock_summary(ledger: DataFrame) -> DataFrame:
    """Restock activity per position, and sales refused before the first one."""
    restocks = ledger.filter(F.col("event_type") == F.lit(RESTOCK))
    per_pos = restocks.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("restocks"),
        F.sum(_qty()).alias("units_restocked"),
        F.max(_qty()).alias("largest_restock"),
        F.min("event_time").alias("first_restock"),
        F.max("event_time").alias("last_restock"),
        F.min(fold_key()).alias("_first_key"),
    )
    refused = _sales(ledger).filter(_is(REJECTED_NO_STOCK)).select("store_id", "product_id", fold_key().alias("_k"))
    before = refused.join(per_pos.select("store_id", "product_id", "_first_key"), ["store_id", "product_id"]).filter(
        F.col("_k") < F.col("_first_key")
    ).groupBy("store_id", "product_id").agg(F.count(F.lit(1)).cast("bigint").alias("refused_before_first"))
    return per_pos.join(before, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "restocks", "units_restocked", "largest_restock", "first_restock",
        "last_restock", F.coalesce("refused_before_first", _zero()).alias("refused_before_first"),
    )
