"""What each channel would have sold under other channel priorities."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import ACCEPTED, DEFAULT_CONFIG, REJECTED_NO_STOCK, SALE, InventoryConfig
from shelfledger.functions.columns import channel_priority
from shelfledger.operators.allocation import FOLD_COLUMNS, allocate

POSITION = ["store_id", "product_id"]
NO_PRIORITY = "NONE"
FIGURES = ("accepted_sales", "refused_sales", "units_sold", "units_refused")


def _policies(config: InventoryConfig) -> F.Column:
    """Every order of the channels, best first, and none, as ``policy, rank`` of the row's channel."""
    ranked = {">".join(order): channel_priority("channel", {c: i for i, c in enumerate(order)}) for order in permutations(config.channel_priority)}
    ranked[NO_PRIORITY] = F.lit(0)
    return F.array(*[F.struct(F.lit(name).alias("policy"), rank.cast("int").alias("rank")) for name, rank in ranked.items()])


def _sales(events: DataFrame, *keys: str) -> DataFrame:
    accepted, refused = (F.col("resolution_status") == F.lit(status) for status in (ACCEPTED, REJECTED_NO_STOCK))
    units = F.col("quantity").cast("bigint")
    sums = [F.sum(F.when(which, value).otherwise(F.lit(0))) for value in (F.lit(1), units) for which in (accepted, refused)]
    figures = [total.cast("bigint").alias(name) for total, name in zip(sums, FIGURES, strict=True)]
    return events.filter(F.col("event_type") == F.lit(SALE)).groupBy(*keys, "channel").agg(*figures)


def channel_outcomes(ledger: DataFrame, baseline: DataFrame, config: InventoryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales accepted and refused per channel priority and channel.

    Where a position never refuses a sale, every window's sales fit its stock, so
    no order within windows changes anything. Only the other positions are folded
    again, each once per policy: as positions of a store of their own.
    """
    short = ledger.filter(F.col("resolution_status") == F.lit(REJECTED_NO_STOCK)).select(*POSITION).distinct()
    each_policy = F.explode(_policies(config)).alias("of")
    calm = _sales(ledger.join(short, POSITION, "left_anti")).select("*", each_policy).select("of.policy", "channel", *FIGURES)
    own_store = F.concat_ws(" ", "of.policy", "store_id")
    events = ledger.join(short, POSITION, "left_semi").select(*FOLD_COLUMNS, "channel", each_policy).withColumns(
        {"store_id": own_store, "channel_priority": F.col("of.rank"), "policy": F.col("of.policy")}
    ).drop("of")
    stock = baseline.join(short, POSITION, "left_semi").select(*POSITION, "initial_stock", F.lit(None).cast("string").alias("channel"))
    stock = stock.select("*", each_policy).withColumn("store_id", own_store).select(*POSITION, "initial_stock")
    folded = allocate(events, stock, busy_rows=config.busy_position_rows, chunk_rows=config.chunk_rows)
    both = calm.unionByName(_sales(folded, "policy"))
    return both.groupBy("policy", "channel").agg(*[F.sum(name).alias(name) for name in FIGURES])
