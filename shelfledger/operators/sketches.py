"""Approximate and heavy-hitter summaries with bounded error.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` and
distinct counts its HyperLogLog++ ``approx_count_distinct``; both merge
fixed-size sketches across partitions, so memory per group stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import ACCEPTED, SALE
from shelfledger.functions.columns import utc_day

# Rank error of percentile_approx is 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def ingest_lag_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Arrival delay (seconds, microsecond precision) per channel: exact count
    and maximum, approximate p50, p90 and p99."""
    lag = ((F.unix_micros("_ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        q.alias("_q"),
        F.max(lag).alias("max_lag"),
    ).select(
        "channel", "events",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        "max_lag",
    )


def approx_distinct_products_by_store(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products each store sold per UTC day."""
    sold = ledger.filter((F.col("event_type") == F.lit(SALE)) & (F.col("resolution_status") == F.lit(ACCEPTED)))
    return sold.groupBy("store_id", utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_sold")
    )


def heavy_positions(valid_rows: DataFrame, share: float) -> DataFrame:
    """Positions holding more than ``share`` of all rows, with their counts.

    The per-position count is a partially aggregated ``groupBy`` (one small
    counter per position and partition, so memory is bounded by the number
    of distinct positions per task, not by the rows), and the threshold is a
    single total, so the result is exact: every listed count is the true one.
    """
    counts = valid_rows.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).cast("bigint").alias("est_rows"))
    total = valid_rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.filter(F.col("est_rows") > F.lit(share * total))
