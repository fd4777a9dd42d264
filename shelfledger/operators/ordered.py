"""Neighbours in a per-key order without gathering a key in one task.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one
task. Here rows are range-partitioned on (key, order) instead, so a very busy
key is cut into consecutive slices; the previous row is taken inside each
(slice, key) segment, and the first row of a segment takes the last row of
the key's previous segment, found from one summary row per segment.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    slices: int,
    scratch: str,
) -> DataFrame:
    """``df`` with ``_prev_<c>`` for each of ``columns``: the value of the row
    before in (keys, order) order, null for a key's first row. ``order`` must
    be a total order within a key. The sliced rows are written once to
    ``scratch`` so both passes see the same slices."""
    keys = list(keys)
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    (
        df.withColumn("_order", order_key)
        .repartitionByRange(slices, *[F.col(k) for k in keys], F.col("_order"))
        .withColumn("_slice", F.spark_partition_id())
        .write.mode("overwrite").parquet(scratch)
    )
    sliced = df.sparkSession.read.parquet(scratch)
    # One summary row per (slice, key): its last row's values.
    last = sliced.groupBy("_slice", *keys).agg(
        F.max(F.struct(F.col("_order"), *[F.col(c) for c in columns])).alias("_last")
    )
    # The previous segment of the same key: a short list per key (at most one
    # row per slice), so this window stays small even for a busy key.
    carry = last.select(
        "_slice", *keys,
        *[F.lag(F.col(f"_last.{c}")).over(Window.partitionBy(*keys).orderBy("_slice")).alias(f"_carry_{c}")
          for c in columns],
    )
    # Inside a segment: bounded by the slice size.
    inside = Window.partitionBy("_slice", *keys).orderBy("_order")
    local = sliced.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_local_{c}") for c in columns],
        (F.row_number().over(inside) == 1).alias("_first_in_segment"),
    )
    joined = local.join(carry, ["_slice", *keys], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_in_segment"), F.col(f"_carry_{c}")).otherwise(F.col(f"_local_{c}")).alias(f"_prev_{c}")
            for c in columns
        ],
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    slices: int,
    scratch: str,
) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the key's rows up to and
    including this one in (keys, order) order -- a prefix sum computed per
    slice of the key and offset by the totals of the key's earlier slices."""
    keys = list(keys)
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    (
        df.withColumn("_order", order_key)
        .withColumn("_value", value)
        .repartitionByRange(slices, *[F.col(k) for k in keys], F.col("_order"))
        .withColumn("_slice", F.spark_partition_id())
        .write.mode("overwrite").parquet(scratch)
    )
    sliced = df.sparkSession.read.parquet(scratch)
    totals = sliced.groupBy("_slice", *keys).agg(F.sum("_value").alias("_total"))
    # At most one row per slice for a key: a small window even for a busy key.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_slice", *keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("_slice", *keys).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum("_value").over(inside))
    return local.join(carry, ["_slice", *keys], "left").select(
        *df.columns, (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).alias(name)
    )
