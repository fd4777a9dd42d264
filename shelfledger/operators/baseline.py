"""The stock-position baseline: insert-only seeding and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.columns import run_time
from shelfledger.operators.merge import insert_only
from shelfledger.schemas import BASELINE_COLUMNS, POSITION_KEYS


class BaselineError(ValueError):
    """The baseline would corrupt allocation (repeated key or missing stock)."""


def new_positions(baseline: DataFrame, seed: DataFrame, now=None) -> DataFrame:
    """Seed rows for positions the baseline lacks, stamped with ``updated_at``."""
    new = insert_only(baseline, seed, list(POSITION_KEYS)).withColumn("updated_at", run_time(now))
    return new.select(*BASELINE_COLUMNS)


def seed_positions(baseline: DataFrame, seed: DataFrame, now=None) -> DataFrame:
    """Baseline rows unchanged plus seed rows for positions the baseline lacks.

    Keys match exactly (case, spaces and Unicode form matter). A seed row for
    an existing position is ignored even when its values differ, so running
    the merge again adds nothing. New rows are stamped with ``updated_at``.
    """
    return baseline.select(*BASELINE_COLUMNS).unionByName(new_positions(baseline, seed, now))


def check_positions(baseline: DataFrame) -> int:
    """Fail with a clear error on a repeated (store_id, product_id) or a null
    initial_stock or min_stock: either would double or crash allocation.

    One pass: per-key counts, then a single summary row. Returns the number
    of positions."""
    flag = lambda cond: F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    per_key = baseline.groupBy(*POSITION_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        flag(F.col("initial_stock").isNull()).alias("null_initial"),
        flag(F.col("min_stock").isNull()).alias("null_min"),
    )
    summary = per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.max(F.when(F.col("n") > 1, F.struct("store_id", "product_id", "n"))).alias("example"),
        F.sum("null_initial").alias("initial"),
        F.sum("null_min").alias("minimum"),
        F.count(F.lit(1)).alias("positions"),
    ).first()
    if summary["repeated"]:
        ex = summary["example"]
        raise BaselineError(
            f"baseline holds {summary['repeated']} repeated positions, e.g. "
            f"({ex['store_id']!r}, {ex['product_id']!r}) x{ex['n']}"
        )
    if summary["initial"] or summary["minimum"]:
        raise BaselineError(
            f"baseline has {summary['initial']} rows with null initial_stock and "
            f"{summary['minimum']} with null min_stock"
        )
    return int(summary["positions"])


def quality_report(baseline: DataFrame, seed: DataFrame) -> DataFrame:
    """Counts of the faults that would corrupt allocation, zero counts included.

    Per table: duplicate_key (rows beyond the first per exact key), null_key,
    null_initial_stock, null_min_stock, negative_stock. For the seed also
    seed_conflict: seed rows whose key is in the baseline with any other
    name or stock value (null-safe).
    """

    def faults(df: DataFrame, name: str) -> DataFrame:
        flag = lambda cond: F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))
        per_key = df.groupBy(*POSITION_KEYS).agg(
            F.count(F.lit(1)).alias("rows"),
            flag(F.col("initial_stock").isNull()).alias("null_initial_stock"),
            flag(F.col("min_stock").isNull()).alias("null_min_stock"),
            flag((F.col("initial_stock") < 0) | (F.col("min_stock") < 0)).alias("negative_stock"),
        )
        key_null = F.col("store_id").isNull() | F.col("product_id").isNull()
        totals = per_key.agg(
            F.sum(F.col("rows") - 1).alias("duplicate_key"),
            F.sum(F.when(key_null, F.col("rows")).otherwise(F.lit(0))).alias("null_key"),
            F.sum("null_initial_stock").alias("null_initial_stock"),
            F.sum("null_min_stock").alias("null_min_stock"),
            F.sum("negative_stock").alias("negative_stock"),
        )
        problems = ("duplicate_key", "null_key", "null_initial_stock", "null_min_stock", "negative_stock")
        return totals.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(p).alias("problem"),
                        F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias("rows_affected"),
                    )
                    for p in problems
                ])
            ).alias("f"),
        ).select("table_name", "f.problem", "f.rows_affected")

    b = baseline.select(*[F.col(c).alias(f"b_{c}") for c in ("store_id", "product_id", "store_name",
                                                             "product_name", "initial_stock", "min_stock")])
    same_key = (seed["store_id"] == b["b_store_id"]) & (seed["product_id"] == b["b_product_id"])
    differs = (
        ~seed["store_name"].eqNullSafe(b["b_store_name"])
        | ~seed["product_name"].eqNullSafe(b["b_product_name"])
        | ~seed["initial_stock"].eqNullSafe(b["b_initial_stock"])
        | ~seed["min_stock"].eqNullSafe(b["b_min_stock"])
    )
    conflict_rows = seed.join(b, same_key & differs, "left_semi")
    conflicts = conflict_rows.agg(F.count(F.lit(1)).cast("bigint").alias("rows_affected")).select(
        F.lit("baseline_seed").alias("table_name"), F.lit("seed_conflict").alias("problem"), "rows_affected"
    )
    return faults(baseline, "inventory_baseline").unionByName(faults(seed, "baseline_seed")).unionByName(conflicts)
