"""Audits of ingestion: what each load delivered, kept, rejected or repeated.

All of these are aggregates over the labelled raw rows, the clean table and
the quarantine; per-key work is expressed as ``groupBy`` with partial
aggregation, so a heavily repeated id or fingerprint never gathers in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.config import REJECT_REASONS
from shelfledger.operators.joins import sized_broadcast
from shelfledger.operators.quality import DEDUP_ORDER, ID_DIGEST, with_digest
from shelfledger.schemas import FINGERPRINT_COLUMNS, RAW_COLUMNS
from shelfledger.sources.tables import materialize, scratch_folder

#: Loads up to which their summary, one short row each, is broadcast to the events.
MAX_BROADCAST_LOADS = 100_000


def _null_safe_on(left: DataFrame, right: DataFrame, columns) -> F.Column:
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def merge_new_events(clean_by_load: DataFrame) -> DataFrame:
    """Per load, the clean events it inserted (first load wins)."""
    return clean_by_load.select(F.col("_load_id").alias("load_id"), "event_id", "channel", "_ingested_at")


def merge_new_rejects(labelled: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per fingerprint, the load where it first appears, with the raw rows of
    that load carrying it."""
    rejected = labelled.filter(F.col("reject_reason").isNotNull())
    per_load = rejected.groupBy("_load_id", *FINGERPRINT_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_in_load")
    )
    q = quarantine.select(*FINGERPRINT_COLUMNS, "reject_reason", F.col("_load_id").alias("_first_load"))
    cond = _null_safe_on(per_load, q, FINGERPRINT_COLUMNS) & (per_load["_load_id"] == q["_first_load"])
    joined = per_load.join(q, cond, "inner")
    return joined.select(
        per_load["_load_id"].alias("load_id"),
        *[per_load[c] for c in FINGERPRINT_COLUMNS],
        q["reject_reason"],
        per_load["rows_in_load"].cast("bigint").alias("rows_in_load"),
    )


def quarantine_summary(labelled: DataFrame) -> DataFrame:
    """Rejected rows, distinct rejected fingerprints and share of the load,
    per (load, source, reason)."""
    load_rows = labelled.groupBy("_load_id").agg(F.count(F.lit(1)).alias("_load_rows"))
    rejected = labelled.filter(F.col("reject_reason").isNotNull())
    per_print = rejected.groupBy("_load_id", "_source", "reject_reason", *FINGERPRINT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = per_print.groupBy("_load_id", "_source", "reject_reason").agg(
        F.sum("_n").cast("bigint").alias("rejected_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rejects"),
    )
    return grouped.join(load_rows, "_load_id").select(
        F.col("_load_id").alias("load_id"),
        "_source",
        "reject_reason",
        "rejected_rows",
        "distinct_rejects",
        (F.col("rejected_rows") / F.col("_load_rows")).cast("double").alias("share_of_load"),
    )


def conflicting_redeliveries(raw: DataFrame) -> DataFrame:
    """Event ids delivered with more than one distinct payload (null = null)."""
    payload = F.struct("product_id", "store_id", "channel", "event_type", "quantity", "event_time")
    rows = raw.filter(F.col("event_id").isNotNull())
    per_payload = rows.groupBy("event_id", payload.alias("_payload")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_ingested_at").alias("_first"),
        F.max("_ingested_at").alias("_last"),
    )
    payloads = per_payload.groupBy("event_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("payloads"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    ).filter(F.col("payloads") > 1)
    sets = rows.join(payloads.select("event_id"), "event_id", "left_semi").groupBy("event_id").agg(
        F.array_sort(F.collect_set("channel")).alias("_channels"),
        F.array_sort(F.collect_set("_load_id")).alias("_loads"),
    )
    return payloads.join(sets, "event_id").select(
        "event_id", "deliveries", "payloads",
        F.array_join("_channels", ",").alias("channels"),
        F.array_join(F.transform("_loads", lambda x: x.cast("string")), ",").alias("loads"),
        "first_arrival", "last_arrival",
    )


def ids_in_clean_and_quarantine(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Event ids holding both a clean row and quarantined rows."""
    bit = F.lit(0)
    for i, name in enumerate(REJECT_REASONS):
        bit = F.when(F.col("reject_reason") == F.lit(name), F.lit(1 << i)).otherwise(bit)
    q = quarantine.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.bit_or(bit).alias("_mask"),
        F.count(F.lit(1)).cast("bigint").alias("quarantined_rows"),
    )
    reasons = F.concat_ws(",", *[
        F.when(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name))
        for i, name in enumerate(REJECT_REASONS)
    ])
    return clean.join(q, "event_id").select(
        "event_id",
        F.col("channel").alias("clean_channel"),
        F.col("quantity").alias("clean_quantity"),
        reasons.alias("reject_reasons"),
        "quarantined_rows",
    )


def duplicate_delivery_rate(raw: DataFrame) -> DataFrame:
    """Redelivery per (load, source): rows, distinct ids, exact repeats,
    redelivered ids and ids already seen in an earlier load."""
    rows = raw.filter(F.col("event_id").isNotNull())
    exact = rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = exact.groupBy("_load_id", "_source").agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("exact_repeats")
    )
    first_load = rows.groupBy("event_id").agg(F.min("_load_id").alias("_first_load"))
    per_id = rows.groupBy("_load_id", "_source", "event_id").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_id.join(first_load, "event_id")
    grouped = per_id.groupBy("_load_id", "_source").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("_n") >= 2).cast("bigint").alias("redelivered_ids"),
        F.count_if(F.col("_first_load") < F.col("_load_id")).cast("bigint").alias("ids_seen_earlier"),
    )
    return grouped.join(repeats, ["_load_id", "_source"]).select(
        F.col("_load_id").alias("load_id"), "_source", "raw_rows", "distinct_ids", "exact_repeats",
        "redelivered_ids", "ids_seen_earlier",
    )


def late_arrivals_by_load(labelled: DataFrame) -> DataFrame:
    """Per load, valid rows older than everything earlier loads covered."""
    valid = labelled.filter(F.col("reject_reason").isNull())
    per_load = labelled.groupBy("_load_id").agg(
        F.max(F.when(F.col("reject_reason").isNull(), F.col("event_time"))).alias("_max_time")
    )
    # One row per load: a short table, ordered by load.
    frontier = per_load.select(
        "_load_id",
        F.max("_max_time").over(
            _load_window().rowsBetween(Window.unboundedPreceding, -1)
        ).alias("frontier"),
    )
    frontier = materialize(frontier, scratch_folder(labelled.sparkSession, "load-frontier"))
    joined = valid.join(sized_broadcast(frontier, MAX_BROADCAST_LOADS), "_load_id")
    late = F.col("event_time") < F.col("frontier")
    stats = joined.groupBy("_load_id", "frontier").agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.count_distinct(F.when(late, F.struct("store_id", "product_id"))).cast("bigint").alias("positions_hit"),
        F.min(F.when(late, F.col("event_time"))).alias("_earliest_late"),
    )
    lateness = F.floor(
        (F.unix_micros("frontier") - F.unix_micros("_earliest_late")) / F.lit(1_000_000)
    ).cast("bigint")
    out = frontier.join(stats.drop("frontier"), "_load_id", "left").select(
        F.col("_load_id").alias("load_id"),
        "frontier",
        F.coalesce("valid_rows", F.lit(0).cast("bigint")).alias("valid_rows"),
        F.coalesce("late_rows", F.lit(0).cast("bigint")).alias("late_rows"),
        F.coalesce("positions_hit", F.lit(0).cast("bigint")).alias("positions_hit"),
        lateness.alias("max_lateness_seconds"),
    )
    return out


def _load_window():
    # Ordered over the per-load summary only: one row per load.
    return Window.orderBy("_load_id")


def load_audit(labelled: DataFrame, clean_by_load: DataFrame, new_rejects: DataFrame) -> DataFrame:
    """One health row per load."""
    base = labelled.groupBy("_load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("valid_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("rejected_rows"),
        F.min("_ingested_at").alias("min_ingested_at"),
        F.max("_ingested_at").alias("max_ingested_at"),
    )
    new_clean = clean_by_load.groupBy("_load_id").agg(F.count(F.lit(1)).cast("bigint").alias("new_clean"))
    rejects = new_rejects.groupBy(F.col("load_id").alias("_load_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_rejects")
    )
    zero = F.lit(0).cast("bigint")
    return base.join(new_clean, "_load_id", "left").join(rejects, "_load_id", "left").select(
        F.col("_load_id").alias("load_id"), "raw_rows", "valid_rows", "rejected_rows",
        F.coalesce("new_clean", zero).alias("new_clean"),
        F.coalesce("new_rejects", zero).alias("new_rejects"),
        "min_ingested_at", "max_ingested_at",
    )


def load_order_sensitivity(clean_by_load: DataFrame, clean_one_batch: DataFrame) -> DataFrame:
    """Event ids whose kept row differs between load-by-load ingest and one
    batch over all loads."""
    compared = ("channel", "product_id", "store_id", "event_type", "quantity", "event_time", "_ingested_at")
    inc = clean_by_load.select("event_id", *[F.col(c).alias(f"i_{c}") for c in compared])
    bat = clean_one_batch.select("event_id", *[F.col(c).alias(f"b_{c}") for c in compared])
    diff = F.lit(False)
    for c in compared:
        diff = diff | ~F.col(f"i_{c}").eqNullSafe(F.col(f"b_{c}"))
    return inc.join(bat, "event_id").filter(diff).select(
        "event_id",
        F.col("i_channel").alias("incremental_channel"),
        F.col("b_channel").alias("batch_channel"),
        F.col("i__ingested_at").alias("incremental_ingested_at"),
        F.col("b__ingested_at").alias("batch_ingested_at"),
    )


def dedup_channel_overrides(labelled: DataFrame, priority_col: str = "channel_priority") -> DataFrame:
    """Within-load dedup decisions where a higher-priority channel displaced
    the first arrival of an event id. ``labelled`` must carry the priority."""
    valid = labelled.filter(F.col("reject_reason").isNull())
    first_order = ("_ingested_at",) + tuple(c for c in DEDUP_ORDER if c != "_ingested_at")
    grouped = valid.groupBy("_load_id", "event_id").agg(
        F.min(F.struct(*[F.col(c) for c in first_order], F.col("channel"))).alias("_first"),
        F.min(F.struct(*[F.col(c) for c in DEDUP_ORDER], F.col("channel"))).alias("_kept"),
    )
    pairs = grouped.select(
        "_load_id", F.col("_first.channel").alias("first_channel"), F.col("_kept.channel").alias("kept_channel")
    ).filter(F.col("first_channel") != F.col("kept_channel"))
    return pairs.groupBy("_load_id", "first_channel", "kept_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("ids")
    ).withColumnRenamed("_load_id", "load_id")


def unknown_positions_report(labelled: DataFrame, baseline: DataFrame) -> DataFrame:
    """Store-product codes used by events but missing from the baseline."""
    unknown = labelled.filter(F.col("reject_reason") == F.lit("UNKNOWN_PRODUCT_STORE"))
    grouped = unknown.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count_distinct("event_id").cast("bigint").alias("distinct_ids"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    stores = baseline.select("store_id").distinct().withColumn("store_known", F.lit(True))
    products = baseline.select("product_id").distinct().withColumn("product_known", F.lit(True))
    return grouped.join(stores, "store_id", "left").join(products, "product_id", "left").select(
        "store_id", "product_id", "raw_rows", "distinct_ids", "first_event", "last_event",
        F.coalesce("store_known", F.lit(False)).alias("store_known"),
        F.coalesce("product_known", F.lit(False)).alias("product_known"),
    )


def positions_touched_by_load(clean_by_load: DataFrame) -> DataFrame:
    """Per load, the positions that received new clean events and so need
    re-folding by an incremental restatement."""
    return clean_by_load.groupBy("_load_id", "store_id", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_events"),
        F.min("window_start").alias("earliest_window"),
    ).withColumnRenamed("_load_id", "load_id")


def raw_row_outcome(labelled_with_id: DataFrame, kept_events: DataFrame) -> DataFrame:
    """Lineage of every raw row: quarantined, a repeat of a quarantined
    delivery, the kept clean row, a duplicate in its load, or an id already
    ingested by an earlier load; with the kept event's final status.

    ``labelled_with_id`` must carry a stable row id ``_rid`` (it is written
    once before this runs), which picks one representative among
    byte-identical rows without a window over a possibly huge group.
    ``kept_events`` has, per event id, the ``_rid`` and ``_load_id`` of the
    delivery that was kept, and its ``resolution_status``.
    """
    rows = labelled_with_id
    rejected = rows.filter(F.col("reject_reason").isNotNull())
    rep_reject = rejected.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(F.struct("_load_id", "_ingested_at", "_source", "_rid")).alias("_k")
    ).select(F.col("_k._rid").alias("_rid"), F.lit(True).alias("_is_rep_reject"))
    valid = rows.filter(F.col("reject_reason").isNull())
    kept_delivery = with_digest(kept_events).select(
        ID_DIGEST, "event_id", F.col("_rid").alias("_kept_rid"), F.col("_load_id").alias("_kept_load"),
        F.col("resolution_status").alias("_status"),
    )
    # Rejected rows, the few, are matched by row; only valid ones, which all have an id, meet by event id.
    quarantined = rejected.join(rep_reject, "_rid", "left").select(
        *RAW_COLUMNS,
        F.when(F.col("_is_rep_reject"), F.lit("QUARANTINED")).otherwise(F.lit("QUARANTINE_REPEAT")).alias("outcome"),
        F.lit(None).cast("string").alias("final_status"),
    )
    kept = F.col("_rid") == F.col("_kept_rid")
    outcome = (
        F.when(kept, F.lit("KEPT"))
        .when(F.col("_load_id") == F.col("_kept_load"), F.lit("DUPLICATE_IN_LOAD"))
        .otherwise(F.lit("ALREADY_INGESTED"))
    )
    ingested = with_digest(valid).join(kept_delivery, [ID_DIGEST, "event_id"]).select(
        *RAW_COLUMNS, outcome.alias("outcome"), F.when(kept, F.col("_status")).alias("final_status")
    )
    return ingested.unionByName(quarantined)
