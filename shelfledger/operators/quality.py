"""Validation, deduplication and quarantine of raw deliveries.

Validation comes before deduplication, so one event id can hold a clean row
and quarantined rows at the same time. Deduplication keeps, per event id,
the best channel, then the earliest arrival, with the remaining payload
columns as a deterministic tie-break.

Deduplication is a ``min`` over a struct per key rather than a window: the
aggregate combines partially on the map side, so an id that is redelivered a
huge number of times never gathers all its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.config import DEFAULT_CONFIG, PENDING, InventoryConfig
from shelfledger.functions.columns import (
    channel_priority,
    fingerprint_hash,
    floor_time,
    reject_reason,
    run_time,
)
from shelfledger.operators.joins import sized_broadcast
from shelfledger.schemas import CLEAN_COLUMNS, FINGERPRINT_COLUMNS

# What becomes of a quarantined delivery that is valid after all.
RELEASED, DUPLICATE, ALREADY_CLEAN = "RELEASED", "DUPLICATE", "ALREADY_CLEAN"

# Order of preference among valid deliveries of one event id.
DEDUP_ORDER = (
    "channel_priority", "_ingested_at", "event_time", "quantity", "product_id", "store_id",
    "event_type", "_source",
)
DEDUP_CARRY = ("channel",)
# Ids begin alike, so that sorting them compares whole strings. Their digest goes first and decides nearly always.
ID_DIGEST = "_id_digest"


def label_events(
    raw: DataFrame, baseline: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, positions: int | None = None
) -> DataFrame:
    """Every raw row with ``reject_reason``: the first rule it fails, or null.

    The (store, product) check is a left join against the baseline keys; the
    keys are unique, so the join cannot fan rows out. It is broadcast only
    when the key count (``positions`` if already known, else counted up to
    the bound) is under the configured bound.
    """
    keys = baseline.select("store_id", "product_id").withColumn("_position_known", F.lit(True))
    if positions is None:
        keys = sized_broadcast(keys, config.broadcast_max_rows)
    elif positions <= config.broadcast_max_rows:
        keys = F.broadcast(keys)
    joined = raw.join(keys, ["store_id", "product_id"], "left")
    return joined.withColumn(
        "reject_reason", reject_reason("_position_known", config.channel_priority)
    ).select(*raw.columns, "reject_reason")


def _with_priority(valid: DataFrame, config: InventoryConfig) -> DataFrame:
    return valid.withColumn("channel_priority", channel_priority("channel", config.channel_priority))


def _best_per_id(valid: DataFrame, leading: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per event_id: the smallest (leading..., DEDUP_ORDER) tuple, with the columns ``carry``."""
    columns = leading + DEDUP_ORDER + DEDUP_CARRY + carry
    best = F.min(F.struct(*columns)).alias("_best")
    return with_digest(valid).groupBy(ID_DIGEST, "event_id").agg(best).select(
        ID_DIGEST, "event_id", *[F.col(f"_best.{c}").alias(c) for c in columns]
    )


def with_digest(events: DataFrame) -> DataFrame:
    """``events`` with a 64-bit digest of their id, to be used as a key together with it."""
    return events.withColumn(ID_DIGEST, F.xxhash64("event_id"))


def _as_clean(kept: DataFrame, config: InventoryConfig, now=None) -> DataFrame:
    """Pending clean rows: window, pending state and typed null stock columns."""
    return kept.withColumns({
        "window_start": floor_time("event_time", config.collision_window_seconds),
        "resolution_status": F.lit(PENDING),
        "stock_before": F.lit(None).cast("bigint"),
        "stock_after": F.lit(None).cast("bigint"),
        "processed_at": run_time(now),
    })


def clean_batch(labelled: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, now=None) -> DataFrame:
    """Treat all labelled rows as one batch: one valid row per event_id."""
    valid = _with_priority(labelled.filter(F.col("reject_reason").isNull()), config)
    return _as_clean(_best_per_id(valid), config, now).select(*CLEAN_COLUMNS)


def clean_by_load(
    labelled: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, now=None, digest: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The clean table after ingesting loads in increasing ``_load_id``.

    Within a load the best row wins; across loads the first load that holds a
    valid row of an id wins, even against a better channel later. Both rules
    together are one ordering: (load, priority, arrival, ...). The result
    carries ``_load_id``, the load that inserted each event, and with ``digest``
    the digest of its id, by which rows are then spread and sorted already.
    Further columns ``carry`` of the kept delivery may be asked for.
    """
    valid = _with_priority(labelled.filter(F.col("reject_reason").isNull()), config)
    kept = _best_per_id(valid, leading=("_load_id",), carry=carry)
    return _as_clean(kept, config, now).select(*CLEAN_COLUMNS, "_load_id", *carry, *([ID_DIGEST] if digest else []))


def quarantine_table(labelled: DataFrame, now=None) -> DataFrame:
    """Each distinct rejected delivery once, over all loads.

    Grouping by the seven fingerprint fields treats null as equal to null and
    distinct from every value. The kept arrival is the smallest load, then the
    earliest ``_ingested_at``, then the smallest ``_source``; a replay with a
    new arrival time therefore adds nothing.
    """
    rejected = labelled.filter(F.col("reject_reason").isNotNull())
    first = F.min(F.struct("_load_id", "_ingested_at", "_source", "reject_reason")).alias("_first")
    grouped = rejected.groupBy(*FINGERPRINT_COLUMNS).agg(first)
    return grouped.select(
        fingerprint_hash(FINGERPRINT_COLUMNS).alias("row_hash"),
        *FINGERPRINT_COLUMNS,
        F.col("_first._ingested_at").alias("_ingested_at"),
        F.col("_first._source").alias("_source"),
        F.col("_first.reject_reason").alias("reject_reason"),
        run_time(now).alias("quarantined_at"),
        F.col("_first._load_id").alias("_load_id"),
    )


def release_candidates(
    quarantine: DataFrame, clean: DataFrame, baseline: DataFrame, config: InventoryConfig = DEFAULT_CONFIG, now=None
) -> DataFrame:
    """Quarantined deliveries that ``baseline`` now makes valid, as pending clean rows with an ``outcome``.

    An id that ``clean`` holds stays as it is (``ALREADY_CLEAN``). Of the others' deliveries,
    the one that deduplication would have kept is ``RELEASED`` and the rest are ``DUPLICATE``.
    """
    labelled = label_events(quarantine.drop("reject_reason"), baseline, config)
    valid = _with_priority(labelled.filter(F.col("reject_reason").isNull()), config)
    preference = F.struct(*DEDUP_ORDER)
    best = valid.groupBy("event_id").agg(F.min(preference).alias("_best"))
    known = clean.select("event_id", F.lit(True).alias("_known"))
    outcome = (
        F.when(F.col("_known"), F.lit(ALREADY_CLEAN)).when(preference == F.col("_best"), F.lit(RELEASED)).otherwise(F.lit(DUPLICATE))
    )
    decided = valid.join(best, "event_id").join(known, "event_id", "left").withColumn("outcome", outcome)
    return _as_clean(decided, config, now).select(*CLEAN_COLUMNS, "_load_id", "outcome")
