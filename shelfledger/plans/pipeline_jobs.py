"""Named jobs that run the incremental pipeline load by load.

Each job starts a fresh pipeline state under the shared folder, seeds the
baseline, lands the delivered loads one at a time in increasing
``_load_id`` and processes each as it arrives, exactly as a production
schedule would; it then returns the table the job reports on.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.config import ACCEPTED, PENDING, REJECTED_NO_STOCK, SALE
from shelfledger.functions.columns import utc_day
from shelfledger.operators import allocation, audit
from shelfledger.operators.quality import RELEASED
from shelfledger.operators.restatement import withdrawal_changes
from shelfledger.plans.batch import InventoryBatch
from shelfledger.plans.pipeline import GOLD_TABLES, InventoryPipeline, load_ids_of
from shelfledger.schemas import CLEAN_COLUMNS, COLLISION_COLUMNS, FINGERPRINT_COLUMNS, INVENTORY_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from shelfledger.sources.daily import PARTS
from shelfledger.sources.landing import read_landing
from shelfledger.sources.tables import scratch_folder
from shelfledger.streaming import consumers


def _start(spark: SparkSession, folder: str, name: str, **options) -> tuple[InventoryPipeline, InventoryBatch]:
    inputs = InventoryBatch(spark, folder)
    pipeline = InventoryPipeline(spark, scratch_folder(spark, name), **options)
    pipeline.seed_baseline(inputs.baseline_table, inputs.seed)
    return pipeline, inputs


def _full_refresh(spark: SparkSession, folder: str, name: str) -> tuple[InventoryPipeline, InventoryBatch]:
    pipeline, inputs = _start(spark, folder, name)
    pipeline.run_loads(inputs.raw)
    return pipeline, inputs


def _generation_loads(pipeline: InventoryPipeline) -> DataFrame:
    return pipeline.spark.read.parquet(pipeline.path("generations")).select("g", "load_id")


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each delivered load, in order, to an empty landing table."""
    inputs = InventoryBatch(spark, folder)
    pipeline = InventoryPipeline(spark, scratch_folder(spark, "landing"))
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
    return read_landing(spark, pipeline.path("landing")).select(*RAW_COLUMNS)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after streaming every load through validation,
    dedup (first load wins), priority and windowing."""
    pipeline, inputs = _start(spark, folder, "ingest")
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
    return pipeline.clean_inbox().select(*CLEAN_COLUMNS)


class StopAfterClean(RuntimeError):
    """Raised on purpose to stop ingest between its two writes."""


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ingest after every load and once between the clean and the
    quarantine write, restart each time from saved progress only, and return
    the clean table, which equals an uninterrupted run's."""
    inputs = InventoryBatch(spark, folder)
    root = scratch_folder(spark, "recovery")
    seeded = InventoryPipeline(spark, root)
    seeded.seed_baseline(inputs.baseline_table, inputs.seed)
    load_ids = load_ids_of(inputs.raw)
    interrupt_at = load_ids[len(load_ids) // 2] if load_ids else None
    for load_id in load_ids:
        # A new pipeline object per load: nothing survives but the folders.
        pipeline = InventoryPipeline(spark, root)
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        if load_id == interrupt_at:

            def stop(batch_id: int) -> None:
                raise StopAfterClean(f"stopped after the clean write of batch {batch_id}")

            crashing = InventoryPipeline(spark, root, after_clean=stop)
            try:
                crashing.ingest()
            except Exception as error:  # Spark wraps what a batch function raises
                if StopAfterClean.__name__ not in str(error):
                    raise
            else:
                raise RuntimeError("the ingest was to stop between its two writes, but ran through")
        InventoryPipeline(spark, root).ingest()
    return InventoryPipeline(spark, root).clean_inbox().select(*CLEAN_COLUMNS)


def resolve_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after all loads, restated once from full history."""
    pipeline, inputs = _start(spark, folder, "resolve")
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
    ledger = pipeline.restate(pipeline.generation() + 1)
    return ledger.select(*CLEAN_COLUMNS)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """End to end, load by load; returns the final inventory by store."""
    pipeline, _ = _full_refresh(spark, folder, "refresh")
    return pipeline.gold("inventory_by_store").select(*INVENTORY_COLUMNS)


def restate_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per load from the second on, the events whose outcome or stock that
    load's restatement changed."""
    pipeline, _ = _full_refresh(spark, folder, "restate")
    restated = pipeline.all_generations("restated").join(_generation_loads(pipeline), "g")
    return restated.select(
        F.col("load_id").cast("bigint").alias("load_id"), "event_id", "old_status", "new_status",
        "old_stock_before", "new_stock_before", "old_stock_after", "new_stock_after",
    )


def sync_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the collision log's inserts, updates and deletes."""
    pipeline, _ = _full_refresh(spark, folder, "sync")
    actions = pipeline.all_generations("collision_actions").join(_generation_loads(pipeline), "g")
    return actions.select(
        F.col("load_id").cast("bigint").alias("load_id"), "collision_id", "action", "collision_type",
        F.col("units_rejected").cast("bigint").alias("units_rejected"),
    )


def _final_tables(pipeline: InventoryPipeline):
    return (
        pipeline.ledger().select(*CLEAN_COLUMNS),
        pipeline.quarantine().select(*QUARANTINE_COLUMNS),
        pipeline.collision_log().select(*COLLISION_COLUMNS),
        pipeline.gold("inventory_by_store"),
    )


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of raw, clean, quarantine and collision tables after a
    full refresh."""
    pipeline, _ = _full_refresh(spark, folder, "layers")
    clean, quarantine, collisions, _ = _final_tables(pipeline)
    raw = read_landing(spark, pipeline.path("landing"))
    return audit.layer_counts(raw, clean, quarantine, collisions)


def state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    pipeline, _ = _full_refresh(spark, folder, "snapshot")
    return audit.state_snapshot(*_final_tables(pipeline))


def invariant_audit(spark: SparkSession, folder: str) -> DataFrame:
    pipeline, _ = _full_refresh(spark, folder, "invariants")
    clean, _, _, inventory = _final_tables(pipeline)
    return audit.invariant_audit(clean, inventory)


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Re-deliver every raw row as a new load with a later arrival time,
    refresh again, and compare the state snapshots before and after."""
    pipeline, inputs = _full_refresh(spark, folder, "replay")
    before = audit.state_snapshot(*_final_tables(pipeline)).collect()
    last_arrival = inputs.raw.agg(F.max(F.unix_micros("_ingested_at"))).first()[0]
    last_load = inputs.raw.agg(F.max("_load_id")).first()[0]
    replay_load = (last_load or 0) + 1
    replay = inputs.raw.withColumns({
        "_ingested_at": F.timestamp_micros(F.lit((last_arrival or 0) + 1_000_000)),
        "_load_id": F.lit(replay_load).cast("bigint"),
    })
    pipeline.land(replay)
    pipeline.refresh(replay_load)
    after = audit.state_snapshot(*_final_tables(pipeline))
    return audit.snapshot_comparison(spark.createDataFrame(before, after.schema), after)


def _consumer_run(spark: SparkSession, folder: str, name: str):
    pipeline, inputs = _start(spark, folder, name)
    return pipeline, inputs, load_ids_of(inputs.raw)


def stream_hourly_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly clean sale attempts and units per store and channel, kept up
    to date load by load; late events update old hours."""
    pipeline, inputs, load_ids = _consumer_run(spark, folder, "hourly")
    target = pipeline.path("hourly_channel_sales")
    for load_id in load_ids:
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
        consumers.run_hourly_channel_sales(
            spark, pipeline.ingest_tables.clean, target, pipeline.path("_checkpoints", "hourly")
        )
    return consumers.read_version(spark, target, consumers.HOURLY_SCHEMA)


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of rejected rows and distinct rejected deliveries per
    reject reason over the raw stream."""
    pipeline, inputs, load_ids = _consumer_run(spark, folder, "reject-counts")
    target = pipeline.path("reject_counts")
    for load_id in load_ids:
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
        consumers.run_reject_counts(
            spark, pipeline.path("landing"), pipeline.path("baseline"), target,
            pipeline.path("_checkpoints", "reject_counts"), pipeline.config,
        )
    counts = consumers.read_version(spark, target, consumers.REJECT_COUNT_SCHEMA)
    distinct = pipeline.quarantine().groupBy("reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rejects")
    )
    return counts.join(distinct, "reject_reason", "left").select(
        "reject_reason", "rejected_rows", F.coalesce("distinct_rejects", F.lit(0).cast("bigint")).alias("distinct_rejects")
    )


def stream_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Live stock per position from the event stream, re-folding only the
    positions each load touched."""
    pipeline, inputs, load_ids = _consumer_run(spark, folder, "levels")
    target = pipeline.path("stock_levels")
    for load_id in load_ids:
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
        consumers.run_stock_levels(
            spark, pipeline.ingest_tables.clean, pipeline.path("baseline"), target,
            pipeline.path("_checkpoints", "levels"),
        )
    return consumers.read_version(spark, target, consumers.STOCK_LEVEL_SCHEMA)



def _restated_loads(spark: SparkSession, folder: str, name: str) -> tuple[InventoryPipeline, list[tuple[int, int]]]:
    """A pipeline whose ledger took in every load, and (generation, load) of each."""
    pipeline, inputs = _start(spark, folder, name)
    done = []
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        done.append((pipeline.refresh_ledger(load_id), load_id))
    return pipeline, done


def _count_if(condition) -> F.Column:
    return F.count_if(condition).cast("bigint")


def incremental_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """What each load's restatement did, and a comparison with folding all history anew.

    Each load is compared as soon as it is restated, so that its versions of the
    tables can go once the next load has replaced them.
    """
    pipeline, inputs = _start(spark, folder, "incremental")
    done = []
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        g = pipeline.refresh_ledger(load_id)
        done.append((load_id, *_restatement_counts(pipeline, g)))
        pipeline.expire(keep=1)
    return spark.createDataFrame(done, "load_id long, positions_touched long, new_events long, changed_events long, "
                                 "ledger_events long, units_sold long, units_refused long, mismatches long")


def _restatement_counts(pipeline: InventoryPipeline, g: int) -> tuple[int, ...]:
    """Positions touched, new and changed events of refresh ``g``; events, units sold and
    refused of its ledger; and events to which a fold of all history gives another result."""
    touched = pipeline.spark.read.parquet(pipeline.path("resume_points", f"g={g}")).count()
    new = F.col("_old_resolution_status") == F.lit(PENDING)
    refolded = pipeline.spark.read.parquet(pipeline.path("refolded", f"g={g}"))
    moved = refolded.agg(_count_if(new), _count_if(F.col("_changed") & ~new)).first()
    # The kept results go through the new fold with their events, so nothing has to be joined.
    ledger = pipeline.ledger(g).select(*allocation.FOLD_COLUMNS, F.struct(*allocation.RESULT_COLUMNS).alias("kept"))
    anew = allocation.allocate(ledger, pipeline.baseline())
    sale = F.col("event_type") == F.lit(SALE)
    units = [
        F.coalesce(F.sum(F.when(sale & (F.col("kept.resolution_status") == F.lit(status)), F.col("quantity"))), F.lit(0)).cast("bigint")
        for status in (ACCEPTED, REJECTED_NO_STOCK)
    ]
    same = F.struct(*allocation.RESULT_COLUMNS).eqNullSafe(F.col("kept"))
    events, (sold, refused, equal) = ledger.count(), anew.agg(*units, _count_if(same)).first()
    return touched, *moved, events, sold, refused, events - equal


def partial_ledger_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and day of the ledger: its events, those new or changed, and whether its part was written."""
    pipeline, done = _restated_loads(spark, folder, "daily-parts")
    new, day = F.col("_old_resolution_status") == F.lit(PENDING), utc_day("window_start").alias("day")
    per_load = []
    for g, load_id in done:
        stored = pipeline.ledger(g).groupBy(day).agg(F.count("*").alias("stored_events"))
        refolded = spark.read.parquet(pipeline.path("refolded", f"g={g}"))
        moved = refolded.groupBy(day).agg(_count_if(new).alias("new_events"), _count_if(F.col("_changed") & ~new).alias("changed_events"))
        parts = spark.createDataFrame(sorted(pipeline.ledger_table.parts(g).items()), PARTS)
        per_load.append(stored.join(moved, "day", "left").join(F.broadcast(parts), "day").select(
            F.lit(load_id).cast("bigint").alias("load_id"), "day", "stored_events",
            *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("new_events", "changed_events")],
            (F.col("version") == g).alias("rewritten"),
        ))
    return _united(spark, per_load, "load_id long, day date, stored_events long, new_events long, changed_events long, rewritten boolean")


def _united(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def withdraw_load(spark: SparkSession, folder: str, load_id: int = 3) -> DataFrame:
    """Take back one load after all have run, and list the clean events that this changes."""
    pipeline, _ = _full_refresh(spark, folder, "withdraw")
    before = pipeline.generation()
    after = pipeline.withdraw(load_id)
    return withdrawal_changes(pipeline.ledger(before), pipeline.ledger(after))


def release_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with the baseline alone, add the seed's positions, and release what they make valid."""
    inputs = InventoryBatch(spark, folder)
    pipeline = InventoryPipeline(spark, scratch_folder(spark, "release"))
    pipeline.seed_baseline(inputs.baseline_table, inputs.seed.limit(0))
    for load_id in load_ids_of(inputs.raw):
        pipeline.land(inputs.raw.filter(F.col("_load_id") == F.lit(load_id)))
        pipeline.ingest()
    pipeline.extend_baseline(inputs.seed)
    candidates = pipeline.release_quarantined().select(*FINGERPRINT_COLUMNS, "outcome")
    resolved = pipeline.ledger().select("event_id", F.lit(RELEASED).alias("outcome"), *allocation.RESULT_COLUMNS)
    return candidates.join(resolved, ["event_id", "outcome"], "left").select(*FINGERPRINT_COLUMNS, "outcome", *allocation.RESULT_COLUMNS)


def expire_old_versions(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """Delete all but the newest versions of the maintained tables, and count the rows of what is left."""
    pipeline, _ = _full_refresh(spark, folder, "expire")
    loads = {row["g"]: row["load_id"] for row in _generation_loads(pipeline).collect()}
    deleted = pipeline.expire(keep)
    tables = {"clean": pipeline.ledger, "collisions": pipeline.collision_log}
    tables |= {name: partial(pipeline.gold, name) for name in GOLD_TABLES}
    versions = []
    for name, read in tables.items():
        for g, load_id in loads.items():
            gone = g in deleted
            rows = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count")) if gone else read(g).agg(F.count("*").alias("row_count"))
            versions.append(rows.select(F.lit(name).alias("table_name"), F.lit(load_id).cast("bigint").alias("load_id"), F.lit(not gone).alias("kept"), "row_count"))
    return _united(spark, versions, "table_name string, load_id long, kept boolean, row_count long")


def alert_changes_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """After each load, the positions whose stock alert changed."""
    pipeline, inputs = _start(spark, folder, "alert-changes")
    changes = []
    for load_id in load_ids_of(inputs.raw):
        g = pipeline.run_loads(inputs.raw, [load_id])[0]
        changed = pipeline.record_alert_changes(g)
        changes.append(changed.select(F.lit(load_id).cast("bigint").alias("load_id"), *changed.columns))
    return _united(spark, changes, "load_id long, store_id string, product_id string, old_level string, new_level string, current_stock long")
