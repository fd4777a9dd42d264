"""The incremental pipeline: seed, ingest, restate, sync, rebuild gold.

All state lives in folders under one root, so a cluster restart needs
nothing else:

    landing/                  raw deliveries (append-only)
    baseline/                 baseline B after the seed merge
    clean/_batch=N/           clean events inserted by micro-batch N
    quarantine/_batch=N/      rejects inserted by micro-batch N
    _checkpoints/ingest/      stream progress
    ledger/                   the restated clean table, one part per day
    day_changes/              what each day added to a position's stock, likewise
    restated/g=N/             events whose outcome refresh N changed
    collisions/g=N/           the collision log after refresh N
    collision_actions/g=N/    inserts, updates and deletes of refresh N
    gold/<table>/g=N/         inventory, channel sales and alerts
    alert_changes/g=N/        positions whose alert level refresh N changed
    released/g=N/             quarantined deliveries that became valid before refresh N
    withdrawals/              loads taken back
    generations/              one row per committed refresh

A refresh writes every table of its generation to a new folder and only
then appends its row to ``generations``; readers take the newest committed
generation. A refresh that dies half way leaves folders that no reader
sees and that the retry overwrites, so each table is either fully old or
fully new. Lineage is cut at every table, so a lost executor only repeats
the current step.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.config import DEFAULT_CONFIG, InventoryConfig
from shelfledger.functions.columns import run_time, utc_day
from shelfledger.operators import collisions, marts, quality, restatement
from shelfledger.operators.baseline import check_positions, new_positions, seed_positions
from shelfledger.operators.joins import sized_broadcast
from shelfledger.operators.merge import full_sync
from shelfledger.schemas import BASELINE_SCHEMA, COLLISION_COLUMNS, FINGERPRINT_COLUMNS, RAW_SCHEMA
from shelfledger.sources.daily import DailyTable
from shelfledger.sources.landing import append_to_landing
from shelfledger.sources.tables import materialize, remove_folders
from shelfledger.streaming.ingest import BATCH_COLUMN, CLEAN_SCHEMA, IngestTables, add_batch, read_clean, read_quarantine, run_ingest

GENERATION_SCHEMA = T.StructType([
    T.StructField("g", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("max_batch", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

LEDGER_SCHEMA = T.StructType([field for field in CLEAN_SCHEMA.fields if field.name != BATCH_COLUMN])
DAY_CHANGE_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("change_day", T.DateType()),
    T.StructField("stock_change", T.LongType()),
])

GOLD_TABLES = ("inventory_by_store", "sales_by_channel", "stock_alerts")

# Collision columns compared by the sync: every column but the audit time.
COLLISION_COMPARE = tuple(c for c in COLLISION_COLUMNS if c not in ("collision_id", "resolved_at"))


@dataclass
class InventoryPipeline:
    """The per-load pipeline over a state root folder."""

    spark: SparkSession
    root: str
    config: InventoryConfig = DEFAULT_CONFIG
    now: object = None
    after_clean: Callable[[int], None] | None = None
    _generation: int | None = field(default=None, init=False, repr=False)
    _withdrawn: tuple[int, ...] | None = field(default=None, init=False, repr=False)
    _resumed: DataFrame | None = field(default=None, init=False, repr=False)
    _positions: int | None = field(default=None, init=False, repr=False)
    _own: list[int] = field(default_factory=list, init=False, repr=False)
    _expired: list[int] = field(default_factory=list, init=False, repr=False)

    # ---- folders ---------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def ingest_tables(self) -> IngestTables:
        return IngestTables(
            landing=self.path("landing"),
            clean=self.path("clean"),
            quarantine=self.path("quarantine"),
            checkpoint=self.path("_checkpoints", "ingest"),
            baseline=self.path("baseline"),
            positions=self._positions,
            withdrawn=self.withdrawn_loads(),
        )

    def withdrawn_loads(self) -> tuple[int, ...]:
        """Loads taken back: what they delivered counts nowhere, and ids they held are free again."""
        if self._withdrawn is None:
            rows = self.spark.read.schema("load_id long").parquet(self.path("withdrawals")).distinct().collect()
            self._withdrawn = tuple(sorted(row["load_id"] for row in rows))
        return self._withdrawn

    def _versioned(self, name: str, g: int) -> str:
        return self.path(name, f"g={g}")

    # ---- generations -----------------------------------------------------

    def generation(self) -> int:
        """The newest committed refresh (0 before the first one)."""
        if self._generation is None:
            gens = self.spark.read.schema(GENERATION_SCHEMA).parquet(self.path("generations"))
            latest = gens.agg(F.max("g")).first()[0]
            self._generation = int(latest or 0)
        return self._generation

    def _commit(self, g: int, load_id, max_batch) -> None:
        row = self.spark.createDataFrame(
            [(g, load_id, max_batch, _dt.datetime.now(_dt.timezone.utc))], GENERATION_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(self.path("generations"))
        self._generation = g
        self._own.append(g)

    def _init_state(self) -> None:
        self.spark.createDataFrame([], GENERATION_SCHEMA).write.mode("ignore").parquet(self.path("generations"))
        self.spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(self.path("landing"))
        self.spark.createDataFrame([], "load_id long").write.mode("ignore").parquet(self.path("withdrawals"))

    # ---- readers ---------------------------------------------------------

    def baseline(self) -> DataFrame:
        return self.spark.read.schema(BASELINE_SCHEMA).parquet(self.path("baseline"))

    def clean_inbox(self) -> DataFrame:
        """Clean events as ingested (pending), all micro-batches."""
        return read_clean(self.spark, self.ingest_tables.clean, self.withdrawn_loads())

    def quarantine(self) -> DataFrame:
        return read_quarantine(self.spark, self.ingest_tables.quarantine, self.withdrawn_loads())

    def _read_generation(self, name: str, g: int | None = None) -> DataFrame | None:
        g = self.generation() if g is None else g
        if g <= 0:
            return None
        return self.spark.read.parquet(self._versioned(name, g))

    def ledger(self, g: int | None = None) -> DataFrame:
        """The clean table as restated by refresh ``g`` (default: newest)."""
        g = self.generation() if g is None else g
        return self.ledger_table.read(g) if g > 0 else self.clean_inbox().select(*LEDGER_SCHEMA.names)

    @property
    def ledger_table(self) -> DailyTable:
        return DailyTable(self.spark, self.path("ledger"), LEDGER_SCHEMA)

    @property
    def day_changes_table(self) -> DailyTable:
        return DailyTable(self.spark, self.path("day_changes"), DAY_CHANGE_SCHEMA)

    def collision_log(self, g: int | None = None) -> DataFrame | None:
        return self._read_generation("collisions", g)

    def gold(self, table: str, g: int | None = None) -> DataFrame | None:
        return self._read_generation(f"gold/{table}", g)

    def all_generations(self, name: str) -> DataFrame:
        """Every committed generation of a per-refresh table, with column g."""
        committed = self.spark.read.schema(GENERATION_SCHEMA).parquet(self.path("generations")).select("g")
        return self.spark.read.parquet(self.path(name)).join(committed, "g", "left_semi")

    # ---- steps -----------------------------------------------------------

    def seed_baseline(self, baseline: DataFrame, seed: DataFrame) -> DataFrame:
        """Merge the seed into the baseline (insert-only), fail on a repeated
        key or null stock, and write baseline B."""
        merged = seed_positions(baseline, seed, now=self.now)
        self._positions = check_positions(merged)
        merged.write.mode("overwrite").parquet(self.path("baseline"))
        self._init_state()
        return self.baseline()

    def extend_baseline(self, seed: DataFrame) -> DataFrame:
        """Add the positions of ``seed`` that baseline B lacks; those it has stay as they are."""
        known = self.baseline()
        added = new_positions(known, seed, now=self.now)
        self._positions = check_positions(known.unionByName(added))
        added.write.mode("append").parquet(self.path("baseline"))
        return self.baseline()

    def land(self, rows: DataFrame) -> None:
        """Append one delivery to the landing table."""
        append_to_landing(rows, self.path("landing"), now=self.now)

    def ingest(self) -> None:
        """Stream everything landed since the last ingest into clean and quarantine."""
        run_ingest(self.spark, self.ingest_tables, self.config, now=self.now, after_clean=self.after_clean)

    def restate(self, g: int, released: int | None = None) -> DataFrame:
        """Bring the ledger to generation ``g`` with the clean events ingested since
        ``g - 1``, and those of the batch ``released``."""
        inbox = self.clean_inbox()
        if g > 1:
            inbox = inbox.filter((F.col(BATCH_COLUMN) > F.lit(self._resolved_batch(g - 1))) | F.col(BATCH_COLUMN).eqNullSafe(F.lit(released)))
        return self.apply_events(g, inbox.select(*LEDGER_SCHEMA.names))

    def apply_events(self, g: int, added: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
        """Write ledger generation ``g``: the one before with events added and, by
        ``event_id``, others withdrawn.

        Each position is folded from its earliest such event on, and only the days
        that this changes are written. Changed rows that were resolved before are
        logged as restatements.
        """
        moved = added if withdrawn is None else added.unionByName(withdrawn.select(*added.columns))
        points = materialize(restatement.resume_points(moved), self._versioned("resume_points", g))
        first = points.agg(F.min(utc_day("from_window"))).first()[0]
        self._resumed = points = sized_broadcast(points, self.config.broadcast_max_rows)
        ledger, changes = self.ledger_table, self.day_changes_table
        recent = ledger.read(g - 1, first=first) if first else ledger.read(0)
        openings = restatement.opening_stock(points, self.baseline(), changes.read(g - 1), recent)
        keys = restatement.POSITION
        later = recent.join(points, keys).filter("window_start >= from_window").drop("from_window")
        if withdrawn is not None:
            later = later.join(withdrawn.select("event_id"), "event_id", "left_anti")
        refolded = restatement.refold(
            later.unionByName(added), openings, run_time(self.now),
            busy_rows=self.config.busy_position_rows, chunk_rows=self.config.chunk_rows,
        )
        refolded = materialize(refolded, self._versioned("refolded", g))
        dirty = refolded.filter("_changed")
        if withdrawn is not None:
            dirty = dirty.select("window_start").union(withdrawn.select("window_start"))
        days = [row["day"] for row in dirty.select(utc_day("window_start").alias("day")).distinct().collect()]
        in_days = utc_day("window_start").isin(days)
        stays = F.col("from_window").isNull() | (F.col("window_start") < F.col("from_window"))
        untouched = ledger.read(g - 1, only=days).join(points, keys, "left").filter(stays)
        rows = untouched.select(*LEDGER_SCHEMA.names).unionByName(refolded.filter(in_days).select(*LEDGER_SCHEMA.names))
        run_together(
            lambda: ledger.write(g, rows, utc_day("window_start"), replaced=days),
            lambda: restatement.restated_events(refolded).write.mode("overwrite").parquet(self._versioned("restated", g)),
        )
        changes.write(g, restatement.day_changes(ledger.read(g, only=days)), F.col("change_day"), replaced=days)
        return ledger.read(g)

    def _resolved_batch(self, g: int) -> int:
        """The last micro-batch folded into ledger generation ``g``."""
        gens = self.spark.read.schema(GENERATION_SCHEMA).parquet(self.path("generations"))
        value = gens.filter(F.col("g") == F.lit(g)).agg(F.max("max_batch")).first()[0]
        return -1 if value is None else int(value)

    def sync_collisions(self, g: int, ledger: DataFrame) -> DataFrame:
        """Sync the collision log to the restated ledger: insert new, update
        changed, delete vanished, keep the rest with their old resolved_at.

        Only windows from each position's resume point on are compared; the
        others' collisions are carried over as they were."""
        keys = restatement.POSITION
        previous = self._read_generation("collisions", g - 1) if g > 1 else None
        carried = None
        if previous is not None and self._resumed is not None:
            later = F.col("window_start") >= F.col("from_window")
            ledger = self.spark.read.parquet(self._versioned("refolded", g))
            logged = previous.join(self._resumed, keys, "left")
            carried = logged.filter(F.col("from_window").isNull() | ~later).select(*COLLISION_COLUMNS)
            previous = logged.filter(later)
        target = collisions.collision_log(ledger, self.config, now=self.now)
        if previous is None:
            previous = target.limit(0)
        synced = full_sync(previous.select(*COLLISION_COLUMNS), target, "collision_id", COLLISION_COMPARE).persist()
        log = synced.filter(F.col("_action") != F.lit("delete")).select(*COLLISION_COLUMNS)
        if carried is not None:
            log = log.unionByName(carried)
        actions = synced.filter(F.col("_action") != F.lit("keep")).select(
            "collision_id",
            F.col("_action").alias("action"),
            "collision_type",
            "units_rejected",
        )
        try:
            run_together(
                lambda: log.write.mode("overwrite").parquet(self._versioned("collisions", g)),
                lambda: actions.write.mode("overwrite").parquet(self._versioned("collision_actions", g)),
            )
        finally:
            synced.unpersist()
        return self.spark.read.parquet(self._versioned("collisions", g))

    def build_gold(self, g: int, ledger: DataFrame) -> None:
        """Overwrite inventory and channel sales, then alerts (which read the
        new inventory)."""
        baseline = self.baseline()
        run_together(
            lambda: marts.inventory_by_store(ledger, baseline, now=self.now).write.mode("overwrite").parquet(
                self._versioned("gold/inventory_by_store", g)
            ),
            lambda: marts.sales_by_channel(ledger).write.mode("overwrite").parquet(
                self._versioned("gold/sales_by_channel", g)
            ),
        )
        inventory = self.spark.read.parquet(self._versioned("gold/inventory_by_store", g))
        anchor = marts.data_anchor(ledger)
        velocity = marts.sales_velocity(ledger, baseline, self.config, anchor_micros=anchor)
        marts.stock_alerts(inventory, velocity, self.config, now=self.now).write.mode("overwrite").parquet(
            self._versioned("gold/stock_alerts", g)
        )

    def refresh(self, load_id=None) -> int:
        """Ingest what has landed, restate, sync collisions, rebuild gold and
        commit a new generation. Returns the generation number."""
        g = self.refresh_ledger(load_id, commit=False)
        return self._finish(g, load_id)

    def refresh_ledger(self, load_id=None, commit: bool = True) -> int:
        """Ingest what has landed and restate the ledger, without the tables built from it."""
        self.ingest()
        g = self.generation() + 1
        self.restate(g)
        if commit:
            self._commit(g, load_id, self._last_batch())
        return g

    def _last_batch(self):
        return self.clean_inbox().agg(F.max(BATCH_COLUMN)).first()[0]

    def _finish(self, g: int, load_id) -> int:
        """Sync collisions, rebuild gold and commit the generation whose ledger is written."""
        ledger = self.ledger_table.read(g)
        self.sync_collisions(g, ledger)
        self.build_gold(g, ledger)
        self._commit(g, load_id, self._last_batch())
        return g

    def withdraw(self, load_id: int) -> int:
        """Take back a load: every table gets the state it would have without it.

        Ids and rejects that a later load delivered again come back with that
        delivery. Outcomes are restated from each position's first withdrawn event.
        The landing table keeps the rows as delivered.
        """
        g, stop = self.generation() + 1, F.col("_load_id") == F.lit(load_id)
        gone = materialize(self.ledger().filter(stop), self._versioned("withdrawn_events", g))
        gone_rejects = materialize(self.quarantine().filter(stop), self._versioned("withdrawn_rejects", g))
        rows = self.spark.read.schema(RAW_SCHEMA).parquet(self.path("landing")).filter(F.col("_load_id") > F.lit(load_id))
        rows = rows.filter(~F.col("_load_id").isin(*self.withdrawn_loads()))
        labelled = quality.label_events(rows, self.baseline(), self.config, positions=self._positions)
        again = quality.clean_by_load(labelled, self.config, now=self.now).join(gone.select("event_id"), "event_id", "left_semi")
        same = [F.col(name).eqNullSafe(F.col(f"_gone_{name}")) for name in FINGERPRINT_COLUMNS]
        fingerprints = gone_rejects.select(*[F.col(name).alias(f"_gone_{name}") for name in FINGERPRINT_COLUMNS])
        rejects = quality.quarantine_table(labelled, now=self.now).join(fingerprints, same, "left_semi")
        # Batches below zero belong to withdrawals; the ingest counts from zero.
        added = add_batch(self.spark, self.ingest_tables, -g, again, rejects)
        self.apply_events(g, added.select(*LEDGER_SCHEMA.names), gone)
        self.spark.createDataFrame([(load_id,)], "load_id long").coalesce(1).write.mode("append").parquet(self.path("withdrawals"))
        self._withdrawn = None
        return self._finish(g, None)

    def release_quarantined(self) -> DataFrame:
        """Move quarantined deliveries that the baseline has made valid into the clean table.

        Returns each such delivery with its ``outcome`` (see ``release_candidates``).
        The quarantine keeps its rows, and a second call finds nothing to release.
        After a failure, call it again before the next refresh.
        """
        self.ingest()
        g = self.generation() + 1
        # As for withdrawals, a batch below zero; one left by a failed attempt is written again.
        earlier = self.clean_inbox().filter(F.col(BATCH_COLUMN) != F.lit(-g))
        candidates = quality.release_candidates(self.quarantine(), earlier, self.baseline(), self.config, now=self.now)
        candidates = materialize(candidates, self._versioned("released", g))
        add_batch(self.spark, self.ingest_tables, -g, candidates.filter(F.col("outcome") == F.lit(quality.RELEASED)))
        self.restate(g, released=-g)
        self._finish(g, None)
        return candidates

    def record_alert_changes(self, g: int) -> DataFrame:
        """Write the positions whose alert level refresh ``g`` changed; before the first, all count as OK."""
        changes = marts.alert_changes(self.gold("stock_alerts", g), self.gold("stock_alerts", g - 1))
        return materialize(changes, self._versioned("alert_changes", g))

    def expire(self, keep: int = 2) -> list[int]:
        """Delete the tables of all but the newest ``keep`` generations; returns those deleted.

        Only generations that this object committed itself are deleted. Those of earlier
        runs stay, and so does every day of the ledger that a remaining generation reads.
        Logs of what a refresh changed are kept.
        """
        if keep < 1:
            raise ValueError("the newest generation can't be deleted")
        rows = self.spark.read.schema(GENERATION_SCHEMA).parquet(self.path("generations")).select("g").distinct().collect()
        newest = sorted(row["g"] for row in rows)[-keep:]
        old = [g for g in self._own if g not in newest and g not in self._expired]
        names = ["collisions", "resume_points", "refolded", *[f"gold/{table}" for table in GOLD_TABLES]]
        remove_folders(self.spark, [self._versioned(name, g) for name in names for g in old])
        for table in (self.ledger_table, self.day_changes_table):
            table.expire(old, self._own)
        self._expired += old
        return old

    def run_loads(self, raw: DataFrame, load_ids=None) -> list[int]:
        """Land and refresh each load of ``raw`` in increasing ``_load_id``."""
        if load_ids is None:
            load_ids = load_ids_of(raw)
        generations = []
        for load_id in load_ids:
            self.land(raw.filter(F.col("_load_id") == F.lit(load_id)))
            generations.append(self.refresh(load_id))
        return generations


def run_together(*writes: Callable[[], None]) -> None:
    """Submit independent Spark writes at once so their jobs share the
    cluster; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def load_ids_of(raw: DataFrame) -> list[int]:
    """The distinct load ids of a delivery table, ascending (a short list)."""
    rows = raw.select("_load_id").distinct().orderBy("_load_id").collect()
    if rows and rows[0][0] is None:
        raise ValueError("deliveries without _load_id can't be put in order")
    return [r[0] for r in rows]
