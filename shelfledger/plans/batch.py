"""One batch pass over the delivered tables: baseline, ingest, ledger, gold.

The final state of the incremental pipeline depends only on the final clean
table, and that table has a closed form: per event id, the valid row that
sorts first by (load, channel priority, arrival, payload). This plan computes
it in one aggregate instead of replaying loads, then folds the ledger once.
Every analytical job reads its inputs from here; the ledger and baseline are
written once to the shared folder and read back, so later steps neither
recompute the fold nor carry its lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfledger.config import DEFAULT_CONFIG, InventoryConfig
from shelfledger.operators import allocation, collisions, marts, quality
from shelfledger.operators.baseline import check_positions, seed_positions
from shelfledger.schemas import CLEAN_COLUMNS
from shelfledger.sources.tables import (
    materialize,
    read_baseline,
    read_market_lines,
    read_raw_events,
    read_seed,
    scratch_folder,
)

RAW_TABLE = "inventory_events_raw"
BASELINE_TABLE = "inventory_baseline"
SEED_TABLE = "baseline_seed"
MARKET_TABLE = "market_price_lines"


def table_path(folder: str, name: str) -> str:
    """Path of a delivered table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class InventoryBatch:
    """Lazily built stages of the batch plan over one data folder."""

    spark: SparkSession
    folder: str
    config: InventoryConfig = DEFAULT_CONFIG
    now: object = None
    scratch: str | None = None
    positions: int | None = field(default=None, init=False)
    _anchor: object = field(default=None, init=False, repr=False)

    def __post_init__(self):
        if self.scratch is None:
            self.scratch = scratch_folder(self.spark, "batch")

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_events(self.spark, table_path(self.folder, RAW_TABLE))

    @cached_property
    def baseline_table(self) -> DataFrame:
        return read_baseline(self.spark, table_path(self.folder, BASELINE_TABLE))

    @cached_property
    def seed(self) -> DataFrame:
        return read_seed(self.spark, table_path(self.folder, SEED_TABLE))

    @cached_property
    def market_lines(self) -> DataFrame:
        return read_market_lines(self.spark, table_path(self.folder, MARKET_TABLE))

    @cached_property
    def baseline(self) -> DataFrame:
        """Baseline B: the baseline after the insert-only seed merge, checked."""
        merged = seed_positions(self.baseline_table, self.seed, now=self.now)
        self.positions = check_positions(merged)
        return materialize(merged, f"{self.scratch}/baseline")

    @cached_property
    def labelled(self) -> DataFrame:
        """Every raw row with its reject reason (null when valid)."""
        baseline = self.baseline
        return quality.label_events(self.raw, baseline, self.config, positions=self.positions)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean table after all loads (first load wins), with ``_load_id``.

        Written once: the allocation first counts events per position to find
        busy ones, then walks them, and neither should repeat the dedup."""
        return materialize(
            quality.clean_by_load(self.labelled, self.config, now=self.now), f"{self.scratch}/clean"
        )

    @cached_property
    def clean_one_batch(self) -> DataFrame:
        """Clean table when all loads are treated as one batch."""
        return quality.clean_batch(self.labelled, self.config, now=self.now)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_table(self.labelled, now=self.now)

    @cached_property
    def ledger(self) -> DataFrame:
        """Every clean event resolved against its position's stock."""
        ledger = allocation.allocate(
            self.clean, self.baseline, busy_rows=self.config.busy_position_rows, chunk_rows=self.config.chunk_rows
        )
        return materialize(ledger, f"{self.scratch}/ledger")

    def resolved(self, *columns: str) -> DataFrame:
        """The ledger with these columns of the kept deliveries and the outcomes, written once.

        Unlike ``ledger`` it writes no event twice and only what is asked for. Busy
        positions are looked for among all deliveries, which are at least as many as
        the clean events; only if there are any are the clean events written first.
        """
        busy_rows = self.config.busy_position_rows
        further = tuple(name for name in columns if name not in (*CLEAN_COLUMNS, "_load_id"))
        clean = quality.clean_by_load(self.labelled, self.config, now=self.now, carry=further)
        clean, busy = clean.select(*dict.fromkeys((*allocation.FOLD_COLUMNS, *columns))), []
        if allocation.busy_positions(self.raw, busy_rows):
            clean, busy = materialize(clean, scratch_folder(self.spark, "clean")), None
        ledger = allocation.allocate(
            clean, self.baseline, busy_rows=busy_rows, chunk_rows=self.config.chunk_rows, returned=columns, busy=busy
        )
        return materialize(ledger, scratch_folder(self.spark, "resolved"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """What the contention of channels is judged by: the ledger without ids and arrival."""
        return self.resolved("store_id", "product_id", "window_start", "event_type", "channel", "quantity")

    @cached_property
    def collisions(self) -> DataFrame:
        # A whole ledger that is already written serves as well.
        ledger = self.ledger if "ledger" in self.__dict__ else self.outcomes
        return collisions.collision_log(ledger, self.config, now=self.now)

    @cached_property
    def inventory(self) -> DataFrame:
        return marts.inventory_by_store(self.ledger, self.baseline, now=self.now)

    @cached_property
    def channel_sales(self) -> DataFrame:
        return marts.sales_by_channel(self.ledger)

    @property
    def anchor_micros(self):
        if self._anchor is None:
            self._anchor = ("set", marts.data_anchor(self.ledger))
        return self._anchor[1]

    @cached_property
    def velocity(self) -> DataFrame:
        return marts.sales_velocity(self.ledger, self.baseline, self.config, anchor_micros=self.anchor_micros)

    @cached_property
    def alerts(self) -> DataFrame:
        return marts.stock_alerts(self.inventory, self.velocity, self.config, now=self.now)
