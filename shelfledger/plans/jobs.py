"""Named jobs: each reads a data folder and returns its result DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the delivered
tables (inventory_events_raw, inventory_baseline, baseline_seed,
market_price_lines) as Parquet. Intermediate tables go to the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.columns import channel_priority
from shelfledger.operators import audit, ingest_audit, planning, policies, reports, sales, sketches, timeline
from shelfledger.operators import collisions as collisions_op
from shelfledger.operators.baseline import quality_report
from shelfledger.plans.batch import InventoryBatch
from shelfledger.schemas import FINGERPRINT_COLUMNS, RAW_COLUMNS
from shelfledger.sources import market
from shelfledger.sources.tables import add_unseen, materialize, replace_table, shared_root

TRACED_PRODUCT = "P00042"


def _batch(spark: SparkSession, folder: str) -> InventoryBatch:
    return InventoryBatch(spark, folder)


def table_root(spark: SparkSession, folder: str, name: str) -> str:
    """Where the maintained table ``name`` of a data folder is kept: under the
    shared folder, apart from those of other data folders."""
    owner = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/shelfledger/tables/{owner}/{name}"


def _replaced(batch: InventoryBatch, name: str, rows: DataFrame) -> DataFrame:
    return replace_table(rows, table_root(batch.spark, batch.folder, name))


# --- baseline -------------------------------------------------------------

def seed_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline B: the baseline plus seed positions it lacked (insert-only)."""
    return _batch(spark, folder).baseline


def baseline_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of the baseline and its seed that would corrupt allocation."""
    b = _batch(spark, folder)
    return quality_report(b.baseline_table, b.seed)


# --- validation and dedup -------------------------------------------------

def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the first validation rule it fails (null if valid)."""
    return _batch(spark, folder).labelled.select(*RAW_COLUMNS, "reject_reason")


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows as one batch: one valid row per event_id, pending."""
    return _batch(spark, folder).clean_one_batch


def quarantine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Add rejected deliveries that the quarantine table doesn't hold yet, each once with its first arrival."""
    rejects = _batch(spark, folder).quarantine.drop("_load_id")
    return add_unseen(rejects, table_root(spark, folder, "quarantine_rows"), FINGERPRINT_COLUMNS)


# --- allocation and ledger ------------------------------------------------

def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and stock before/after of every clean event."""
    return _batch(spark, folder).ledger.select(
        "event_id", "store_id", "product_id", "resolution_status", "stock_before", "stock_after"
    )


def product_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The traced product's events across stores, in event-time order."""
    return reports.product_trace(_batch(spark, folder).ledger, TRACED_PRODUCT)


def collision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log of positions and windows where a sale was refused for lack of stock."""
    b = _batch(spark, folder)
    return _replaced(b, "collision_log", b.collisions)


# --- gold -----------------------------------------------------------------

def inventory_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the inventory table: current stock per baseline position, by store then product."""
    b = _batch(spark, folder)
    return _replaced(b, "inventory_by_store", b.inventory).orderBy("store_id", "product_id")


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the channel sales table: units sold, refused and sale attempts per store and channel."""
    b = _batch(spark, folder)
    return _replaced(b, "sales_by_channel", b.channel_sales)


def sales_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sale units per hour over the look-back, per position."""
    return _batch(spark, folder).velocity


def stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the inventory table, then the alerts table: hours of stock left and alert level per position."""
    b = _batch(spark, folder)
    b.inventory = _replaced(b, "inventory_by_store", b.inventory)
    return _replaced(b, "stock_alerts", b.alerts)


# --- dashboard ------------------------------------------------------------

def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return reports.dashboard_kpis(b.inventory, b.alerts)


def channel_priority_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Sales accepted and refused per channel under every channel priority, and under none."""
    b = _batch(spark, folder)
    return policies.channel_outcomes(b.ledger, b.baseline, b.config)


def channel_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_ranking(_batch(spark, folder).channel_sales)


def stock_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_per_store(_batch(spark, folder).inventory)


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alert_feed(_batch(spark, folder).alerts)


def collision_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.collision_feed(_batch(spark, folder).collisions)


# --- ingestion audits -----------------------------------------------------

def merge_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the clean events inserted because their id was new."""
    return ingest_audit.merge_new_events(_batch(spark, folder).clean)


def merge_new_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the quarantine fingerprints no earlier load held."""
    b = _batch(spark, folder)
    return ingest_audit.merge_new_rejects(b.labelled, b.quarantine)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit.quarantine_summary(_batch(spark, folder).labelled)


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit.conflicting_redeliveries(_batch(spark, folder).raw)


def ids_in_clean_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return ingest_audit.ids_in_clean_and_quarantine(b.clean, b.quarantine)


def duplicate_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit.duplicate_delivery_rate(_batch(spark, folder).raw)


def late_arrivals_by_load(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit.late_arrivals_by_load(_batch(spark, folder).labelled)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return ingest_audit.load_audit(b.labelled, b.clean, ingest_audit.merge_new_rejects(b.labelled, b.quarantine))


def load_order_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return ingest_audit.load_order_sensitivity(b.clean, b.clean_one_batch)


def dedup_channel_overrides(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    labelled = b.labelled.withColumn("channel_priority", channel_priority("channel", b.config.channel_priority))
    return ingest_audit.dedup_channel_overrides(labelled)


def unknown_positions_report(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return ingest_audit.unknown_positions_report(b.labelled, b.baseline)


def positions_touched_by_load(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_audit.positions_touched_by_load(_batch(spark, folder).clean)


def raw_row_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage of every raw delivery and the kept event's final outcome."""
    b = _batch(spark, folder)
    b.labelled = materialize(b.labelled.withColumn("_rid", F.monotonically_increasing_id()), f"{b.scratch}/raw_ids")
    return ingest_audit.raw_row_outcome(b.labelled, b.resolved("event_id", "_load_id", "_rid"))


# --- sales and contention -------------------------------------------------

def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_selling_products(_batch(spark, folder).ledger)


def top_rejected_positions(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return sales.top_rejected_positions(b.ledger, b.collisions)


def store_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_fill_rate(_batch(spark, folder).ledger)


def sell_through_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sell_through_by_position(_batch(spark, folder).inventory)


def channel_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return sales.channel_win_rate(b.outcomes, b.collisions)


def collision_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return sales.collision_rate_by_store(b.outcomes, b.collisions)


def collision_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.collision_pattern_counts(_batch(spark, folder).collisions)


def lost_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.lost_sales_by_day(_batch(spark, folder).ledger)


def hourly_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_sales_by_channel(_batch(spark, folder).ledger)


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_demand_profile(_batch(spark, folder).ledger)


def channel_mix_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.channel_mix_by_store_day(_batch(spark, folder).ledger)


def idle_stock_positions(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return sales.idle_stock_positions(b.inventory, b.velocity, b.ledger)


def peak_windows(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return sales.peak_windows(collisions_op.sale_windows(b.ledger, b.config))


def restock_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.restock_summary(_batch(spark, folder).ledger)


# --- stock through time ---------------------------------------------------

# The reporting period of the delivered event tables (UTC): events fall in
# [2025-06-02 00:00, 2025-06-16 00:00).
PERIOD_START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)
# The instant of the point-in-time stock report.
STOCK_AS_OF_INSTANT = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def stock_as_of(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return timeline.stock_as_of(b.ledger, b.baseline, STOCK_AS_OF_INSTANT)


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return timeline.stockout_periods(b.ledger, b.baseline, f"{b.scratch}/stockout_slices")


def stock_movement_daily(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return timeline.stock_movement_daily(
        b.ledger, b.baseline, PERIOD_START.date(), (PERIOD_END - dt.timedelta(days=1)).date()
    )


def rolling_velocity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.rolling_velocity_hourly(
        _batch(spark, folder).ledger, PERIOD_START + dt.timedelta(hours=1), PERIOD_END
    )


def _alert_history(b: InventoryBatch) -> DataFrame:
    return timeline.alert_history_daily(
        b.ledger, b.baseline, PERIOD_START + dt.timedelta(days=1), PERIOD_END, b.config
    )


def alert_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _alert_history(_batch(spark, folder))


def alert_level_trend(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.alert_level_trend(_alert_history(_batch(spark, folder)))


# --- sketches -------------------------------------------------------------

HEAVY_POSITION_SHARE = 0.005


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.ingest_lag_quantiles(_batch(spark, folder).clean)


def approx_distinct_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products_by_store(_batch(spark, folder).ledger)


def approx_top_positions(spark: SparkSession, folder: str) -> DataFrame:
    valid = _batch(spark, folder).labelled.filter(F.col("reject_reason").isNull())
    return sketches.heavy_positions(valid, HEAVY_POSITION_SHARE)


# --- ledger audit ---------------------------------------------------------

def ledger_continuity_audit(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return audit.ledger_continuity_audit(b.ledger, b.baseline, f"{b.scratch}/ledger_slices")


# --- market files ---------------------------------------------------------

def external_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse market price files into the market reference table (replaced)."""
    b = _batch(spark, folder)
    return market.ingest_market_files(b.market_lines, table_root(spark, folder, "market_reference"))


def market_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return market.reject_market_lines(_batch(spark, folder).market_lines)


def market_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return market.price_summary(market.parse_market_lines(b.market_lines))


def stock_value_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's current stock at the latest observed market price of each product."""
    b = _batch(spark, folder)
    return market.stock_value_by_store(b.inventory, market.parse_market_lines(b.market_lines))


# --- planning -------------------------------------------------------------

def opening_stock_needed(spark: SparkSession, folder: str) -> DataFrame:
    """The opening stock with which each position would have served every sale."""
    b = _batch(spark, folder)
    return planning.opening_stock_needed(b.clean, b.baseline, f"{b.scratch}/movement_slices")


def alert_rounding_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Exact stock-out alerts beside those from a velocity rounded to six places."""
    b = _batch(spark, folder)
    return planning.alert_rounding_comparison(b.inventory, b.velocity)


def store_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of spare units to stores that are about to run out of them."""
    b = _batch(spark, folder)
    return planning.transfer_plan(b.inventory, b.velocity)
