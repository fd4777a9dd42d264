"""Stock and demand through time, read from the resolved ledger.

Point-in-time stock uses the allocation order: for an instant T on a
window boundary, the events before T are whole windows, so the stock at T is
the ``stock_after`` of the greatest event (by allocation order) before T.
That is a ``max`` over a struct -- an aggregate, not a window -- so a busy
position combines partially like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.config import ACCEPTED, DEFAULT_CONFIG, REJECTED_NO_STOCK, RESTOCK, SALE, InventoryConfig
from shelfledger.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, ratio_half_up, utc_day
from shelfledger.operators.marts import alert_level
from shelfledger.operators.ordered import running_sum
from shelfledger.operators.sales import fold_key

UTC = dt.timezone.utc


def _micros(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=UTC)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _ts(micros: int) -> F.Column:
    return F.timestamp_micros(F.lit(micros))


def _qty():
    return F.col("quantity").cast("bigint")


def _zero():
    return F.lit(0).cast("bigint")


def stock_as_of(ledger: DataFrame, baseline: DataFrame, instant: dt.datetime) -> DataFrame:
    """Stock on hand per baseline position at ``instant``, from the final
    restated ledger. Events at or after the instant do not count."""
    before = ledger.filter(F.col("event_time") < _ts(_micros(instant)))
    per_pos = before.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events_before"),
        F.max(F.struct(fold_key().alias("k"), F.col("stock_after").alias("s"))).alias("_last"),
    )
    return baseline.select("store_id", "product_id", "initial_stock").join(
        per_pos, ["store_id", "product_id"], "left"
    ).select(
        "store_id", "product_id",
        F.coalesce("events_before", _zero()).alias("events_before"),
        F.coalesce(F.col("_last.s"), F.col("initial_stock").cast("bigint")).alias("stock_at"),
    )


def _day_grid(baseline: DataFrame, first_day: dt.date, days: int, extra=()) -> DataFrame:
    """Every baseline position times ``days`` consecutive UTC days."""
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    return baseline.select(
        "store_id", "product_id", *extra, F.explode(offsets).alias("_offset")
    ).withColumn("day", F.date_add(F.lit(first_day), F.col("_offset"))).drop("_offset")


def stock_movement_daily(
    ledger: DataFrame, baseline: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Daily roll-forward per position over UTC days of window_start, days
    without events included: opening, restocked, sold, refused, closing."""
    days = (last_day - first_day).days + 1
    acc = F.col("resolution_status") == F.lit(ACCEPTED)
    per_day = ledger.withColumn("day", utc_day("window_start")).groupBy("store_id", "product_id", "day").agg(
        F.sum(F.when(acc & (F.col("event_type") == F.lit(RESTOCK)), _qty()).otherwise(_zero())).alias("restocked"),
        F.sum(F.when(acc & (F.col("event_type") == F.lit(SALE)), _qty()).otherwise(_zero())).alias("sold"),
        F.sum(
            F.when(F.col("resolution_status") == F.lit(REJECTED_NO_STOCK), _qty()).otherwise(_zero())
        ).alias("refused"),
    )
    grid = _day_grid(baseline, first_day, days, extra=("initial_stock",))
    joined = grid.join(per_day, ["store_id", "product_id", "day"], "left").select(
        "store_id", "product_id", "day", "initial_stock",
        F.coalesce("restocked", _zero()).alias("restocked"),
        F.coalesce("sold", _zero()).alias("sold"),
        F.coalesce("refused", _zero()).alias("refused"),
    )
    # One row per day in each position's window: a fixed, small partition.
    running = Window.partitionBy("store_id", "product_id").orderBy("day")
    net = F.col("restocked") - F.col("sold")
    closing = F.col("initial_stock").cast("bigint") + F.sum(net).over(
        running.rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumn("closing", closing).select(
        "store_id", "product_id", "day",
        (F.col("closing") - net).alias("opening"),
        "restocked", "sold", "refused", "closing",
    )


def rolling_velocity_hourly(
    ledger: DataFrame, first_hour_end: dt.datetime, last_hour_end: dt.datetime, hours: int = 24
) -> DataFrame:
    """Trailing ``hours`` accepted sale units per position at every hour end H
    in the range: units with event_time in (H - hours, H]."""
    sold = ledger.filter((F.col("event_type") == F.lit(SALE)) & (F.col("resolution_status") == F.lit(ACCEPTED)))
    micros = F.unix_micros("event_time")
    # The first hour end at or after the event; the event counts for it and
    # the next hours - 1 hour ends.
    first_end = micros + F.pmod(-micros, F.lit(MICROS_PER_HOUR))
    per_hour = sold.groupBy("store_id", "product_id", first_end.alias("_end")).agg(F.sum(_qty()).alias("_u"))
    spread = per_hour.select(
        "store_id", "product_id", "_u", "_end",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_k"),
    ).withColumn("_h", F.col("_end") + F.col("_k") * F.lit(MICROS_PER_HOUR))
    lo, hi = _micros(first_hour_end), _micros(last_hour_end)
    spread = spread.filter((F.col("_h") >= F.lit(lo)) & (F.col("_h") <= F.lit(hi)))
    totals = spread.groupBy("store_id", "product_id", "_h").agg(F.sum("_u").cast("bigint").alias("units_24h"))
    return totals.filter(F.col("units_24h") > 0).select(
        "store_id", "product_id",
        F.timestamp_micros("_h").alias("hour_end"),
        "units_24h",
        ratio_half_up(F.col("units_24h"), F.lit(hours), 3).alias("units_per_hour"),
    )


def alert_history_daily(
    ledger: DataFrame,
    baseline: DataFrame,
    first_midnight: dt.datetime,
    last_midnight: dt.datetime,
    config: InventoryConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The alert level every position would have shown at each UTC midnight
    D in the range, from the stock at D and accepted sale units in
    (D - look-back, D)."""
    lo = _micros(first_midnight)
    days = int((_micros(last_midnight) - lo) // MICROS_PER_DAY) + 1
    look_back = config.velocity_hours * MICROS_PER_HOUR
    micros = F.unix_micros("event_time")
    # Closing stock per UTC day (last event of the day in allocation order).
    closing = ledger.groupBy("store_id", "product_id", utc_day("event_time").alias("_day")).agg(
        F.max(F.struct(fold_key().alias("k"), F.col("stock_after").alias("s"))).alias("_last")
    ).select("store_id", "product_id", F.col("_day"), F.col("_last.s").alias("_closing"))
    # Accepted sales counted at each midnight D with D - look-back < t < D.
    sold = ledger.filter((F.col("event_type") == F.lit(SALE)) & (F.col("resolution_status") == F.lit(ACCEPTED)))
    t = F.col("_t")
    first_d = t - F.pmod(t, F.lit(MICROS_PER_DAY)) + F.lit(MICROS_PER_DAY)
    spans = (look_back + MICROS_PER_DAY - 1) // MICROS_PER_DAY
    per_d = sold.select(
        "store_id", "product_id", micros.alias("_t"), _qty().alias("_q"),
        F.explode(F.sequence(F.lit(0), F.lit(spans))).alias("_k"),
    ).withColumn("_d", first_d + F.col("_k") * F.lit(MICROS_PER_DAY)).filter(
        (F.col("_d") > F.col("_t")) & (F.col("_d") - F.lit(look_back) < F.col("_t"))
        & (F.col("_d") >= F.lit(lo)) & (F.col("_d") < F.lit(lo + days * MICROS_PER_DAY))
    ).groupBy("store_id", "product_id", "_d").agg(F.sum("_q").cast("bigint").alias("_units"))

    grid = baseline.select(
        "store_id", "product_id", "initial_stock", "min_stock",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_i"),
    ).withColumn("_d", F.lit(lo) + F.col("_i") * F.lit(MICROS_PER_DAY)).withColumn(
        "_day", F.date_add(utc_day(F.timestamp_micros(F.lit(lo))), F.col("_i") - 1)
    )
    with_close = grid.join(closing, ["store_id", "product_id", "_day"], "left")
    # One row per midnight in each position's window: a fixed, small partition.
    carry = Window.partitionBy("store_id", "product_id").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    prior = closing.filter(F.col("_day") < F.date_sub(utc_day(F.timestamp_micros(F.lit(lo))), 1)).groupBy(
        "store_id", "product_id"
    ).agg(F.max(F.struct("_day", "_closing")).alias("_p"))
    stock = F.coalesce(
        F.last("_closing", ignorenulls=True).over(carry),
        F.col("_p._closing"),
        F.col("initial_stock").cast("bigint"),
    )
    rows = with_close.join(prior, ["store_id", "product_id"], "left").withColumn("stock", stock)
    rows = rows.join(per_d, ["store_id", "product_id", "_d"], "left").withColumn(
        "units_24h", F.coalesce("_units", _zero())
    )
    return rows.select(
        "store_id", "product_id",
        F.timestamp_micros("_d").alias("as_of"),
        "stock", "units_24h",
        alert_level(F.col("stock"), F.col("min_stock"), F.col("units_24h"), config).alias("alert_level"),
    )


def alert_level_trend(history: DataFrame) -> DataFrame:
    """Positions and stock per alert level at each instant of the history."""
    return history.groupBy("as_of", "alert_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("positions"),
        F.sum("stock").cast("bigint").alias("stock_total"),
    )


def stockout_periods(ledger: DataFrame, baseline: DataFrame, scratch: str, slices: int | None = None) -> DataFrame:
    """Intervals during which a position's stock sat at zero.

    A period starts at the window of an event that took stock from above 0
    to 0, or at the opening when initial stock is 0 (started_at null); it
    ends at the window of the next event leaving stock above 0 (null if
    still out). Refused sales in between are counted.

    Once stock is 0 it stays 0 until an event leaves it above 0, and it can
    only return to 0 through a new start, so numbering events by the count
    of starts so far (a prefix sum in allocation order) groups each period
    with the events after it; the period's refused sales are its events with
    stock_after 0 and its end is its first event with stock_after above 0.
    Everything after the prefix sum is an aggregate, and the prefix sum
    itself is computed per slice of a position (:func:`running_sum`).
    """
    keys = ["store_id", "product_id"]
    if slices is None:
        slices = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_start = (F.col("stock_before") > 0) & (F.col("stock_after") == 0)
    order = [
        F.col("window_start"),
        F.when(F.col("event_type") == F.lit(RESTOCK), F.lit(0)).otherwise(F.lit(1)),
        F.col("channel_priority"),
        F.col("event_time"),
        F.col("event_id"),
    ]
    numbered = running_sum(
        ledger.select(*keys, "window_start", "event_type", "channel_priority", "event_time", "event_id",
                      "resolution_status", "quantity", "stock_before", "stock_after"),
        keys, order, is_start.cast("bigint"), "_period", slices, scratch,
    )
    zero = F.col("stock_after") == 0
    refused = zero & (F.col("resolution_status") == F.lit(REJECTED_NO_STOCK))
    periods = numbered.groupBy(*keys, "_period").agg(
        F.min(F.when(is_start, F.col("window_start"))).alias("started_at"),
        F.min(F.when(F.col("stock_after") > 0, F.struct(fold_key().alias("k"), F.col("window_start").alias("w"))))
        .alias("_end"),
        F.count_if(refused).cast("bigint").alias("refused_sales"),
        F.sum(F.when(refused, _qty()).otherwise(_zero())).alias("refused_units"),
    )
    opens_empty = baseline.filter(F.col("initial_stock") == 0).select(*keys, F.lit(True).alias("_opens_empty"))
    periods = periods.join(opens_empty, keys, "left").filter(
        (F.col("_period") > 0) | F.coalesce(F.col("_opens_empty"), F.lit(False))
    )
    idle_empty = opens_empty.join(ledger.select(*keys).distinct(), keys, "left_anti").select(
        *keys,
        F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        _zero().alias("refused_sales"), _zero().alias("refused_units"),
    )
    return periods.select(
        *keys, "started_at", F.col("_end.w").alias("ended_at"), "refused_sales",
        F.col("refused_units").cast("bigint").alias("refused_units"),
    ).unionByName(idle_empty)
