"""Column expressions shared by the operators.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none calls into Python per row.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfledger.config import (
    EVENT_TYPES,
    REJECT_REASONS,
    SOURCE_BY_CHANNEL,
    UNKNOWN_CHANNEL_PRIORITY,
    UNKNOWN_SOURCE,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_priority(channel: str | Column, priority: Mapping[str, int]) -> Column:
    """Priority of a channel (lower wins); unknown or null channels get 99."""
    c = col(channel)
    expr = None
    for name, rank in priority.items():
        expr = F.when(c == F.lit(name), F.lit(rank)) if expr is None else expr.when(c == F.lit(name), F.lit(rank))
    return expr.otherwise(F.lit(UNKNOWN_CHANNEL_PRIORITY)).cast("int")


def source_for_channel(channel: str | Column) -> Column:
    """Lineage source name of a channel; anything unrecognised is 'unknown'."""
    c = col(channel)
    expr = None
    for name, source in SOURCE_BY_CHANNEL.items():
        expr = F.when(c == F.lit(name), F.lit(source)) if expr is None else expr.when(c == F.lit(name), F.lit(source))
    return expr.otherwise(F.lit(UNKNOWN_SOURCE))


def reject_reason(position_known: str | Column, priority: Mapping[str, int]) -> Column:
    """The first validation rule a raw row fails, or null for a valid row.

    Matching is exact: case, spaces and Unicode form all count, so ``pos`` and
    ``" POS"`` are invalid channels. ``position_known`` must be true only when
    the row's (store_id, product_id) exists in the baseline.
    """
    null_id, bad_channel, bad_type, bad_qty, null_time, unknown_pos = REJECT_REASONS
    channel = F.col("channel")
    event_type = F.col("event_type")
    quantity = F.col("quantity")
    return (
        F.when(F.col("event_id").isNull(), F.lit(null_id))
        .when(channel.isNull() | ~channel.isin(*priority.keys()), F.lit(bad_channel))
        .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), F.lit(bad_type))
        .when(quantity.isNull() | (quantity <= 0), F.lit(bad_qty))
        .when(F.col("event_time").isNull(), F.lit(null_time))
        .when(~F.coalesce(col(position_known), F.lit(False)), F.lit(unknown_pos))
    )


def reject_reason_rank(reason: str | Column) -> Column:
    """Position of a reject reason in rule order (1-based)."""
    c = col(reason)
    expr = None
    for i, name in enumerate(REJECT_REASONS, start=1):
        expr = F.when(c == F.lit(name), F.lit(i)) if expr is None else expr.when(c == F.lit(name), F.lit(i))
    return expr


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch.

    Integer arithmetic on microseconds keeps windows half-open and exact
    (events at :09 and :10 fall in different 10-second windows) and does not
    depend on the session time zone.
    """
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_time(ts, 3600)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def fingerprint_hash(columns: Iterable[str]) -> Column:
    """64-bit hash of a tuple of columns that tells nulls apart.

    ``xxhash64`` skips null inputs, so ('a', null) and (null, 'a') would hash
    alike; hashing each column's null flag as well keeps them distinct.
    """
    cols = list(columns)
    parts = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
    return F.xxhash64(*parts)


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int, precision: int = 24) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` decimals.

    Works in exact integer arithmetic, so no intermediate rounding can push a
    value across a half boundary. Null when the denominator is 0 or null.
    """
    num = col(numerator).cast("decimal(38,0)")
    den = col(denominator).cast("decimal(38,0)")
    scale = F.lit(10 ** places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    magnitude = F.floor((F.abs(num) * scale * two + F.abs(den)) / (two * F.abs(den)))
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / scale
    return F.when(den != 0, value.cast(f"decimal({precision},{places})"))


def channel_bit(channel: str | Column, priority: Mapping[str, int]) -> Column:
    """One bit per known channel, in priority order (first channel = bit 0)."""
    c = col(channel)
    ordered = sorted(priority, key=lambda k: (priority[k], k))
    expr = None
    for i, name in enumerate(ordered):
        expr = F.when(c == F.lit(name), F.lit(1 << i)) if expr is None else expr.when(c == F.lit(name), F.lit(1 << i))
    return expr.otherwise(F.lit(0))


def channel_list(mask: str | Column, priority: Mapping[str, int]) -> Column:
    """Comma-joined channel names of a bit mask, in priority order; '' if empty."""
    m = col(mask)
    ordered = sorted(priority, key=lambda k: (priority[k], k))
    names = [F.when((m.bitwiseAND(F.lit(1 << i))) != 0, F.lit(name)) for i, name in enumerate(ordered)]
    return F.concat_ws(",", *names)


def run_time(now=None) -> Column:
    """Audit timestamp: the given instant, or the query's current time."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")
