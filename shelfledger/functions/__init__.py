"""Reusable column expressions (all JVM-side built-ins)."""

from shelfledger.functions.columns import (
    channel_bit,
    channel_list,
    channel_priority,
    fingerprint_hash,
    floor_time,
    ratio_half_up,
    reject_reason,
    reject_reason_rank,
    run_time,
    source_for_channel,
    utc_day,
    utc_hour,
    utc_hour_of_day,
)

__all__ = [
    "channel_bit",
    "channel_list",
    "channel_priority",
    "fingerprint_hash",
    "floor_time",
    "ratio_half_up",
    "reject_reason",
    "reject_reason_rank",
    "run_time",
    "source_for_channel",
    "utc_day",
    "utc_hour",
    "utc_hour_of_day",
]
