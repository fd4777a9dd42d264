"""Business parameters of the inventory engine.

Everything that a store operator might tune lives in one frozen dataclass so
that every operator receives the same settings and results stay reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Channel priority used to break ties between channels inside one collision
# window: store tills first, then the mobile app, then the web shop. Lower wins.
DEFAULT_CHANNEL_PRIORITY: Mapping[str, int] = MappingProxyType({"POS": 1, "APP": 2, "WEB": 3})

# Priority given to any channel outside the map (such rows never reach the
# clean table, because validation rejects them first).
UNKNOWN_CHANNEL_PRIORITY = 99

# Lineage source name stamped on raw rows by channel; anything else is "unknown".
SOURCE_BY_CHANNEL: Mapping[str, str] = MappingProxyType(
    {"POS": "pos-terminals", "APP": "mobile-api", "WEB": "web-checkout"}
)
UNKNOWN_SOURCE = "unknown"

# Event types, resolution states, reject reasons (in rule order), collision
# types and alert levels (in severity order).
SALE = "SALE"
RESTOCK = "RESTOCK"
EVENT_TYPES = (SALE, RESTOCK)

PENDING = "PENDING"
ACCEPTED = "ACCEPTED"
REJECTED_NO_STOCK = "REJECTED_NO_STOCK"

REJECT_REASONS = (
    "NULL_EVENT_ID",
    "INVALID_CHANNEL",
    "INVALID_EVENT_TYPE",
    "INVALID_QUANTITY",
    "NULL_EVENT_TIME",
    "UNKNOWN_PRODUCT_STORE",
)

STOCK_COLLISION = "STOCK_COLLISION"
OVERSELL_ATTEMPT = "OVERSELL_ATTEMPT"

OUT_OF_STOCK = "OUT_OF_STOCK"
CRITICAL = "CRITICAL"
WARNING = "WARNING"
OK = "OK"
ALERT_LEVELS = (OUT_OF_STOCK, CRITICAL, WARNING, OK)


@dataclass(frozen=True)
class InventoryConfig:
    """Tunable parameters of validation, allocation and alerting.

    collision_window_seconds: width of the epoch-aligned window inside which
        sales compete by channel priority.
    velocity_hours: look-back of the sales-velocity measure.
    critical_hours / warning_hours: stock-out horizons of the alert levels.
    broadcast_max_rows: largest dimension (baseline keys) that is broadcast;
        above it the join shuffles and adaptive execution handles skew.
    busy_position_rows: a position with more events than this is walked in
        parallel chunks of about ``chunk_rows`` events instead of one task.
    """

    channel_priority: Mapping[str, int] = field(default_factory=lambda: DEFAULT_CHANNEL_PRIORITY)
    collision_window_seconds: int = 10
    velocity_hours: int = 24
    critical_hours: int = 24
    warning_hours: int = 72
    broadcast_max_rows: int = 2_000_000
    busy_position_rows: int = 2_000_000
    chunk_rows: int = 500_000

    @property
    def channels_by_priority(self) -> tuple[str, ...]:
        return tuple(sorted(self.channel_priority, key=lambda c: (self.channel_priority[c], c)))


DEFAULT_CONFIG = InventoryConfig()
