"""Keyed merge patterns over plain Parquet tables.

Three patterns cover every table update of the pipeline:

* insert-only: add source rows whose key the target lacks (baseline seeding,
  cross-load event dedup, quarantine);
* update-if-changed: overwrite chosen columns where any differs null-safely,
  touching an audit column only on those rows (ledger restatement);
* full sync: insert new keys, update changed rows, delete vanished keys and
  keep untouched rows as they were (collision log).

Each returns DataFrames; callers write them to a new folder, so a failed run
never leaves a half-merged table behind.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def insert_only(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (the rows to insert).

    Keys match exactly; a null key never matches, as in SQL.
    """
    k = _keys(keys)
    return source.join(target.select(*k), k, "left_anti")


def insert_only_null_safe(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`insert_only`, but null key parts match null."""
    k = list(keys)
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in k])
    cond = None
    for c in k:
        part = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        cond = part if cond is None else cond & part
    return source.join(t, cond, "left_anti")


def changed(a: Sequence[F.Column], b: Sequence[F.Column]) -> F.Column:
    """True when any pair differs, comparing null-safely."""
    cond = F.lit(False)
    for x, y in zip(a, b):
        cond = cond | ~x.eqNullSafe(y)
    return cond


def update_if_changed(
    target: DataFrame,
    updates: DataFrame,
    keys: str | Sequence[str],
    compare: Sequence[str],
    stamp: str | None = None,
    stamp_value: F.Column | None = None,
    keep_old: bool = False,
) -> DataFrame:
    """The target with ``compare`` columns taken from ``updates`` where they
    differ. ``stamp`` is set to ``stamp_value`` only on changed rows; other
    rows keep every column, including their old stamp. Target rows without an
    update are kept unchanged. Returns the target's columns plus ``_changed``
    (and, with ``keep_old``, the previous values as ``_old_<column>``).
    """
    k = _keys(keys)
    u = updates.select(*k, *[F.col(c).alias(f"_new_{c}") for c in compare], F.lit(True).alias("_has_update"))
    joined = target.join(u, k, "left")
    has = F.coalesce(F.col("_has_update"), F.lit(False))
    diff = has & changed([F.col(c) for c in compare], [F.col(f"_new_{c}") for c in compare])
    out = []
    for c in target.columns:
        if c in compare:
            out.append(F.when(diff, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif stamp is not None and c == stamp:
            out.append(F.when(diff, stamp_value).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    if keep_old:
        out += [F.col(c).alias(f"_old_{c}") for c in compare]
    return joined.select(*out, diff.alias("_changed"))


def full_sync(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    compare: Sequence[str],
) -> DataFrame:
    """Sync ``target`` to ``source`` by key.

    Returns one row per key in either side with ``_action`` insert, update,
    delete or keep, and the columns of the row that the synced table holds
    (null columns for delete). Unchanged rows keep the target's values,
    including audit columns not in ``compare``.
    """
    k = _keys(keys)
    cols = [c for c in source.columns if c not in k]
    t = target.select(*k, *[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_in_old"))
    s = source.select(*k, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = t.join(s, k, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    diff = changed([F.col(f"_old_{c}") for c in compare], [F.col(f"_new_{c}") for c in compare])
    action = (
        F.when(in_new & ~in_old, F.lit("insert"))
        .when(in_old & ~in_new, F.lit("delete"))
        .when(diff, F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    take_new = action.isin("insert", "update")
    return joined.select(
        *k,
        *[
            F.when(take_new, F.col(f"_new_{c}"))
            .when(action == F.lit("keep"), F.col(f"_old_{c}"))
            .alias(c)
            for c in cols
        ],
        action.alias("_action"),
    )
