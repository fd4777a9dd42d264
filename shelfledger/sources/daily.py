"""A table stored in one part per day, of which a new version writes only some.

    <root>/v=3/day=2024-05-01/   rows of that day, written by version 3
    <root>/parts/v=3/            for every day, the version that wrote it last

A version counts from the moment its list of parts is there, so readers see the
table as it was before or after a change, never in between. A version that is
written again after a failure replaces its own files only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.sources.tables import remove_folders, write_table

PARTS = "day date, version long"


@dataclass(frozen=True)
class DailyTable:
    spark: SparkSession
    root: str
    schema: T.StructType

    def parts(self, version: int) -> dict[dt.date, int]:
        """The version that holds each day; none before the first version."""
        if version <= 0:
            return {}
        rows = self.spark.read.schema(PARTS).parquet(f"{self.root}/parts/v={version}").collect()
        return {row["day"]: row["version"] for row in rows}

    def read(self, version: int, first: dt.date | None = None, only: Iterable[dt.date] | None = None) -> DataFrame:
        """The table as of ``version``: all days, those from ``first`` on, or ``only`` some."""
        days = self.parts(version)
        chosen = [day for day in days if (first is None or day >= first) and (only is None or day in set(only))]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/v={days[day]}/day={day}" for day in chosen])

    def write(self, version: int, rows: DataFrame, day: F.Column, replaced: Iterable[dt.date] = ()) -> list[dt.date]:
        """Write version ``version``: the days of ``rows`` anew, all others as in the version before.

        A day in ``replaced`` without rows is dropped. Returns the days written.
        """
        target = f"{self.root}/v={version}"
        write_table(rows.select(*self.schema.names, day.alias("day")), target, partition_by=("day",))
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("day", T.DateType())])).parquet(target)
        days = [row["day"] for row in written.select("day").distinct().collect()]
        kept = {d: v for d, v in self.parts(version - 1).items() if d not in set(replaced)}
        parts = kept | dict.fromkeys(days, version)
        self.spark.createDataFrame(sorted(parts.items()), PARTS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/parts/v={version}")
        return days

    def expire(self, old: Iterable[int], own: Iterable[int]) -> None:
        """Delete the versions ``old``, but for days that a remaining version reads.

        ``own`` are all versions written in this run; only their files are deleted.
        """
        old, own = set(old), set(own)
        if not old:
            return
        parts = self.spark.read.schema(f"{PARTS}, v long").parquet(f"{self.root}/parts").collect()
        needed = {(row["version"], row["day"]) for row in parts if row["v"] not in old}
        unused = {(row["version"], row["day"]) for row in parts if row["v"] in old and row["version"] in own} - needed
        lists = [f"{self.root}/parts/v={version}" for version in sorted(old)]
        remove_folders(self.spark, lists + [f"{self.root}/v={version}/day={day}" for version, day in sorted(unused)])
