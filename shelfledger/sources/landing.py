"""The raw landing table: typed, append-only, no checks and no dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.columns import run_time, source_for_channel
from shelfledger.schemas import RAW_COLUMNS, RAW_SCHEMA
from shelfledger.sources.tables import write_table


def stamp_lineage(rows: DataFrame, now=None, source: str | None = None) -> DataFrame:
    """Fill missing lineage: ``_source`` from the channel (or a constant) and
    ``_ingested_at`` with the append time. Present values are kept."""
    src = F.lit(source) if source is not None else source_for_channel("channel")
    return rows.withColumns({
        "_source": F.coalesce(F.col("_source"), src),
        "_ingested_at": F.coalesce(F.col("_ingested_at"), run_time(now)),
    })


def to_landing_schema(rows: DataFrame) -> DataFrame:
    """Cast delivered rows to the fixed ten-column landing schema.

    Columns the delivery lacks arrive as typed nulls.
    """
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ])


def append_to_landing(rows: DataFrame, landing_path: str, now=None) -> None:
    """Append one delivery to the landing table as delivered.

    Repeated and invalid rows are kept; quality checks happen downstream so
    that the landing table is a faithful record of what arrived.
    """
    typed = stamp_lineage(to_landing_schema(rows), now=now).select(*RAW_COLUMNS)
    write_table(typed, landing_path, mode="append")


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(landing_path)
