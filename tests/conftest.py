"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="shelfledger-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="shelfledger-case-")


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(value, "isoformat") and hasattr(value, "year"):
        ts = pd.Timestamp(value)
        return _normal(ts)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bool,)):
        return bool(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def normalized_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_normal(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df, columns):
    pdf = df.select(*columns).toPandas()
    return normalized_rows(pdf, columns)


def duckdb_rows(sql: str, folder: str, columns):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("inventory_events_raw", "inventory_baseline", "baseline_seed", "market_price_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    pdf = con.execute(sql).fetchdf()
    return normalized_rows(pdf, columns)
