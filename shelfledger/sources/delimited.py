"""Folders of ';'-separated text files whose columns and types aren't known beforehand.

Each file names its columns in its first line; files are united by column name. A
type is inferred from all values of a column at once, or given. Numbers may have a
decimal comma, which Spark's own reader would take for text.

Defined results: a byte order mark is dropped; blank lines are skipped; fields are
taken untrimmed, those beyond the header are left out, and empty or missing ones are
null; of a name that a header repeats, the first column counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.columns import run_time
from shelfledger.sources.tables import materialize, replace_table, scratch_folder

WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_COMMA = r"^-?[0-9]+(,[0-9]+)?$"
LINEAGE = ("_source", "_dataset_id", "_ingested_at")


def read_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line of all files below ``folder``: ``names, fields``."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("nth"))
    lines = lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), F.rtrim("value", F.lit("\r")).alias("line"))
    # Written once, so that both uses see every line at the same place.
    lines = materialize(lines, scratch_folder(spark, "delimited-lines"))
    headers = lines.groupBy("file").agg(F.min_by("line", "place").alias("header"), F.min("place").alias("first"))
    names = F.split(F.regexp_replace("header", "^\ufeff", ""), ";", -1)
    rows = lines.join(headers.select("file", "first", names.alias("names")), "file").filter("place != first")
    return rows.filter(F.col("line").rlike(r"\S")).select("names", F.split("line", ";", -1).alias("fields"))


def field(name: str) -> Column:
    """The text of a column in a row of ``read_fields``."""
    value = F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    return F.when(F.array_contains("names", name) & (value != ""), value)


def as_type(text: Column, kind: str) -> Column:
    """The text as ``kind``; null if it doesn't fit."""
    if kind == "string":
        return text
    if kind in ("double", "float") or kind.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_COMMA), F.translate(text, ",", ".")).try_cast(kind)
    if kind in ("bigint", "int", "smallint", "tinyint"):
        return F.when(text.rlike(WHOLE_NUMBER), text).try_cast(kind)
    return text.try_cast(kind)


def column_names(rows: DataFrame) -> list[str]:
    """All column names in any header, in code point order."""
    return [row["name"] for row in rows.select("names").distinct().select(F.explode("names").alias("name")).distinct().orderBy("name").collect()]


def inferred_types(rows: DataFrame, names: list[str]) -> dict[str, str]:
    """``bigint``, ``double`` or ``string`` per column, from one pass over all values."""
    filled = [F.count(field(name)) for name in names]
    fitting = [F.count(as_type(field(name), kind)) for kind in ("bigint", "double") for name in names]
    counts = list(rows.agg(*[count.alias(f"c{i}") for i, count in enumerate([*filled, *fitting])]).first() or ())
    types = {}
    for i, name in enumerate(names):
        values, whole, decimal = counts[i], counts[i + len(names)], counts[i + 2 * len(names)]
        types[name] = "string" if not values else "bigint" if whole == values else "double" if decimal == values else "string"
    return types


def ingest_folder(
    spark: SparkSession, folder: str, target: str, source: str, dataset_id: str | None = None,
    types: Mapping[str, str] | None = None, now=None,
) -> DataFrame:
    """Make the files below ``folder`` the content of the table at ``target``, and return it.

    ``types`` gives columns and their types; left out, both come from the files.
    ``table.limit(10)`` is a preview.
    """
    rows = read_fields(spark, folder)
    types = dict(types) if types is not None else inferred_types(rows, column_names(rows))
    lineage = (F.lit(source), F.lit(dataset_id).cast("string"), run_time(now))
    typed = [as_type(field(name), kind).alias(name) for name, kind in types.items()]
    return replace_table(rows.select(*typed, *[value.alias(name) for name, value in zip(LINEAGE, lineage, strict=True)]), target)


def column_report(table: DataFrame) -> DataFrame:
    """Per column: ``column_name, column_type, filled_rows, null_rows, value_sum``
    (of numbers; null for other types)."""
    columns = [(name, kind) for name, kind in table.dtypes if name not in LINEAGE]
    if not columns:
        return table.sparkSession.createDataFrame([], "column_name string, column_type string, filled_rows long, null_rows long, value_sum double")

    def described(name: str, kind: str) -> Column:
        value = F.col(f"`{name.replace('`', '``')}`")
        number = kind in ("bigint", "int", "smallint", "tinyint", "double", "float") or kind.startswith("decimal")
        total = F.sum(value.cast("double")) if number else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"), F.count(value).alias("filled_rows"),
            (F.count("*") - F.count(value)).alias("null_rows"), total.alias("value_sum"),
        )

    return table.agg(F.array(*[described(name, kind) for name, kind in columns]).alias("columns")).selectExpr("inline(columns)")
