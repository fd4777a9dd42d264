"""External market price files: ';'-separated text with decimal commas.

The files arrive as (file_name, line_no, line) rows. Values are read as text
and converted explicitly: Spark's CSV reader would read ``1,5`` as 15 or as
null depending on the target type, so decimal commas are translated before a
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.columns import run_time
from shelfledger.sources.tables import replace_table

MARKET_SOURCE = "market_reference"

# Expected header fields of a market price file, in file order.
MARKET_FIELDS = ("region", "product_ref", "competitor", "price", "promo_price", "observed_on", "units_seen")
DECIMAL_FIELDS = ("price", "promo_price")
INTEGER_FIELDS = ("units_seen",)

BYTE_ORDER_MARK = "\ufeff"

# A decimal number written with an optional minus and a decimal comma.
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _split(line) -> F.Column:
    return F.split(line, ";", -1)


def _headers(lines: DataFrame) -> DataFrame:
    """Each file's header fields, byte order mark dropped, names as written."""
    header_line = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    return lines.filter(F.col("line_no") == 1).select(
        F.col("file_name"), _split(header_line).alias("_header")
    )


def _body(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, joined with their file's header."""
    body = lines.filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    return body.join(_headers(lines), "file_name", "left")


def _field(name: str) -> F.Column:
    """The text of field ``name`` by its header position; null when missing or empty."""
    idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
    value = F.when(
        (idx > 0) & (idx <= F.size(F.col("_fields"))),
        F.element_at(F.col("_fields"), F.greatest(idx, F.lit(1))),
    )
    return F.when(value != "", value)


def parse_market_lines(lines: DataFrame, doi: str | None = None, now=None) -> DataFrame:
    """Typed market price rows with lineage, one per non-blank data line.

    Repeated lines give repeated rows. Missing trailing fields and empty
    fields are null, and so are prices in any form but digits with a decimal
    comma; texts stay untrimmed.
    """
    body = _body(lines).withColumn("_fields", _split(F.col("line")))
    text = {name: _field(name) for name in MARKET_FIELDS}
    typed = {}
    for name in MARKET_FIELDS:
        if name in DECIMAL_FIELDS:
            number = F.when(text[name].rlike(DECIMAL_COMMA_PATTERN), F.translate(text[name], ",", "."))
            typed[name] = number.try_cast("double")
        elif name in INTEGER_FIELDS:
            typed[name] = text[name].try_cast("bigint")
        else:
            typed[name] = text[name]
    return body.select(
        *[typed[n].alias(n) for n in MARKET_FIELDS],
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line_no"),
        F.lit(MARKET_SOURCE).alias("_source"),
        F.lit(doi).cast("string").alias("_doi"),
        run_time(now).alias("_ingested_at"),
    )


def reject_market_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read cleanly, with the first failing check.

    FIELD_COUNT: the field count differs from the header's. BAD_NUMBER: a
    price is not digits with an optional minus and decimal comma, or
    units_seen is not digits.
    """
    body = _body(lines).withColumn("_fields", _split(F.col("line")))
    bad_decimal = None
    for name in DECIMAL_FIELDS:
        v = _field(name)
        cond = v.isNotNull() & ~v.rlike(DECIMAL_COMMA_PATTERN)
        bad_decimal = cond if bad_decimal is None else (bad_decimal | cond)
    bad_integer = None
    for name in INTEGER_FIELDS:
        v = _field(name)
        cond = v.isNotNull() & ~v.rlike(DIGITS_PATTERN)
        bad_integer = cond if bad_integer is None else (bad_integer | cond)
    reason = (
        F.when(F.size("_fields") != F.size("_header"), F.lit("FIELD_COUNT"))
        .when(F.coalesce(bad_decimal | bad_integer, F.lit(False)), F.lit("BAD_NUMBER"))
    )
    return (
        body.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def ingest_market_files(lines: DataFrame, target_path: str, doi: str | None = None, now=None) -> DataFrame:
    """Parse market price lines and replace the market reference table."""
    return replace_table(parse_market_lines(lines, doi=doi, now=now), target_path)


def _product_code(column: str) -> F.Column:
    """A product code upper-cased, without surrounding white space."""
    return F.upper(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def stock_value_by_store(inventory: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each store's stock at the latest observed market price of each product.

    The row observed last counts, then the one of the last file and line.
    Products without a price add to ``units_in_stock`` only.
    """
    priced = parsed.filter("price is not null and product_ref is not null and observed_on is not null")
    latest = priced.groupBy(_product_code("product_ref").alias("code")).agg(
        F.max(F.struct("observed_on", "_file", "_line_no", "price"))["price"].alias("market_price")
    )
    stock = inventory.withColumn("code", _product_code("product_id")).join(latest, "code", "left")
    valued = F.when(F.col("market_price").isNotNull(), F.col("current_stock"))
    return stock.groupBy("store_id").agg(
        F.sum("current_stock").alias("units_in_stock"),
        F.coalesce(F.sum(valued), F.lit(0)).cast("bigint").alias("units_valued"),
        F.coalesce(F.sum(valued * F.col("market_price")), F.lit(0.0)).alias("stock_value"),
    )


def price_summary(parsed: DataFrame) -> DataFrame:
    """Observed prices per product and competitor.

    Product codes compare upper-cased with surrounding white space removed;
    competitors compare exactly. Rows without a price or product are skipped.
    """
    rows = parsed.filter(F.col("price").isNotNull() & F.col("product_ref").isNotNull())
    return rows.groupBy(_product_code("product_ref").alias("product_ref"), F.col("competitor")).agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.max("observed_on").alias("last_observed_on"),
    )
