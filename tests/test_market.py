"""Market price files: decimal commas, byte order marks, blank and short lines.

The file names, regions and competitors below are made up for the tests.
"""

from __future__ import annotations

from shelfledger.sources import market

HEADER = "region;product_ref;competitor;price;promo_price;observed_on;units_seen"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_decimal_commas_and_missing_fields(spark):
    df = lines(spark, [
        ("a.csv", 1, "\ufeff" + HEADER),
        ("a.csv", 2, "Norte;p00042 ;Shop;35,45;;2025-06-03;12"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "Sur;P00042;Shop;59;30,5;2025-06-04"),
        ("a.csv", 5, "sin datos;;"),
        ("a.csv", 6, "Sur;P00042;Shop;59;30,5;2025-06-04"),
    ])
    rows = {r["_line_no"]: r for r in market.parse_market_lines(df, doi="made-up-doi").collect()}
    assert sorted(rows) == [2, 4, 5, 6]
    assert rows[2]["price"] == 35.45 and rows[2]["promo_price"] is None and rows[2]["units_seen"] == 12
    assert rows[2]["product_ref"] == "p00042 "
    assert rows[4]["price"] == 59.0 and rows[4]["promo_price"] == 30.5 and rows[4]["units_seen"] is None
    assert rows[5]["region"] == "sin datos" and rows[5]["price"] is None
    assert rows[2]["_source"] == "market_reference" and rows[2]["_doi"] == "made-up-doi"


def test_rejected_lines(spark):
    df = lines(spark, [
        ("b.csv", 1, HEADER),
        ("b.csv", 2, "sin datos;;"),
        ("b.csv", 3, "Norte;P1;Shop;12.5;;2025-06-03;1"),
        ("b.csv", 4, "Norte;P1;Shop;-12,5;;2025-06-03;x"),
        ("b.csv", 5, "Norte;P1;Shop;12,5;;2025-06-03;7"),
        ("b.csv", 6, "   "),
    ])
    got = {r["line_no"]: r["reason"] for r in market.reject_market_lines(df).collect()}
    assert got == {2: "FIELD_COUNT", 3: "BAD_NUMBER", 4: "BAD_NUMBER"}


def test_price_summary_normalises_product_codes(spark):
    df = lines(spark, [
        ("c.csv", 1, HEADER),
        ("c.csv", 2, "Norte;p00042 ;Shop;10,0;;2025-06-03;1"),
        ("c.csv", 3, "Norte;P00042;Shop;20,0;;2025-06-05;1"),
        ("c.csv", 4, "Norte;P00042;Other;5;;2025-06-01;1"),
        ("c.csv", 5, "Norte;P00042;Shop;;;2025-06-09;1"),
    ])
    summary = {(r["product_ref"], r["competitor"]): r for r in market.price_summary(market.parse_market_lines(df)).collect()}
    shop = summary[("P00042", "Shop")]
    assert (shop["observations"], shop["min_price"], shop["max_price"], shop["avg_price"]) == (2, 10.0, 20.0, 15.0)
    assert shop["last_observed_on"] == "2025-06-05"
    assert summary[("P00042", "Other")]["observations"] == 1


def test_stock_is_valued_at_the_latest_price(spark):
    prices = market.parse_market_lines(lines(spark, [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, "Norte;mug ;Shop;2,5;;2025-06-03;1"),
        ("a.csv", 3, "Sur;MUG;Shop;9;;2025-06-01;1"),
        ("a.csv", 4, "Sur;MUG;Shop;;4;2025-06-09;1"),
        ("a.csv", 4, "Sur;MUG;Shop;;4;2025-06-09;1"),
        ("a.csv", 5, "Sur;LAMP;Shop;7.5;;2025-06-09;1"),
    ]))
    stock = [("N1", "MUG", 4), ("N1", "LAMP", 6), ("N2", "LAMP", 1)]
    inventory = spark.createDataFrame(stock, "store_id string, product_id string, current_stock bigint")
    rows = {tuple(r) for r in market.stock_value_by_store(inventory, prices).collect()}
    assert rows == {("N1", 10, 4, 10.0), ("N2", 1, 0, 0.0)}
