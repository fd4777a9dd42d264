"""Files of unknown columns, with hand-worked types and values. All lines are made up."""

from __future__ import annotations

import pytest

from shelfledger.sources.delimited import column_report, ingest_folder


@pytest.fixture()
def files(tmp_path):
    (tmp_path / "in" / "north").mkdir(parents=True)
    first = "﻿ref;price;units;note\nA;1,50;3; x \n\n   \nB;-2;;\nB;-2;;\nC\nD;4;5;y;beyond"
    second = "units;code;price\n9223372036854775807;007;3\n-1;1e5;0,25\r\n"
    (tmp_path / "in" / "one.txt").write_text(first, encoding="utf-8")
    (tmp_path / "in" / "north" / "two.txt").write_text(second, encoding="utf-8")
    return tmp_path


def test_types_are_inferred_from_all_values(spark, files):
    table = ingest_folder(spark, str(files / "in"), str(files / "table"), "shop", "d1")
    report = {r["column_name"]: tuple(r)[1:] for r in column_report(table).collect()}
    assert report == {
        "code": ("string", 2, 5, None),
        "note": ("string", 2, 5, None),
        "price": ("double", 6, 1, 1.5 - 2 - 2 + 4 + 3 + 0.25),
        "ref": ("string", 5, 2, None),
        "units": ("bigint", 4, 3, float(2**63 - 1 + 7)),
    }
    assert {tuple(r) for r in table.select("_source", "_dataset_id").collect()} == {("shop", "d1")}
    assert [r["note"] for r in table.filter("ref = 'A'").collect()] == [" x "]


def test_given_types_replace_the_table_and_misfits_are_null(spark, files):
    target = str(files / "table")
    ingest_folder(spark, str(files / "in"), target, "shop")
    table = ingest_folder(spark, str(files / "in"), target, "shop", types={"code": "int", "price": "bigint", "absent": "string"})
    assert table.columns[:3] == ["code", "price", "absent"] and table.count() == 7
    rows = {tuple(r)[:3] for r in table.collect()}
    assert rows == {(None, None, None), (None, -2, None), (None, 4, None), (7, 3, None)}
    assert len(table.limit(10).collect()) == 7
