"""Jobs that maintain a table write it, replace it on the next run, and return what it holds."""

from __future__ import annotations

import pyarrow.dataset as ds
import pytest

from shelfledger.plans import jobs
from shelfledger.sources.tables import add_unseen, current_table, materialize, replace_table, shared_root
from tests.conftest import data_folder
from tests.helpers import event, raw_frame

WRITTEN = {
    "collision_log": "collision_log",
    "sales_by_channel": "sales_by_channel",
    "inventory_by_store": "inventory_by_store",
    "stock_alerts": "stock_alerts",
    "external_csv_ingest": "market_reference",
}


def test_a_new_version_replaces_the_previous_one_even_when_empty(spark):
    root = f"{shared_root(spark)}/replaced-table-test"
    assert replace_table(spark.range(3), root).count() == 3
    assert replace_table(spark.range(5, 7), root).count() == 2
    assert sorted(r["id"] for r in current_table(spark, root).collect()) == [5, 6]
    assert replace_table(spark.range(0), root).count() == current_table(spark, root).count() == 0


@pytest.mark.parametrize("name", WRITTEN)
def test_job_replaces_its_table(spark, name):
    folder = data_folder("sf0.001")
    root = jobs.table_root(spark, folder, WRITTEN[name])
    replace_table(spark.range(1), root)
    result = getattr(jobs, name)(spark, folder)
    table = current_table(spark, root)
    assert table.columns == result.columns
    assert table.count() == result.count() > 0
    assert table.exceptAll(result).isEmpty()


def test_quarantine_gains_only_unseen_deliveries(spark):
    folder = data_folder("sf0.001")
    first = jobs.quarantine_events(spark, folder)
    held = sorted(map(str, first.collect()))
    assert held and sorted(map(str, jobs.quarantine_events(spark, folder).collect())) == held


def test_rows_are_added_once_and_never_removed(spark):
    root, schema = f"{shared_root(spark)}/added-rows-test", "a string, b int, seen int"
    for seen, keys in enumerate([[("x", 1), ("x", None)], [("x", None), (None, None), ("y", 1)], []]):
        add_unseen(spark.createDataFrame([(*key, seen) for key in keys], schema), root, ("a", "b"))
    rows = {tuple(r) for r in spark.read.parquet(root).collect()}
    assert rows == {("x", 1, 0), ("x", None, 0), (None, None, 1), ("y", 1, 1)}


def test_event_ids_are_written_without_a_dictionary(spark, workdir):
    rows = [event(f"e{i}", "S1", "P1", "POS", "SALE", 1, i) for i in range(50)]
    assert materialize(raw_frame(spark, rows), workdir).count() == 50
    for file in ds.dataset(workdir, format="parquet").get_fragments():
        group = file.metadata.row_group(0)
        dictionary = {group.column(i).path_in_schema: group.column(i).has_dictionary_page for i in range(group.num_columns)}
        assert dictionary["store_id"] and not dictionary["event_id"]
