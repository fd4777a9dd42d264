"""The command-line runner lists every (spark, folder) job."""

from __future__ import annotations

from shelfledger.__main__ import job_functions


def test_runner_finds_batch_and_pipeline_jobs():
    names = job_functions()
    for expected in ("inventory_by_store", "stock_alerts", "full_refresh", "stream_ingest", "raw_row_outcome"):
        assert expected in names
    assert all(not n.startswith("_") for n in names)
