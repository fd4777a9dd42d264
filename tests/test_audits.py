"""Audits and lineage on the delivered sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfledger.operators import ingest_audit
from shelfledger.plans import jobs
from tests.conftest import data_folder
from tests.helpers import event, raw_frame


def test_raw_row_outcome_laws(spark):
    folder = data_folder("odd")
    out = jobs.raw_row_outcome(spark, folder).cache()
    raw = jobs.validate_events(spark, folder)
    assert out.count() == raw.count()
    counts = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert counts.get("KEPT", 0) == jobs.merge_new_events(spark, folder).count()
    assert counts.get("QUARANTINED", 0) == jobs.quarantine_events(spark, folder).count()
    assert out.filter((F.col("outcome") == "KEPT") & F.col("final_status").isNull()).count() == 0
    assert out.filter((F.col("outcome") != "KEPT") & F.col("final_status").isNotNull()).count() == 0


def test_lineage_takes_the_kept_delivery_from_the_ledger(spark):
    rows = [event("a", "S1", "P1", "POS", "SALE", 1, 5, load=load) for load in (1, 1, 2)]
    labelled = raw_frame(spark, rows).coalesce(1).withColumns({"reject_reason": F.lit(None).cast("string"), "_rid": F.monotonically_increasing_id()})
    kept = spark.createDataFrame([("a", 1, 1, "ACCEPTED")], "event_id string, _rid long, _load_id long, resolution_status string")
    out = ingest_audit.raw_row_outcome(labelled, kept).select("_load_id", "outcome", "final_status").collect()
    assert sorted(map(tuple, out), key=str) == [(1, "DUPLICATE_IN_LOAD", None), (1, "KEPT", "ACCEPTED"), (2, "ALREADY_INGESTED", None)]
