"""The per-load pipeline: late events restate history, retries change
nothing, and the final state equals the one-pass batch plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfledger.plans.batch import InventoryBatch
from shelfledger.plans.pipeline import InventoryPipeline
from tests.conftest import data_folder
from tests.helpers import baseline_frame, event, raw_frame


@pytest.fixture()
def pipeline(spark, workdir):
    p = InventoryPipeline(spark, workdir)
    base = baseline_frame(spark, [("S1", "P1", 0, 0), ("S1", "P2", 1, 0)])
    p.seed_baseline(base, base.drop("updated_at").limit(0))
    return p


def statuses(p):
    return {r["event_id"]: (r["resolution_status"], r["stock_before"], r["stock_after"]) for r in p.ledger().collect()}


def test_late_events_flip_outcomes_both_ways(spark, pipeline):
    load1 = [event("sale", "S1", "P1", "POS", "SALE", 1, 21, load=1),
             event("web", "S1", "P2", "WEB", "SALE", 1, 1, load=1)]
    load2 = [event("late-restock", "S1", "P1", "POS", "RESTOCK", 1, 5, arrives=100, load=2),
             event("pos", "S1", "P2", "POS", "SALE", 1, 3, arrives=100, load=2)]
    pipeline.land(raw_frame(spark, load1))
    pipeline.refresh(1)
    assert statuses(pipeline)["sale"] == ("REJECTED_NO_STOCK", 0, 0)
    assert statuses(pipeline)["web"] == ("ACCEPTED", 1, 0)
    first_log = {r["collision_id"] for r in pipeline.collision_log().collect()}
    assert len(first_log) == 1

    pipeline.land(raw_frame(spark, load2))
    pipeline.refresh(2)
    got = statuses(pipeline)
    assert got["sale"] == ("ACCEPTED", 1, 0)
    assert got["web"] == ("REJECTED_NO_STOCK", 0, 0)
    actions = {(r["collision_id"].split("|")[1], r["action"]) for r in pipeline.all_generations("collision_actions")
               .filter(F.col("g") == 2).collect()}
    assert actions == {("P1", "delete"), ("P2", "insert")}
    restated = {r["event_id"]: (r["old_status"], r["new_status"])
                for r in pipeline.all_generations("restated").filter(F.col("g") == 2).collect()}
    assert restated == {"sale": ("REJECTED_NO_STOCK", "ACCEPTED"), "web": ("ACCEPTED", "REJECTED_NO_STOCK")}


def test_ingest_holds_no_load_in_the_cache(spark, pipeline):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before, during = len(cached()), []
    pipeline.after_clean = lambda batch_id: during.append(len(cached()))
    pipeline.land(raw_frame(spark, [event("a", "S1", "P2", "POS", "SALE", 1, 1), event("b", "S1", "P2", "POS", "SALE", 0, 1)]))
    pipeline.ingest()
    assert during == [before]
    assert (pipeline.clean_inbox().count(), pipeline.quarantine().count()) == (1, 1)


def test_refresh_without_new_load_changes_nothing(spark, pipeline):
    pipeline.land(raw_frame(spark, [event("a", "S1", "P2", "POS", "SALE", 1, 1)]))
    pipeline.refresh(1)
    before = sorted(tuple(r) for r in pipeline.ledger().collect())
    log_before = sorted(tuple(r) for r in pipeline.collision_log().collect())
    pipeline.refresh(None)
    assert sorted(tuple(r) for r in pipeline.ledger().collect()) == before
    assert sorted(tuple(r) for r in pipeline.collision_log().collect()) == log_before


def test_batch_stopped_between_writes_is_retried_exactly(spark, pipeline, workdir):
    rows = [event("ok", "S1", "P2", "POS", "SALE", 1, 1), event("bad", "S1", "P2", "POS", "SALE", -1, 1)]
    pipeline.land(raw_frame(spark, rows))

    def stop(batch_id):
        raise RuntimeError("made-up failure between the two writes")

    crashing = InventoryPipeline(spark, workdir, after_clean=stop)
    with pytest.raises(Exception):
        crashing.ingest()
    assert crashing.clean_inbox().count() == 1
    assert crashing.quarantine().count() == 0
    resumed = InventoryPipeline(spark, workdir)
    resumed.ingest()
    assert resumed.clean_inbox().count() == 1
    assert resumed.quarantine().count() == 1
    resumed.ingest()
    assert resumed.clean_inbox().count() == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_equals_batch_plan(spark, workdir, name):
    folder = data_folder(name)
    batch = InventoryBatch(spark, folder)
    p = InventoryPipeline(spark, workdir)
    p.seed_baseline(batch.baseline_table, batch.seed)
    p.run_loads(batch.raw)
    cols = ["event_id", "channel", "_ingested_at", "resolution_status", "stock_before", "stock_after"]
    assert p.ledger().select(*cols).exceptAll(batch.ledger.select(*cols)).count() == 0
    assert batch.ledger.select(*cols).exceptAll(p.ledger().select(*cols)).count() == 0
    qcols = ["event_id", "product_id", "store_id", "channel", "event_type", "quantity", "event_time",
             "_ingested_at", "_source", "reject_reason"]
    assert p.quarantine().select(*qcols).exceptAll(batch.quarantine.select(*qcols)).count() == 0
    assert batch.quarantine.count() == p.quarantine().count()
    ccols = [c for c in batch.collisions.columns if c != "resolved_at"]
    assert p.collision_log().select(*ccols).exceptAll(batch.collisions.select(*ccols)).count() == 0
    assert batch.collisions.count() == p.collision_log().count()


def test_streaming_consumers_match_batch_results(spark):
    from shelfledger.plans import jobs, pipeline_jobs

    folder = data_folder("sf0.001")
    levels = pipeline_jobs.stream_stock_levels(spark, folder)
    inventory = jobs.inventory_by_store(spark, folder).select(*levels.columns)
    assert levels.exceptAll(inventory).count() == 0 and inventory.exceptAll(levels).count() == 0

    hourly = pipeline_jobs.stream_hourly_channel_sales(spark, folder)
    batch = jobs.hourly_sales_by_channel(spark, folder)
    assert hourly.count() == batch.count()
    joined = hourly.join(batch, ["store_id", "channel", "hour_start"])
    assert joined.filter(hourly["sale_events"] != batch["sale_events"]).count() == 0

    counts = {r["reject_reason"]: (r["rejected_rows"], r["distinct_rejects"])
              for r in pipeline_jobs.stream_quarantine_counts(spark, folder).collect()}
    summary = jobs.quarantine_summary(spark, folder)
    by_reason = {r["reject_reason"]: r["n"] for r in summary.groupBy("reject_reason").agg(F.sum("rejected_rows").alias("n")).collect()}
    assert {k: v[0] for k, v in counts.items()} == by_reason
    distinct = {r["reject_reason"]: r["count"] for r in jobs.quarantine_events(spark, folder).groupBy("reject_reason").count().collect()}
    assert {k: v[1] for k, v in counts.items()} == distinct


def test_incremental_restatement_touches_only_moved_positions(spark, workdir):
    from shelfledger.operators import allocation, collisions, quality

    p = InventoryPipeline(spark, workdir)
    base = baseline_frame(spark, [("S1", "P1", 1, 0), ("S1", "P2", 0, 0), ("S1", "P3", 2, 0), ("S2", "P1", 0, 0)])
    p.seed_baseline(base, base.drop("updated_at").limit(0))
    load1 = [event("a", "S1", "P1", "POS", "SALE", 1, 1, load=1), event("b", "S1", "P2", "WEB", "SALE", 1, 1, load=1),
             event("c", "S1", "P3", "APP", "SALE", 5, 1, load=1), event("d", "S2", "P1", "POS", "SALE", 1, 1, load=1)]
    load2 = [event("e", "S1", "P1", "POS", "SALE", 1, 13, arrives=50, load=2)]
    p.land(raw_frame(spark, load1))
    p.refresh(1)
    p.land(raw_frame(spark, load2))
    p.refresh(2)
    refolded = spark.read.parquet(p.path("refolded", "g=2"))
    assert {r["event_id"] for r in refolded.collect()} == {"e"}
    raw = raw_frame(spark, load1 + load2)
    clean = quality.clean_by_load(quality.label_events(raw, base))
    expected = allocation.allocate(clean, base)
    cols = ["event_id", "resolution_status", "stock_before", "stock_after"]
    assert sorted(tuple(r) for r in p.ledger().select(*cols).collect()) == sorted(
        tuple(r) for r in expected.select(*cols).collect()
    )
    ccols = ["collision_id", "collision_type", "units_rejected", "accepted_channels", "rejected_channels"]
    assert sorted(tuple(r) for r in p.collision_log().select(*ccols).collect()) == sorted(
        tuple(r) for r in collisions.collision_log(expected).select(*ccols).collect()
    )


def test_withdrawn_load_leaves_the_state_of_never_having_had_it(spark, workdir):
    from shelfledger.operators.restatement import withdrawal_changes

    base = baseline_frame(spark, [("S1", "P1", 2, 0), ("S1", "P2", 1, 0)])
    loads = {
        1: [event("a", "S1", "P1", "POS", "SALE", 1, 1, load=1), event("x", "S9", "P1", "POS", "SALE", 1, 1, load=1)],
        2: [event("b", "S1", "P1", "POS", "SALE", 1, 20, load=2), event("c", "S1", "P1", "WEB", "SALE", 1, 30, load=2),
            event("y", "S9", "P2", "POS", "SALE", 1, 1, load=2), event("z", "S9", "P3", "POS", "SALE", 1, 1, load=2)],
        3: [event("c", "S1", "P1", "APP", "SALE", 1, 200_000, load=3), event("d", "S1", "P1", "POS", "SALE", 1, 100_000, load=3),
            event("y", "S9", "P2", "POS", "SALE", 1, 1, arrives=99, load=3)],
    }
    states = []
    for name, chosen in (("all", (1, 2, 3)), ("without", (1, 3))):
        p = InventoryPipeline(spark, f"{workdir}/{name}")
        p.seed_baseline(base, base.drop("updated_at").limit(0))
        p.run_loads(raw_frame(spark, [row for load in chosen for row in loads[load]]))
        states.append(p)
    whole, without = states
    before = whole.generation()
    after = whole.withdraw(2)
    changes = {tuple(r)[:4] for r in withdrawal_changes(whole.ledger(before), whole.ledger(after)).collect()}
    assert changes == {("b", "REMOVED", "ACCEPTED", None), ("c", "REPLACED", "REJECTED_NO_STOCK", "REJECTED_NO_STOCK"),
                       ("d", "RESTATED", "REJECTED_NO_STOCK", "ACCEPTED")}

    def state(p):
        audited = {"processed_at", "quarantined_at", "resolved_at", "refreshed_at", "generated_at"}
        tables = [p.ledger(), p.quarantine().drop("_batch"), p.collision_log(), *[p.gold(n) for n in ("inventory_by_store", "sales_by_channel", "stock_alerts")]]
        return [sorted(map(str, t.drop(*audited).collect())) for t in tables]

    assert state(whole) == state(without)
    # A later load may deliver a withdrawn id again.
    whole.land(raw_frame(spark, [event("b", "S1", "P2", "POS", "SALE", 1, 40, load=4)]))
    whole.refresh(4)
    assert statuses(whole)["b"] == ("ACCEPTED", 1, 0)


def test_split_walk_inside_the_pipeline_matches_single_walks(spark, workdir):
    from shelfledger.config import InventoryConfig

    folder = data_folder("sf0.001")
    plain = InventoryBatch(spark, folder)
    tight = InventoryConfig(busy_position_rows=100, chunk_rows=40)
    p = InventoryPipeline(spark, workdir, config=tight)
    p.seed_baseline(plain.baseline_table, plain.seed)
    p.run_loads(plain.raw.filter(F.col("_load_id") <= 2))
    split = InventoryBatch(spark, folder, config=tight)
    cols = ["event_id", "resolution_status", "stock_before", "stock_after"]
    assert split.ledger.select(*cols).exceptAll(plain.ledger.select(*cols)).count() == 0
    assert plain.ledger.count() == split.ledger.count()
    early = plain.raw.filter(F.col("_load_id") <= 2)
    from shelfledger.operators import allocation, quality

    expected = allocation.allocate(quality.clean_by_load(quality.label_events(early, plain.baseline)), plain.baseline)
    assert p.ledger().select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert p.ledger().count() == expected.count()
