"""Released rejects, expired versions, alert changes and other channel priorities on worked cases.

All stores, products and events are made up.
"""

from __future__ import annotations

import glob
import os

import pytest

from shelfledger.operators import allocation, policies, quality
from shelfledger.plans import pipeline_jobs
from shelfledger.plans.pipeline import GOLD_TABLES, InventoryPipeline
from tests.helpers import baseline_frame, event, raw_frame

DAY = 86_400


def started(spark, root, stock) -> InventoryPipeline:
    base = baseline_frame(spark, stock)
    pipeline = InventoryPipeline(spark, root)
    pipeline.seed_baseline(base, base.drop("updated_at").limit(0))
    return pipeline


def test_rejects_are_released_once_their_position_is_known(spark, workdir):
    p = started(spark, workdir, [("S1", "P1", 5, 0)])
    p.run_loads(raw_frame(spark, [
        event("a", "S1", "P1", "POS", "SALE", 1, 1),
        event("a", "S2", "P1", "POS", "SALE", 1, 1),  # its id is clean already
        event("b", "S2", "P1", "WEB", "SALE", 2, 5),
        event("b", "S2", "P1", "POS", "SALE", 2, 5, load=2),  # the better channel is kept
        event("c", "S2", "P1", "APP", "SALE", 2, 9, load=2),
        event("d", "S3", "P1", "APP", "SALE", 2, 9, load=2),  # still unknown
        event("e", "S2", "P1", "APP", "SALE", 0, 9, load=2),  # breaks another rule too
    ]))
    held = sorted(map(str, p.quarantine().collect()))
    seed = baseline_frame(spark, [("S1", "P1", 99, 0), ("S2", "P1", 3, 0)]).drop("updated_at")
    p.extend_baseline(seed)
    released = {tuple(r) for r in p.release_quarantined().select("event_id", "channel", "outcome").collect()}
    assert released == {
        ("a", "POS", "ALREADY_CLEAN"), ("b", "POS", "RELEASED"), ("b", "WEB", "DUPLICATE"), ("c", "APP", "RELEASED"),
    }
    outcomes = {r["event_id"]: (r["resolution_status"], r["stock_after"]) for r in p.ledger().collect()}
    assert outcomes == {"a": ("ACCEPTED", 4), "b": ("ACCEPTED", 1), "c": ("REJECTED_NO_STOCK", 1)}
    assert sorted(map(str, p.quarantine().collect())) == held
    assert p.extend_baseline(seed).count() == 2
    assert p.release_quarantined().filter("outcome = 'RELEASED'").isEmpty() and p.ledger().count() == 3
    # The next load goes on from there.
    p.run_loads(raw_frame(spark, [event("f", "S2", "P1", "POS", "SALE", 1, 20, load=3), event("c", "S2", "P1", "POS", "SALE", 1, 20, load=3)]))
    assert {r["event_id"]: r["stock_after"] for r in p.ledger().collect()} == {"a": 4, "b": 1, "c": 1, "f": 0}


def test_old_versions_go_and_kept_ones_stay_readable(spark, workdir):
    p = started(spark, workdir, [("S1", "P1", 5, 0)])
    days = [event(f"e{load}", "S1", "P1", "POS", "SALE", 1, load * DAY, load=load) for load in (1, 2, 3, 4)]
    p.run_loads(raw_frame(spark, days[:2]))
    assert p.expire() == []
    p.run_loads(raw_frame(spark, days[2:]))

    def contents(g):
        return [sorted(map(str, table.collect())) for table in (p.ledger(g), p.collision_log(g), *[p.gold(name, g) for name in GOLD_TABLES])]

    before = contents(3), contents(4)
    assert InventoryPipeline(spark, workdir).expire() == []  # written by another run
    assert p.expire() == [1, 2] and p.expire() == []
    assert (contents(3), contents(4)) == before
    assert sorted(name for name in os.listdir(f"{workdir}/gold/stock_alerts") if name[0] != ".") == ["g=3", "g=4"]
    # Days written by deleted versions are still part of the newest one.
    assert [r["event_id"] for r in p.ledger().orderBy("event_id").collect()] == ["e1", "e2", "e3", "e4"]
    p.run_loads(raw_frame(spark, [event("late", "S1", "P1", "POS", "SALE", 1, DAY - 9, load=5), event("x", "S1", "P1", "POS", "SALE", 1, 5 * DAY, load=6)]))
    assert p.expire(1) == [3, 4, 5]
    assert {r["event_id"]: r["stock_after"] for r in p.ledger().collect()} == {"late": 4, "e1": 3, "e2": 2, "e3": 1, "e4": 0, "x": 0}
    with pytest.raises(ValueError):
        p.expire(0)


def test_only_changed_alert_levels_are_reported(spark, workdir):
    p = started(spark, workdir, [("S1", "P1", 9, 2), ("S1", "P2", 1, 2)])
    rows = [event("a", "S1", "P1", "POS", "SALE", 9, 1, load=1), event("b", "S1", "P1", "POS", "RESTOCK", 90, DAY * 2, load=2)]
    changes = []
    for load, row in enumerate(rows, 1):
        g = p.run_loads(raw_frame(spark, [row]))[0]
        changes += [(load, *r) for r in p.record_alert_changes(g).collect()]
    assert sorted(changes) == [
        (1, "S1", "P1", "OK", "OUT_OF_STOCK", 0), (1, "S1", "P2", "OK", "CRITICAL", 1), (2, "S1", "P1", "OUT_OF_STOCK", "OK", 90),
    ]


def test_channels_under_each_priority(spark):
    base = baseline_frame(spark, [("S1", "P1", 2, 0), ("S1", "P2", 9, 0)])
    rows = [
        event("w", "S1", "P1", "WEB", "SALE", 2, 1), event("a", "S1", "P1", "APP", "SALE", 1, 2), event("p", "S1", "P1", "POS", "SALE", 1, 3),
        event("calm", "S1", "P2", "APP", "SALE", 4, 1),
    ]
    ledger = allocation.allocate(quality.clean_by_load(quality.label_events(raw_frame(spark, rows), base)), base)
    found = {(r["policy"], r["channel"]): tuple(r)[2:] for r in policies.channel_outcomes(ledger, base).collect()}
    assert len(found) == 21
    served, refused = (1, 0), (0, 1)
    for policy in {name for name, _ in found}:
        web_first = policy.startswith("WEB") or policy == "NONE"  # the web sale came first
        assert found[policy, "WEB"] == ((*served, 2, 0) if web_first else (*refused, 0, 2))
        assert found[policy, "POS"] == ((*refused, 0, 1) if web_first else (*served, 1, 0))
        assert found[policy, "APP"] == ((1, 1, 4, 1) if web_first else (2, 0, 5, 0))


def test_incremental_restatement_keeps_only_the_newest_versions(spark, workdir):
    base = baseline_frame(spark, [("S1", "P1", 2, 0), ("S2", "P1", 1, 0)])
    loads = raw_frame(spark, [
        event("a", "S1", "P1", "WEB", "SALE", 2, 100),
        event("b", "S2", "P1", "POS", "SALE", 1, 100),
        event("c", "S1", "P1", "POS", "SALE", 1, 50, load=2),  # late, so "a" is refused after all
        event("a", "S1", "P1", "WEB", "SALE", 2, 100, load=3),
    ])
    for name, table in (("inventory_events_raw", loads), ("inventory_baseline", base), ("baseline_seed", base.drop("updated_at").limit(0))):
        table.write.parquet(f"{workdir}/{name}.parquet")
    root = spark.conf.get("spark.checkpoint.dir")
    earlier = set(glob.glob(f"{root}/shelfledger/incremental-*"))
    rows = sorted(tuple(r) for r in pipeline_jobs.incremental_restatement(spark, workdir).collect())
    assert rows == [(1, 2, 2, 0, 2, 3, 0, 0), (2, 1, 1, 1, 3, 2, 2, 0), (3, 0, 0, 0, 3, 2, 2, 0)]
    (state,) = set(glob.glob(f"{root}/shelfledger/incremental-*")) - earlier
    assert os.listdir(f"{state}/refolded") == ["g=3"]
