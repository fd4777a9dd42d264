"""Business rules on small hand-built inputs: a scenario worked by hand and one
case per rule, including the ones the original workflow never exercised."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfledger.config import InventoryConfig
from shelfledger.operators import allocation, collisions, marts, quality, reports, restatement, sales
from shelfledger.operators.baseline import BaselineError, check_positions, seed_positions
from tests.helpers import baseline_frame, event, raw_frame

DAY = 86_400


def run(spark, rows, positions, config=InventoryConfig()):
    raw = raw_frame(spark, rows)
    baseline = baseline_frame(spark, positions)
    labelled = quality.label_events(raw, baseline, config)
    clean = quality.clean_by_load(labelled, config)
    ledger = allocation.allocate(clean, baseline).cache()
    return labelled, clean, ledger, baseline


def outcomes(ledger):
    return {
        r["event_id"]: (r["resolution_status"], r["stock_before"], r["stock_after"])
        for r in ledger.collect()
    }


# A made-up morning in two shops: a contested mug, a restock in time, a sold-out rug.
SHOP_ROWS = [
    event("a1", "N1", "MUG", "APP", "SALE", 2, 21),
    event("a2", "N1", "MUG", "POS", "SALE", 2, 27),
    event("a3", "N1", "MUG", "WEB", "RESTOCK", 4, 44),
    event("a4", "N1", "MUG", "WEB", "SALE", 1, 43),
    event("a5", "N2", "LAMP", "WEB", "SALE", 5, 70),
    event("a6", "N2", "RUG", "APP", "SALE", 5, 70),
    event("a6", "N2", "RUG", "POS", "SALE", 5, 70, arrives=90),
    event("b1", "N1", "LAMP", "POS", "SALE", 0, 80),
    event("b2", "N2", "MUG", "POS", "SALE", 1, 80),
]
SHOP_BASELINE = [("N1", "LAMP", 6, 2), ("N1", "MUG", 3, 1), ("N2", "LAMP", 20, 4), ("N2", "RUG", 5, 5)]


def test_two_shops_worked_by_hand(spark):
    labelled, clean, ledger, baseline = run(spark, SHOP_ROWS, SHOP_BASELINE)
    assert outcomes(ledger) == {
        "a1": ("REJECTED_NO_STOCK", 1, 1), "a2": ("ACCEPTED", 3, 1), "a3": ("ACCEPTED", 1, 5),
        "a4": ("ACCEPTED", 5, 4), "a5": ("ACCEPTED", 20, 15), "a6": ("ACCEPTED", 5, 0),
    }
    reasons = {r["event_id"]: r["reject_reason"] for r in quality.quarantine_table(labelled).collect()}
    assert reasons == {"b1": "INVALID_QUANTITY", "b2": "UNKNOWN_PRODUCT_STORE"}

    (c,) = collisions.collision_log(ledger).drop("resolved_at", "window_start").collect()
    assert tuple(c) == ("N1|MUG|1704067220", "N1", "MUG", "STOCK_COLLISION", "POS,APP", 2, 4, 3, 2, 2, "POS", "APP")

    channel = {tuple(r)[:2]: tuple(r)[2:] for r in marts.sales_by_channel(ledger).collect()}
    assert channel == {
        ("N1", "POS"): (2, 0, 1), ("N1", "APP"): (0, 2, 1), ("N1", "WEB"): (1, 0, 1),
        ("N2", "WEB"): (5, 0, 1), ("N2", "POS"): (5, 0, 1),
    }

    inventory = marts.inventory_by_store(ledger, baseline)
    columns = ("units_restocked", "units_sold", "units_rejected", "current_stock")
    stock = {(r["store_id"], r["product_id"]): tuple(r[c] for c in columns) for r in inventory.collect()}
    assert stock == {
        ("N1", "LAMP"): (0, 0, 0, 6), ("N1", "MUG"): (4, 3, 2, 4), ("N2", "LAMP"): (0, 5, 0, 15), ("N2", "RUG"): (0, 5, 0, 0),
    }
    assert [tuple(r) for r in reports.stock_per_store(inventory).collect()] == [("Store N2", 15), ("Store N1", 10)]

    sold = {tuple(r)[:2]: tuple(r)[2:] for r in sales.sell_through_by_position(inventory).collect()}
    assert sold == {
        ("N1", "LAMP"): (6, 0, 0.0), ("N1", "MUG"): (7, 3, 3 / 7), ("N2", "LAMP"): (20, 5, 0.25), ("N2", "RUG"): (5, 5, 1.0),
    }

    velocity = marts.sales_velocity(ledger, baseline)
    idle = sales.idle_stock_positions(inventory, velocity, ledger).collect()
    assert [tuple(r) for r in idle] == [("N1", "LAMP", 6, None, None)]

    alerts = marts.stock_alerts(inventory, velocity)
    columns = ("units_per_hour", "hours_to_stockout", "alert_level")
    assert {(r["store_id"], r["product_id"]): tuple(r[c] for c in columns) for r in alerts.collect()} == {
        ("N1", "LAMP"): (Decimal("0.000"), None, "OK"),
        ("N1", "MUG"): (Decimal("0.125"), Decimal("32.0"), "WARNING"),
        ("N2", "LAMP"): (Decimal("0.208"), Decimal("72.0"), "WARNING"),
        ("N2", "RUG"): (Decimal("0.208"), Decimal("0.0"), "OUT_OF_STOCK"),
    }
    assert tuple(reports.dashboard_kpis(inventory, alerts).first()) == (25, 1, 0, 2, 2)


def test_first_failing_rule_wins(spark):
    rows = [
        event(None, "S001", "P001", "KIOSK", "SALE", 0, 1),
        event("a", "S001", "P001", "POS", "RETURN", 1, 1),
        event("b", "S001", "P001", "POS", "SALE", 1, None),
        event("c", "S001", "P001", "pos", "SALE", 1, 1),
        event("d", None, "P001", "POS", "SALE", 1, 1),
        event("e", "S001", "P001", " POS", "SALE", 1, 1),
        event("", "S001", "P001", "POS", "SALE", 1, 1),
    ]
    labelled, *_ = run(spark, rows, [("S001", "P001", 5, 1)])
    got = {r["event_id"]: r["reject_reason"] for r in labelled.collect()}
    assert got == {
        None: "NULL_EVENT_ID", "a": "INVALID_EVENT_TYPE", "b": "NULL_EVENT_TIME", "c": "INVALID_CHANNEL",
        "d": "UNKNOWN_PRODUCT_STORE", "e": "INVALID_CHANNEL", "": None,
    }


def test_validation_precedes_dedup(spark):
    rows = [event("x", "S001", "P001", "POS", "SALE", -1, 1), event("x", "S001", "P001", "POS", "SALE", 1, 1)]
    labelled, clean, *_ = run(spark, rows, [("S001", "P001", 5, 1)])
    assert clean.count() == 1
    assert quality.quarantine_table(labelled).count() == 1


def test_best_channel_wins_within_a_load_and_first_load_across_loads(spark):
    within = [event("x", "S001", "P001", "WEB", "SALE", 1, 1, arrives=2),
              event("x", "S001", "P001", "POS", "SALE", 1, 1, arrives=3)]
    _, clean, *_ = run(spark, within, [("S001", "P001", 5, 1)])
    assert clean.first()["channel"] == "POS"
    across = [event("x", "S001", "P001", "WEB", "SALE", 1, 1, arrives=2, load=1),
              event("x", "S001", "P001", "POS", "SALE", 1, 1, arrives=3, load=2)]
    _, clean, *_ = run(spark, across, [("S001", "P001", 5, 1)])
    assert clean.first()["channel"] == "WEB"


def test_fingerprint_tells_null_positions_apart(spark):
    rows = [event("x", None, "X", "POS", "SALE", 1, 1), event("x", "X", None, "POS", "SALE", 1, 1)]
    labelled, *_ = run(spark, rows, [("S001", "P001", 5, 1)])
    q = quality.quarantine_table(labelled)
    assert q.count() == 2
    assert q.select("row_hash").distinct().count() == 2


def test_windows_are_half_open(spark):
    rows = [event("w", "S1", "P1", "WEB", "SALE", 1, 9), event("p", "S1", "P1", "POS", "SALE", 1, 10)]
    _, _, ledger, _ = run(spark, rows, [("S1", "P1", 1, 0)])
    assert outcomes(ledger) == {"w": ("ACCEPTED", 1, 0), "p": ("REJECTED_NO_STOCK", 0, 0)}
    log = collisions.collision_log(ledger).collect()
    assert [r["collision_type"] for r in log] == ["OVERSELL_ATTEMPT"]


def test_restock_in_window_funds_earlier_sale(spark):
    rows = [event("s", "S1", "P1", "POS", "SALE", 1, 1), event("r", "S1", "P1", "POS", "RESTOCK", 5, 8)]
    _, _, ledger, _ = run(spark, rows, [("S1", "P1", 0, 0)])
    assert outcomes(ledger) == {"r": ("ACCEPTED", 0, 5), "s": ("ACCEPTED", 5, 4)}


def test_no_partial_fill_and_later_sales_still_try(spark):
    rows = [event("big", "S1", "P1", "POS", "SALE", 5, 1), event("small", "S1", "P1", "POS", "SALE", 2, 2)]
    _, _, ledger, _ = run(spark, rows, [("S1", "P1", 3, 0)])
    assert outcomes(ledger) == {"big": ("REJECTED_NO_STOCK", 3, 3), "small": ("ACCEPTED", 3, 1)}
    c = collisions.collision_log(ledger).first()
    assert (c["accepted_channels"], c["rejected_channels"]) == ("POS", "POS")


def test_all_refused_collision_has_empty_accepted_list(spark):
    rows = [event("a", "S1", "P1", "POS", "SALE", 1, 1), event("b", "S1", "P1", "WEB", "SALE", 1, 2)]
    _, _, ledger, _ = run(spark, rows, [("S1", "P1", 0, 0)])
    c = collisions.collision_log(ledger).first()
    assert (c["collision_type"], c["accepted_channels"], c["rejected_channels"]) == ("STOCK_COLLISION", "", "POS,WEB")


def test_velocity_lower_bound_is_strict(spark):
    day = 24 * 3600
    rows = [event("old", "S1", "P1", "POS", "SALE", 1, 0), event("new", "S1", "P1", "POS", "SALE", 1, day)]
    _, _, ledger, baseline = run(spark, rows, [("S1", "P1", 10, 0)])
    v = marts.sales_velocity(ledger, baseline).first()
    assert v["units_last_24h"] == 1


@pytest.mark.parametrize("stock,expected", [(8, "CRITICAL"), (24, "WARNING")])
def test_alert_thresholds_are_exact(spark, stock, expected):
    rows = [event(f"s{i}", "S1", "P1", "POS", "SALE", 1, i * 20) for i in range(8)]
    _, _, ledger, baseline = run(spark, rows, [("S1", "P1", stock + 8, 1)])
    inventory = marts.inventory_by_store(ledger, baseline)
    alerts = marts.stock_alerts(inventory, marts.sales_velocity(ledger, baseline))
    assert alerts.first()["alert_level"] == expected


def test_stock_at_min_without_sales_is_critical_and_first_in_feed(spark):
    rows = [event("s", "S1", "P2", "POS", "SALE", 1, 1)]
    _, _, ledger, baseline = run(spark, rows, [("S1", "P1", 3, 3), ("S1", "P2", 3, 1)])
    inventory = marts.inventory_by_store(ledger, baseline)
    alerts = marts.stock_alerts(inventory, marts.sales_velocity(ledger, baseline))
    feed = reports.alert_feed(alerts).collect()
    assert feed[0]["product_id"] == "P1" and feed[0]["hours_to_stockout"] is None
    assert feed[0]["alert_level"] == "CRITICAL"


def test_stock_passes_32_bits(spark):
    rows = [event("a", "S1", "P1", "POS", "RESTOCK", 2_000_000_000, 1),
            event("b", "S1", "P1", "POS", "RESTOCK", 2_000_000_000, 2)]
    _, _, ledger, baseline = run(spark, rows, [("S1", "P1", 0, 0)])
    inventory = marts.inventory_by_store(ledger, baseline).first()
    assert inventory["current_stock"] == 4_000_000_000


def test_baseline_faults_fail_clearly(spark):
    dup = baseline_frame(spark, [("S1", "P1", 1, 0), ("S1", "P1", 2, 0)])
    with pytest.raises(BaselineError, match="repeated"):
        check_positions(dup)
    nulls = baseline_frame(spark, [("S1", "P1", None, 0)])
    with pytest.raises(BaselineError, match="null initial_stock"):
        check_positions(nulls)


def test_seed_is_insert_only(spark):
    base = baseline_frame(spark, [("S1", "P1", 5, 1)])
    seed = baseline_frame(spark, [("S1", "P1", 99, 9), ("S1", "P2", 3, 1)]).drop("updated_at")
    merged = seed_positions(base, seed)
    got = {(r["store_id"], r["product_id"]): r["initial_stock"] for r in merged.collect()}
    assert got == {("S1", "P1"): 5, ("S1", "P2"): 3}
    again = seed_positions(merged, seed)
    assert again.count() == 2


def test_a_fold_resumes_with_what_earlier_events_left(spark):
    sold = [("a", 1, "RESTOCK", 4), ("b", DAY + 1, "SALE", 6), ("c", DAY + 11, "SALE", 9), ("d", DAY + 31, "SALE", 2), ("e", 2 * DAY, "SALE", 1)]
    base = baseline_frame(spark, [("S1", "P1", 5, 0), ("S2", "P1", 7, 0)])
    raw = raw_frame(spark, [event(name, "S1", "P1", "POS", kind, units, t) for name, t, kind, units in sold])
    ledger = allocation.allocate(quality.clean_by_load(quality.label_events(raw, base)), base)
    ledger = spark.createDataFrame(ledger.collect(), ledger.schema)  # as read from a stored table
    changes = restatement.day_changes(ledger)
    assert sorted(r["stock_change"] for r in changes.collect()) == [-8, -1, 4]
    assert "SortAggregate" not in changes._jdf.queryExecution().executedPlan().toString()
    points = restatement.resume_points(raw_frame(spark, [
        event("f", "S1", "P1", "POS", "SALE", 1, DAY + 30), event("g", "S2", "P1", "POS", "SALE", 1, DAY),
    ]).withColumn("window_start", F.col("event_time")))
    opening = restatement.opening_stock(points, base, changes, ledger)
    assert {r["store_id"]: r["initial_stock"] for r in opening.collect()} == {"S1": 3, "S2": 7}
