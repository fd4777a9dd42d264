"""The allocation fold against a plain Python fold on random made-up events.

Checks the laws of the ledger: the same outcomes as a plain sequential
fold, stock chained from event to event, never negative, closing where the
totals say; and independence from row order, partition count and Arrow
batch size (a position longer than one Arrow batch must carry its stock).
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from shelfledger.operators import allocation, quality
from tests.helpers import baseline_frame, event, raw_frame


def sequential_fold(events, openings):
    """Sort each position's events by the allocation order and walk them."""
    out = {}
    by_pos = {}
    for e in events:
        by_pos.setdefault((e["store"], e["product"]), []).append(e)
    prio = {"POS": 1, "APP": 2, "WEB": 3}
    for pos, evs in by_pos.items():
        evs.sort(key=lambda e: (e["t"] // 10, 0 if e["kind"] == "RESTOCK" else 1, prio[e["channel"]], e["t"], e["id"]))
        stock = openings[pos]
        for e in evs:
            before = stock
            if e["kind"] == "RESTOCK":
                stock += e["qty"]
                status = "ACCEPTED"
            elif e["qty"] <= stock:
                stock -= e["qty"]
                status = "ACCEPTED"
            else:
                status = "REJECTED_NO_STOCK"
            out[e["id"]] = (status, before, stock)
    return out


def make_case(seed: int, n: int):
    rnd = random.Random(seed)
    positions = [("S1", "P1"), ("S1", "P2"), ("S2", "P1")]
    openings = {p: rnd.randint(0, 4) for p in positions}
    events = []
    for i in range(n):
        store, product = rnd.choice(positions)
        kind = "RESTOCK" if rnd.random() < 0.15 else "SALE"
        qty = rnd.randint(1, 6) if kind == "RESTOCK" else rnd.randint(1, 3)
        events.append({
            "id": f"e{i:05d}", "store": store, "product": product, "channel": rnd.choice(["POS", "APP", "WEB"]),
            "kind": kind, "qty": qty, "t": rnd.randint(0, 400),
        })
    return events, openings


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_matches_sequential_walk_at_any_batch_size(spark, seed):
    events, openings = make_case(seed, 400)
    rnd = random.Random(seed)
    shuffled = events[:]
    rnd.shuffle(shuffled)
    rows = [event(e["id"], e["store"], e["product"], e["channel"], e["kind"], e["qty"], e["t"]) for e in shuffled]
    raw = raw_frame(spark, rows).repartition(5)
    baseline = baseline_frame(spark, [(s, p, v, 0) for (s, p), v in openings.items()])
    clean = quality.clean_by_load(quality.label_events(raw, baseline))
    expected = sequential_fold(events, openings)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch_size in ("7", "10000"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
            ledger = allocation.allocate(clean, baseline).collect()
            got = {r["event_id"]: (r["resolution_status"], r["stock_before"], r["stock_after"]) for r in ledger}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_ledger_laws(spark):
    events, openings = make_case(7, 600)
    rows = [event(e["id"], e["store"], e["product"], e["channel"], e["kind"], e["qty"], e["t"]) for e in events]
    raw = raw_frame(spark, rows)
    baseline = baseline_frame(spark, [(s, p, v, 0) for (s, p), v in openings.items()])
    clean = quality.clean_by_load(quality.label_events(raw, baseline))
    ledger = allocation.allocate(clean, baseline).collect()
    prio = {"POS": 1, "APP": 2, "WEB": 3}
    by_pos = {}
    for r in ledger:
        by_pos.setdefault((r["store_id"], r["product_id"]), []).append(r)
    for pos, rows in by_pos.items():
        rows.sort(key=lambda r: (r["window_start"], 0 if r["event_type"] == "RESTOCK" else 1,
                                 prio[r["channel"]], r["event_time"], r["event_id"]))
        stock = openings[pos]
        restocked = sold = 0
        for r in rows:
            assert r["stock_before"] == stock
            assert r["stock_after"] >= 0
            stock = r["stock_after"]
            if r["resolution_status"] == "ACCEPTED":
                if r["event_type"] == "RESTOCK":
                    restocked += r["quantity"]
                else:
                    sold += r["quantity"]
        assert stock == openings[pos] + restocked - sold


def test_events_without_a_position_are_dropped(spark):
    rows = [event("a", "S1", "P1", "POS", "SALE", 1, 1)]
    clean = quality.clean_batch(quality.label_events(raw_frame(spark, rows), baseline_frame(spark, [("S1", "P1", 1, 0)])))
    other = baseline_frame(spark, [("S9", "P9", 1, 0)])
    assert allocation.allocate(clean, other).count() == 0


@pytest.mark.parametrize("seed,chunk_rows", [(11, 17), (12, 40), (13, 5)])
def test_busy_positions_walked_in_chunks_match_single_walk(spark, seed, chunk_rows):
    events, openings = make_case(seed, 500)
    rows = [event(e["id"], e["store"], e["product"], e["channel"], e["kind"], e["qty"], e["t"]) for e in events]
    raw = raw_frame(spark, rows)
    baseline = baseline_frame(spark, [(s, p, v, 0) for (s, p), v in openings.items()])
    clean = quality.clean_by_load(quality.label_events(raw, baseline))
    expected = sequential_fold(events, openings)
    # Every position counts as busy here, so all of them are split.
    ledger = allocation.allocate(clean, baseline, busy_rows=10, chunk_rows=chunk_rows).collect()
    got = {r["event_id"]: (r["resolution_status"], r["stock_before"], r["stock_after"]) for r in ledger}
    assert got == expected
    assert len(ledger) == len(events)


def test_only_busy_positions_are_split(spark):
    events, openings = make_case(21, 300)
    rows = [event(e["id"], e["store"], e["product"], e["channel"], e["kind"], e["qty"], e["t"]) for e in events]
    raw = raw_frame(spark, rows)
    baseline = baseline_frame(spark, [(s, p, v, 0) for (s, p), v in openings.items()])
    clean = quality.clean_by_load(quality.label_events(raw, baseline))
    busiest = max(allocation.busy_positions(clean, 0), key=lambda r: r[2])
    ledger = allocation.allocate(clean, baseline, busy_rows=busiest[2] - 1, chunk_rows=25).collect()
    got = {r["event_id"]: (r["resolution_status"], r["stock_before"], r["stock_after"]) for r in ledger}
    assert got == sequential_fold(events, openings)


def test_previous_values_across_slices(spark, workdir):
    from pyspark.sql import functions as F

    from shelfledger.operators.ordered import previous_values

    rows = [("k1" if i % 3 else "k2", i, i * 10) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, pos int, value int")
    out = previous_values(df, ["key"], [F.col("pos")], ["value"], 7, workdir + "/slices").collect()
    got = {(r["key"], r["pos"]): r["_prev_value"] for r in out}
    expected = {}
    for key in ("k1", "k2"):
        positions = sorted(p for k, p, _ in rows if k == key)
        for i, p in enumerate(positions):
            expected[(key, p)] = None if i == 0 else positions[i - 1] * 10
    assert got == expected


def test_walk_reads_positions_in_turns():
    """Events come in order of time, so those of one position lie between others', across batches too."""
    names = ["store_id", "product_id", "event_type", "quantity", "_kind", "_initial"]
    rows = [("S", "A", None, None, 0, 3), ("S", "B", None, None, 0, 5), ("S", "C", None, None, 0, None)]
    rows += [("S", "A", "SALE", 2, 1, None), ("S", "B", "SALE", 5, 1, None), ("S", "A", "SALE", 2, 1, None), ("S", "C", "SALE", 1, 1, None)]
    rows += [("S", "A", "SALE", 1, 1, None), ("S", "B", "SALE", 1, 1, None), ("S", "B", "RESTOCK", 4, 1, None), ("S", "B", "SALE", 4, 1, None)]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()])))
    for size in (len(rows), 4, 1):
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows[i : i + size]], schema) for i in range(0, len(rows), size)]
        walked = [row for batch in allocation._fold_kernel(names, returned=["product_id"])(iter(batches)) for row in batch.to_pylist()]
        assert [(row["product_id"], row["stock_before"], row["stock_after"]) for row in walked] == [
            ("A", 3, 1), ("B", 5, 0), ("A", 1, 1), ("A", 1, 0), ("B", 0, 0), ("B", 0, 4), ("B", 4, 0),
        ]
