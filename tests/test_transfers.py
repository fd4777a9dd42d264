"""Transfers between stores, worked out by hand. All stores are made up."""

from __future__ import annotations

from shelfledger.operators.planning import transfer_plan


def test_needs_are_served_in_order_from_the_largest_spare(spark):
    rows = [  # store, product, stock, minimum, units sold in 24 hours
        ("S1", "P", 0, 4, 0),  # out of stock, needs 5
        ("S2", "P", 2, 3, 0),  # critical, needs 2
        ("S3", "P", 10, 1, 4),  # 60 hours left: warning, needs 3
        ("S4", "P", 8, 3, 0),  # spares 4
        ("S5", "P", 11, 3, 1),  # spares 7 less what keeps it OK
        ("S6", "P", 4, 3, 0),  # OK with nothing to spare
        ("S1", "Q", 0, 0, 0),  # no other store holds it
        ("S2", "R", 50, 0, 0),  # nobody needs it
    ]
    inventory = spark.createDataFrame([r[:4] for r in rows], "store_id string, product_id string, current_stock long, min_stock int")
    velocity = spark.createDataFrame([(r[0], r[1], r[4]) for r in rows], "store_id string, product_id string, units_last_24h long")
    got = sorted(tuple(r) for r in transfer_plan(inventory, velocity).collect())
    assert got == [
        ("P", "S4", "S3", 3, "WARNING"),
        ("P", "S5", "S1", 5, "OUT_OF_STOCK"),
        ("P", "S5", "S2", 2, "CRITICAL"),
    ]
    assert transfer_plan(inventory.limit(0), velocity).count() == 0
