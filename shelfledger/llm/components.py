"""Connected components of links between numbered items, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.sources.tables import materialize, scratch_folder


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every item to the least of them (or the item itself).

    With ``larger_only`` the larger neighbours move, else the smaller ones.
    """
    both = links.union(links.select("y", "x"))
    seen = both if larger_only else both.filter("x > y")
    least = seen.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("least"))
    joined = seen.join(least, "x")
    moved = joined.filter("y > x") if larger_only else joined.filter("y != least")
    pairs = moved.select(F.col("y").alias("x"), F.col("least").alias("y"))
    if not larger_only:
        pairs = pairs.union(least.selectExpr("x", "least as y"))
    return pairs.filter("x != y").distinct()


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` for each item in ``links`` (``x, y``); the component
    is named by its smallest item.

    Alternates two steps that pull links towards the smallest item around
    (Kiveris et al., Connected Components in MapReduce and Beyond) until every
    item hangs on the smallest of its component. Each round is written out, so
    a lost executor costs one round.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).filter("x != y").distinct()
    before = None
    while True:
        links = materialize(_towards_least(_towards_least(links, True), False), scratch_folder(spark, "components"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("x").alias("doc_id"), F.col("y").alias("component")).union(
        links.select("y", F.col("y")).distinct()
    )
