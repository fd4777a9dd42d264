"""Priority stock allocation: the ledger of every clean event.

Each (store, product) position folds its events in a fixed order against a
running stock that starts at the opening stock:

    window_start, restocks before sales, channel priority, event_time, event_id

A restock is always accepted and adds its units. A sale is accepted when its
quantity is at most the stock and subtracts it; otherwise it is refused and
the stock is unchanged. There are no partial fills, and a refusal does not
block later, smaller sales -- which is why a clamped running sum cannot
express the rule and the fold is sequential within a position.

Plan: the opening stock of every position is added to the event stream as a
leading "open" row (so no separate join is needed), rows are hash-partitioned
by position and sorted within partitions by the fold order in the JVM (the
sort spills to disk, so a long position never has to fit in memory), and one
Arrow-batched Python pass per partition walks the sorted rows, keeping the
stock of each of its positions. Positions are independent, so the work spreads
over all tasks; every event's columns pass through, so no join back on
event_id is needed.

A position too busy for one task (more than ``busy_rows`` events) is cut by
range partitioning into order-contiguous chunks that are walked in parallel;
chunk openings are settled by repeated parallel rounds that pass each
chunk's closing stock to the next chunk until nothing changes, which is
exact because the first chunk's opening is known (see ``_split_walk``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfledger.config import ACCEPTED, REJECTED_NO_STOCK, RESTOCK

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("resolution_status", "stock_before", "stock_after")

# A position with more events than this is walked in parallel chunks of
# about DEFAULT_CHUNK_ROWS events instead of by one task.
DEFAULT_BUSY_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 500_000

# Largest number of chunks. Their openings pass through the driver, so beyond it
# chunks grow instead; a chunk is streamed, so its size costs time, not memory.
MAX_CHUNKS = 10_000

# Columns the fold itself reads; everything else is carried through untouched.
FOLD_COLUMNS = ("store_id", "product_id", "event_id", "event_type", "quantity", "window_start",
                "channel_priority", "event_time")


# Of these, the columns that the walk reads once events are sorted.
WALK_COLUMNS = ("store_id", "product_id", "event_type", "quantity")


def event_order() -> list:
    """Sort keys of the allocation order within a position."""
    return [
        F.col("window_start"),
        F.when(F.col("event_type") == F.lit(RESTOCK), F.lit(0)).otherwise(F.lit(1)),
        F.col("channel_priority"),
        F.col("event_time"),
        F.col("event_id"),
    ]


def fold_order() -> list:
    """Sort keys of positions, and of the allocation order within each."""
    return [F.col("store_id"), F.col("product_id"), *event_order()]


def _fold_kernel(
    field_names: list[str], starts: dict | None = None, summary_only: bool = False, returned: list[str] | None = None
):
    """Build the per-partition walk as a closure, so it ships by value to
    Python workers without needing this package on their path.

    The events of a segment arrive in allocation order, those of other segments
    may lie between them. A segment is one position, or with ``starts`` one
    (chunk, position) piece whose opening stock is looked up in ``starts``;
    otherwise a segment opens with its open row. With ``summary_only`` the walk yields one row per
    segment -- its chunk, position, opening and closing stock -- instead of
    the resolved events, which keep the columns ``returned``.
    """
    idx = {name: i for i, name in enumerate(field_names)}
    accepted, rejected, restock = ACCEPTED, REJECTED_NO_STOCK, RESTOCK
    chunked = starts is not None
    keys = ["_chunk", "store_id", "product_id"] if chunked else ["store_id", "product_id"]
    kept_names = list(returned or [])

    def fold(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        places = {}  # of each segment in the lists below
        opening, stocks = [], []
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            columns = [batch.column(idx[name]) for name in keys]
            codes = np.zeros(n, dtype=np.int64)
            for column in columns:
                encoded = column.dictionary_encode(null_encoding="encode")
                codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            _, first, segment = np.unique(codes, return_index=True, return_inverse=True)
            seen = []
            for key in zip(*[column.take(pa.array(first)).to_pylist() for column in columns]):
                if key not in places:
                    places[key] = len(stocks)
                    opening.append(starts.get(key) if chunked else None)
                    stocks.append(opening[-1] or 0)
                seen.append(places[key])
            is_open = np.zeros(n, dtype=bool) if chunked else batch.column(idx["_kind"]).to_numpy() == 0
            for row in np.flatnonzero(is_open).tolist():  # open rows come before all events
                place = seen[segment[row]]
                opening[place] = batch.column(idx["_initial"])[row].as_py()
                stocks[place] = opening[place] or 0
            known = np.array([opening[place] is not None for place in seen])[segment]
            restocked = pc.fill_null(pc.equal(batch.column(idx["event_type"]), restock), False).to_numpy(zero_copy_only=False)
            quantity = pc.fill_null(batch.column(idx["quantity"]), 0).to_numpy().astype(np.int64)
            change = np.where(restocked, quantity, -quantity)
            before = []
            # Quantities are positive, so only a sale can bring the stock below zero.
            for place, units in zip(np.array(seen)[segment].tolist(), change.tolist()):
                stock = stocks[place]
                before.append(stock)
                left = stock + units
                if left >= 0 or units > 0:
                    stocks[place] = left
            if summary_only:
                continue
            before = np.array(before, dtype=np.int64)
            served = restocked | (quantity <= before)
            results = [
                pc.if_else(pa.array(served), accepted, rejected),
                pa.array(before),
                pa.array(before + np.where(served, change, 0)),
            ]
            resolved = pa.RecordBatch.from_arrays(
                [batch.column(idx[name]) for name in kept_names] + results, names=kept_names + list(RESULT_COLUMNS)
            )
            keep = known & ~is_open
            yield resolved if keep.all() else resolved.filter(pa.array(keep))
        if summary_only:
            ends = [(*key, opening[place], stocks[place]) for key, place in places.items() if opening[place] is not None]
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([end[i] for end in ends], type=kind) for i, kind in enumerate(types)],
                names=["_chunk", "store_id", "product_id", "opening", "closing"],
            )

    return fold


def _by_position(clean: DataFrame, baseline: DataFrame, carried: list[str], returned: list[str]) -> DataFrame:
    """One walk per task over all its positions: hash-partition by position, sort, walk.

    Events are sorted by time across positions, as their windows, being numbers, compare
    much faster than the codes of positions. Open rows have no window and come first.
    """
    schema = {f.name: f.dataType for f in clean.schema.fields}
    events = clean.select(
        *carried, F.lit(1).cast("int").alias("_kind"), F.lit(None).cast("bigint").alias("_initial")
    )
    opens = baseline.select(
        *[
            F.col(c) if c in ("store_id", "product_id") else F.lit(None).cast(schema[c]).alias(c)
            for c in carried
        ],
        F.lit(0).cast("int").alias("_kind"),
        F.col("initial_stock").cast("bigint").alias("_initial"),
    )
    ordered = (
        events.unionByName(opens)
        .repartition("store_id", "product_id")
        .sortWithinPartitions("window_start", "_kind", *event_order()[1:])
    )
    return _walk(ordered, clean, returned, ["_kind", "_initial"])


def _walk(ordered: DataFrame, clean: DataFrame, returned: list[str], guides: list[str], starts: dict | None = None) -> DataFrame:
    """Resolve sorted events. Only columns that the walk reads or returns leave the JVM."""
    names = list(dict.fromkeys([*returned, *WALK_COLUMNS, *guides]))
    kernel = _fold_kernel(names, starts=starts, returned=returned)
    return ordered.select(*names).mapInArrow(kernel, _output_schema(clean, returned))


def _output_schema(clean: DataFrame, carried: list[str]) -> T.StructType:
    by_name = {f.name: f for f in clean.schema.fields}
    return T.StructType(
        [by_name[c] for c in carried]
        + [
            T.StructField("resolution_status", T.StringType()),
            T.StructField("stock_before", T.LongType()),
            T.StructField("stock_after", T.LongType()),
        ]
    )


_SEGMENT_SCHEMA = T.StructType([
    T.StructField("_chunk", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("opening", T.LongType()),
    T.StructField("closing", T.LongType()),
])


def _chunk_starts(segments: list, openings: dict, ends: dict | None) -> dict:
    """Opening stock of every (chunk, position) piece.

    The first piece of a position opens at the position's opening stock;
    each later piece opens at the closing stock of the piece before it, as
    walked in the previous round (or, before any walk, the all-accept
    estimate of it, floored at zero).
    """
    starts = {}
    previous = {}
    for chunk, store, product, net in segments:
        pos = (store, product)
        if pos not in openings:
            continue
        if pos not in previous:
            start = openings[pos]
        elif ends is None:
            prev_key, prev_start, prev_net = previous[pos]
            start = max(0, prev_start + prev_net)
        else:
            start = ends.get(previous[pos][0])
        key = (chunk, store, product)
        starts[key] = start
        previous[pos] = (key, start, net)
    return starts


def _split_walk(events: DataFrame, baseline: DataFrame, carried: list[str], returned: list[str], rows: int,
                chunk_rows: int, scratch: str) -> DataFrame:
    """Walk very busy positions in order-contiguous chunks, in parallel.

    Range partitioning on (position, allocation order) cuts each busy
    position into consecutive chunks of about ``chunk_rows`` events, each
    walked by its own task. A chunk's opening stock is the closing stock of
    the chunk before it: every round walks all chunks in parallel from the
    current opening guesses and passes each closing stock on to the next
    chunk, until no opening changes. The first chunk of a position opens at
    its true stock, so after round k the first k chunks are exact and the
    fixpoint is the exact ledger; because low stock makes walks from
    different openings meet, a few rounds usually suffice. Only one small
    row per chunk travels to the driver per round.
    """
    spark = events.sparkSession
    chunks = min(MAX_CHUNKS, max(1, -(-rows // chunk_rows)))
    path = f"{scratch}/chunks"
    (
        events.select(*carried)
        .repartitionByRange(chunks, *fold_order())
        .withColumn("_chunk", F.spark_partition_id().cast("bigint"))
        .write.mode("overwrite").parquet(path)
    )
    table = spark.read.parquet(path)
    signed = F.when(F.col("event_type") == F.lit(RESTOCK), F.col("quantity")).otherwise(-F.col("quantity"))
    segments = sorted(
        (r["_chunk"], r["store_id"], r["product_id"], r["net"])
        for r in table.groupBy("_chunk", "store_id", "product_id")
        .agg(F.sum(signed.cast("bigint")).alias("net"))
        .collect()
    )
    openings = {
        (r["store_id"], r["product_id"]): r["initial_stock"]
        for r in baseline.select("store_id", "product_id", "initial_stock").collect()
    }
    ordered = (
        table.repartition("_chunk")
        .sortWithinPartitions(F.col("_chunk"), *fold_order())
        .persist()
    )
    try:
        starts = _chunk_starts(segments, openings, None)
        ends: dict = {}
        dirty = None
        needed = ["_chunk", "store_id", "product_id", "event_type", "quantity"]
        for rounds in range(1, len(segments) + 2):
            # Only chunks whose opening changed need walking again.
            source = ordered if dirty is None else ordered.filter(F.col("_chunk").isin(sorted(dirty)))
            walked = source.select(*needed).mapInArrow(
                _fold_kernel(needed, starts=starts, summary_only=True), _SEGMENT_SCHEMA
            ).collect()
            ends.update({(r["_chunk"], r["store_id"], r["product_id"]): r["closing"] for r in walked})
            following = _chunk_starts(segments, openings, ends)
            if following == starts:
                break
            dirty = {key[0] for key, value in following.items() if starts.get(key) != value}
            starts = following
        log.info("split walk of %d chunk pieces settled in %d rounds", len(segments), rounds)
        return _materialize(_walk(ordered, events, returned, ["_chunk"], starts), f"{scratch}/walked")
    finally:
        ordered.unpersist()


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def busy_positions(clean: DataFrame, min_rows: int) -> list:
    """Positions with more than ``min_rows`` events: at most rows / min_rows
    of them, so the list is small by construction."""
    counts = clean.groupBy("store_id", "product_id").count().filter(F.col("count") > F.lit(min_rows))
    return [(r["store_id"], r["product_id"], r["count"]) for r in counts.collect()]


def allocate(
    clean: DataFrame,
    baseline: DataFrame,
    busy_rows: int | None = None,
    chunk_rows: int | None = None,
    scratch: str | None = None,
    returned: list[str] | None = None,
    busy: list | None = None,
) -> DataFrame:
    """Resolve every clean event against its position's running stock.

    ``clean`` needs the fold columns (store_id, product_id, event_id,
    event_type, quantity, window_start, channel_priority, event_time); any
    other columns are carried through, except existing result columns, which
    are replaced. Events of positions missing from ``baseline`` are dropped,
    as an inner join would. Returns the carried columns plus
    resolution_status, stock_before and stock_after (bigint); with ``returned``,
    only those of the carried columns.

    Positions with more than ``busy_rows`` events are split into chunks of
    about ``chunk_rows`` events walked in parallel (see :func:`_split_walk`);
    the rest get one walk each. They are counted unless given as ``busy``
    (see :func:`busy_positions`).
    """
    carried = [c for c in clean.columns if c not in RESULT_COLUMNS]
    missing = [c for c in FOLD_COLUMNS if c not in carried]
    if missing:
        raise ValueError(f"allocation needs columns {missing}")
    busy_rows = DEFAULT_BUSY_ROWS if busy_rows is None else busy_rows
    chunk_rows = DEFAULT_CHUNK_ROWS if chunk_rows is None else chunk_rows
    returned = carried if returned is None else list(returned)
    busy = busy_positions(clean, busy_rows) if busy is None else busy
    if not busy:
        return _by_position(clean, baseline, carried, returned)
    spark = clean.sparkSession
    keys = ["store_id", "product_id"]
    busy_keys = F.broadcast(spark.createDataFrame([(s, p) for s, p, _ in busy], "store_id string, product_id string"))
    if scratch is None:
        from shelfledger.sources.tables import scratch_folder

        scratch = scratch_folder(spark, "busy-positions")
    quiet = _by_position(
        clean.join(busy_keys, keys, "left_anti"), baseline.join(busy_keys, keys, "left_anti"), carried, returned
    )
    split = _split_walk(
        clean.join(busy_keys, keys, "left_semi"),
        baseline.join(busy_keys, keys, "left_semi"),
        carried,
        returned,
        sum(n for _, _, n in busy),
        chunk_rows,
        scratch,
    )
    return quiet.unionByName(split.select(*quiet.columns))
