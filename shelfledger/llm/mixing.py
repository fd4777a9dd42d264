"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus by its weight, up to a number of
epochs. A source whose target exceeds its size gives all its documents once
for each complete epoch; what is left of the target is filled by a weighted
sample of its documents. The sample follows Efraimidis and Spirakis: a
document draws an exponential key, divided by its quality weight, and
documents are taken in the order of their keys until the words add up to the
budget.

No source is ever sorted as a whole. Keys fall into order-preserving buckets;
bucket totals say which bucket holds the end of the budget, and only that
bucket's documents are put in order. The outcome of a source is one cut point
(key and id), which every document compares itself with.

Defined results: a null or empty text has size 0 and is never taken; a null
source is a source of its own, last in order; rows repeating an id at the cut
share what is left of the budget evenly; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.llm.text import word_count
from shelfledger.operators.joins import sized_broadcast
from shelfledger.sources.tables import materialize, scratch_folder

#: Largest number of sources whose plan is broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def quality_weight(text: Column, size: Column) -> Column:
    """Sampling weight from 0.1 to 1, largest where words have an ordinary length.

    Symbol noise, tables and glued words move the mean length of words away
    from what prose has, so such documents are drawn later.
    """
    mean_length = (F.length(text) - size + 1) / F.greatest(size, F.lit(1))
    return F.greatest(F.lit(0.1), 1 / (1 + F.abs(F.coalesce(mean_length, F.lit(0.0)) - 5.5) / 4))


def with_draws(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``size`` (words) and ``draw`` (the document's exponential key)."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return sized.withColumn("draw", -F.log(uniform) / quality_weight(F.col("text"), F.col("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Word targets per source: ``source, source_size, target``.

    Sources in code point order take the weights in turn. Targets share the
    total by weight and stop at ``max_epochs`` times the source's size; the
    excess goes to the others by weight. With sources sorted by size over
    weight, a source is capped exactly when its cap is below its share of what
    the sources before it leave over, so two running sums settle all targets.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", cycle[(F.row_number().over(order) - 1) % len(weights)]).withColumn(
        "cap", F.col("source_size") * F.lit(max_epochs)
    )
    smallest_first = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    from_here = smallest_first.rowsBetween(W.currentRow, W.unboundedFollowing)
    before = smallest_first.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = weighted.withColumn("level", left / F.sum("weight").over(from_here))
    capped = F.col("cap") < F.col("level") * F.col("weight")
    # Past the first source that isn't capped the level can only fall, so the largest one is the shared one.
    shared_level = F.max(F.when(~capped, F.col("level"))).over(whole)
    target = F.when(capped, F.col("cap").cast("double")).otherwise(shared_level * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def cut_points(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the fractional epoch of each source ends.

    Returns ``source, source_size, target, epochs, cut_draw, cut_id, cut_share``:
    documents with a smaller (draw, id) than the cut are taken once more, those
    at the cut with the share ``cut_share`` of their words.
    """
    rest = F.greatest(F.round(F.col("target") - F.col("epochs") * F.col("source_size")), F.lit(0.0)).cast("long")
    budgets = targets.withColumn(
        "epochs", F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))).cast("long")
    ).withColumn("budget", rest)
    n_buckets = max(64, int(drawn.count() ** 0.5))
    # The mean distribution function of keys over the range of weights: it keeps their order and spreads them.
    spread = sum((1 - F.exp(-F.col("draw") * weight) for weight in (0.125, 0.25, 0.5, 1.0)), F.lit(0.0)) / 4
    bucket = F.floor(spread * n_buckets)
    drawn = drawn.filter(F.col("size") > 0).withColumn("bucket", bucket)
    running = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    buckets = (
        drawn.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    )
    ends = (
        buckets.alias("b")
        .join(budgets.alias("t"), F.expr("b.source <=> t.source"))
        .filter("b.before < t.budget and t.budget <= b.before + b.words")
        .selectExpr("b.source", "b.bucket", "b.before", "t.budget")
    )
    in_order = W.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    cuts = (
        drawn.alias("d")
        .join(ends.alias("e"), F.expr("d.source <=> e.source and d.bucket = e.bucket"))
        .groupBy("d.source", "d.draw", "d.doc_id")
        .agg(F.sum("d.size").alias("words"), F.first("e.before").alias("start"), F.first("e.budget").alias("budget"))
        .withColumn("start", F.col("start") + F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .filter("start < budget and budget <= start + words")
        .selectExpr("source", "draw as cut_draw", "doc_id as cut_id", "(budget - start) / words as cut_share")
    )
    return (
        budgets.alias("t")
        .join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
        .select("t.*", "c.cut_draw", "c.cut_id", "c.cut_share")
        .drop("budget")
    )


def mix_plan(drawn: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source with its target and cut point, small enough to broadcast up to a bound."""
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = cut_points(drawn, source_targets(sizes, weights, max_epochs))
    return materialize(plan, scratch_folder(drawn.sparkSession, "mix-plan"))


def with_taken(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words that the mix takes of each row."""
    plan = sized_broadcast(plan.withColumnRenamed("source", "plan_source"), BROADCAST_SOURCES)
    order = F.struct(F.col("draw"), F.col("doc_id"))
    cut = F.struct(F.col("cut_draw"), F.col("cut_id"))
    once_more = (
        F.when(F.col("cut_draw").isNull(), F.lit(0))
        .when(order < cut, F.col("size"))
        .when(order == cut, F.floor(F.col("size") * F.col("cut_share") + 0.5))
        .otherwise(F.lit(0))
    )
    return (
        drawn.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
        .withColumn("taken", (F.col("epochs") * F.col("size") + once_more).cast("long"))
        .drop("plan_source", "epochs", "cut_draw", "cut_id", "cut_share")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, in whole copies.

    The document at a source's cut is given whole if at least half of its
    words fit the budget.
    """
    columns = docs.columns
    digest = with_draws(docs.select("doc_id", "source", "text")).drop("text")
    plan = mix_plan(materialize(digest, scratch_folder(docs.sparkSession, "mix-draws")), weights, max_epochs)
    taken = with_taken(with_draws(docs), plan)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (
        taken.filter(F.col("taken") > 0)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*columns)
    )
