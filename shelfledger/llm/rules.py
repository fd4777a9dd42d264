"""Quality rules: a table of thresholds compiled into one projection.

Measures of length, symbols, stop words, repetition and lines are column
expressions, and every row of ``RULES`` becomes one comparison, so a corpus is
judged in a single scan without shuffles or user functions.

Defined results: a null or empty text has no words and fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.text import words

WINDOW = 8

#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by this are or from "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la que el en y los se del las un por con no una su para es al "
    "le les et des du une dans qui au sur est pour pas par"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie from ``at_least`` to ``at_most``; an open end is None."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: What a text must fulfil beyond the base rule.
RULES = (
    Rule("symbols_per_word", at_most=0.5),
    Rule("stop_word_share", at_least=0.05),
    Rule("duplicate_line_share", at_most=0.5),
    Rule("mean_word_length", at_least=2.0, at_most=15.0),
)


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts that rules are made of.

    ``n_repeat_words`` counts words inside 8-word windows that occur twice or
    more in the text. Window digests are built by doubling (1, 2, 4, 8 words);
    where some repeat, they are sorted with their positions, and every repeated
    window covers 8 words or as many as up to the next one. Digests have 64
    bits, so two different windows of a text of a million words are mixed up
    with a chance below 1 in 10 million.
    """
    df = docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    df = df.withColumn("_lines", F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = (
        df.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).cast("long"))
        .withColumn("_1", F.transform("_words", lambda w: F.xxhash64(w)))
    )
    for step, (short, long) in zip((1, 2, 4), (("_1", "_2"), ("_2", "_4"), ("_4", "_8")), strict=True):
        later = F.slice(F.col(short), step + 1, F.greatest(F.size(short), F.lit(1)))
        df = df.withColumn(long, F.zip_with(F.col(short), later, lambda a, b: F.xxhash64(a, b)))
    n_windows = F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")
    df = df.withColumn("_windows", F.slice("_8", 1, n_windows))
    placed = F.arrays_zip(F.col("_windows").alias("digest"), F.sequence(F.lit(0), F.size("_windows") - 1).alias("at"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_placed", F.when(repeats, F.sort_array(placed)))
    again = F.filter(
        "_placed",
        lambda w, i: F.coalesce(w["digest"] == F.get("_placed", i + 1)["digest"], F.lit(False))
        | F.coalesce(w["digest"] == F.get("_placed", i - 1)["digest"], F.lit(False)),
    )
    df = df.withColumn("_again", F.sort_array(F.transform(again, lambda w: w["at"])))
    covered = F.transform("_again", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    df = df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
    return df.drop("_words", "_lines", "_1", "_2", "_4", "_8", "_windows", "_placed", "_again")


def ratios() -> dict[str, Column]:
    """Each measure that a rule may name, from the counts of :func:`measured`."""
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_share": F.col("n_stop_words") / n_words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "mean_word_length": F.col("word_chars") / n_words,
    }


def compiled(rules: Sequence[Rule]) -> Column:
    """All rules as one condition."""
    measures, verdict = ratios(), F.lit(True)
    for rule in rules:
        if rule.at_least is not None:
            verdict = verdict & (measures[rule.measure] >= rule.at_least)
        if rule.at_most is not None:
            verdict = verdict & (measures[rule.measure] <= rule.at_most)
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the counts, ``base_failed`` (under 20 words, or over 30% of them
    repeated) and ``kept``."""
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured(docs).withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & compiled(rules))
