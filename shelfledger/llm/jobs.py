"""The operators bound to the tables of a data folder.

Each job takes ``(spark, folder)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.centroids import cluster_vectors
from shelfledger.llm.classifier import fit, held_out, labelled_sample, with_quality
from shelfledger.llm.jaccard import near_duplicate_classes
from shelfledger.llm.lines import dedup_lines
from shelfledger.llm.mixing import mix_plan, with_draws, with_taken
from shelfledger.llm.neighbours import nearest
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.pages import extract_main_text
from shelfledger.llm.repetition import collapse_runs
from shelfledger.llm.rules import judge
from shelfledger.llm.secrets import scan_secrets
from shelfledger.llm.substrings import remove_repeated_passages
from shelfledger.llm.toxicity import fit_on_labels, with_toxicity
from shelfledger.sources.tables import materialize, scratch_folder

#: Probability of being good from which a document counts as good.
GOOD = 0.3
#: Probability of being toxic from which a document counts as toxic.
TOXIC = 0.5


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat, or nearly repeat, an earlier line."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document and whether it passes the base rule and the rule table."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(_documents(spark, folder).select("doc_id", "text")).select("doc_id", *counts, "base_failed", "kept")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials per document, with a digest of those of the base kinds."""
    found = scan_secrets(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes of each document."""
    drawn = with_draws(_documents(spark, folder).select("doc_id", "source", "text")).drop("text")
    drawn = materialize(drawn, scratch_folder(spark, "mix-draws"))
    return with_taken(drawn, mix_plan(drawn)).select("doc_id", "size", "source_size", "target", "taken")


def length_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The padded batch, slot and text of every piece of every document."""
    return pack_documents(_documents(spark, folder).select("doc_id", "text"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without passages that earlier documents hold."""
    kept = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ngram_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    return near_duplicate_classes(_documents(spark, folder).select("doc_id", "text"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings by cosine for every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = fit(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    predicted = (F.col("score") >= GOOD).cast("int").alias("predicted")
    return with_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    scored = with_toxicity(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings of 64 components, with a digest of each centroid."""
    vectors, clusters = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = clusters.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    about = ("cluster_inertia", "inertia", "centroid_sha256")
    return vectors.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *about)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each text, the run with most periods, and digests
    of all runs and of the text with every run cut to its first period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    most = F.reduce(  # runs are in order, so the first one wins a tie
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    listed = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
