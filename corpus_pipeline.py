"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that the next
one gets as ``docs``. All but the last return the columns of ``documents``.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``
and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.classifier import fit, labelled_sample, with_quality
from shelfledger.llm.jaccard import near_duplicate_classes
from shelfledger.llm.jobs import GOOD
from shelfledger.llm.lines import dedup_lines
from shelfledger.llm.mixing import mix_documents
from shelfledger.llm.packing import pack_documents
from shelfledger.sources.tables import materialize, scratch_folder


def _with_rest_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the used ones in one, so that no name can clash."""
    return docs.select(*used, F.struct(*[F.col(name) for name in docs.columns if name not in used]).alias("_rest"))


def _with_columns_of(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, those set aside included. ``n_chars`` follows the text."""
    columns = [F.col(name if name in result.columns else f"_rest.{name}").alias(name) for name in docs.columns]
    return result.select(*columns).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line classifier rejects."""
    model = fit(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = with_quality(_with_rest_aside(docs, "doc_id", "text"), model).filter(F.col("score") >= GOOD)
    return _with_columns_of(scored.drop("score"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document holds, and documents of which nothing is left."""
    deduped = dedup_lines(_with_rest_aside(docs, "doc_id", "text"))
    some_left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_columns_of(deduped.filter(some_left).select("doc_id", "text", "_rest"), docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = near_duplicate_classes(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return _with_columns_of(mix_documents(_with_rest_aside(docs, "doc_id", "source", "text")), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batch, slot and text of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram jaccard", one_of_each_class),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), scratch_folder(spark, name.replace(" ", "-")))
    return docs
