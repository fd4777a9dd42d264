"""Secret scan that links the parts of a credential.

Labelled secrets, access key ids and long hexadecimal runs are reported
wherever they stand. Weaker signs (a user name, a bare 40-character key, a
service address) are common in harmless text, so they are only reported when
the parts that would complete them stand nearby: parts become intervals of
their document, and an interval join within the scope keeps the candidates
whose complement is there.

Matches are located without user functions: the pieces between matches and the
matches themselves alternate, so a running sum of their lengths gives every
position, in code points.

Defined results: a null or empty text has no spans; rows that repeat an id and
a text get the same result; rows that repeat only the id are told apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.llm.text import row_key
from shelfledger.sources.tables import materialize, scratch_folder


@dataclass(frozen=True)
class Part:
    """A kind of credential part.

    ``group`` is the capture group that must have ``least`` characters, ``role``
    what the part is in a credential, and ``needs`` the roles that must stand
    within the scope for it to be reported (none: always reported).
    """

    kind: str
    pattern: str
    group: int
    least: int
    role: str
    needs: tuple[str, ...] = ()


PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    Part("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    Part("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
    Part("user", r"""(?i)\b(user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 2, 3, "identifier", ("secret",)),
    Part("key", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-f0-9]*[A-Zg-z+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40, "secret", ("identifier",)),
    Part("endpoint", r"""(?:https?|jdbc:[a-z0-9]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D"'<>]+""", 0, 8, "endpoint", ("identifier", "secret")),
)
#: Kinds that are reported wherever they stand.
BASE_KINDS = tuple(part.kind for part in PARTS if not part.needs)
#: A text without a match of this has no part at all; most texts end here.
ANY_PART = r"""(?i:password|passwd|secret|token|api_?key|user|username|login|client_?id)["']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{24}|://|[A-Za-z0-9+/]{40}"""
#: Code points between a weak candidate and its complement.
SCOPE = 200


def _matches(text: Column, part: Part, rank: int) -> Column:
    """Each match of a part with the length of the piece before it."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
    zipped = F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), found.alias("found"), checked.alias("checked"))
    return F.transform(
        F.slice(zipped, 1, F.size(found)),
        lambda m, i: F.struct(
            F.lit(rank).alias("rank"),
            i.alias("nth"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["found"]).alias("length"),
            (F.length(m["checked"]) >= part.least).alias("valid"),
        ),
    )


def credential_parts(docs: DataFrame) -> DataFrame:
    """All parts, one row each: ``doc_id, text_key, rank, start, end``.

    ``docs`` needs ``doc_id, text_key, matches``.
    """
    each = docs.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.explode("matches").alias("m"))
    in_text = W.partitionBy("doc_id", "text_key", "m.rank").orderBy("m.nth")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(in_text)
    return (
        each.withColumn("end", end)
        .filter("m.valid")
        .selectExpr("doc_id", "text_key", "m.rank as rank", "end - m.length as start", "end")
    )


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The parts to report: strong ones, and weak ones whose complement is within ``scope``.

    The join runs on bins of the text as wide as the scope. A complement is put
    in every bin that its interval, widened by the scope, touches; a candidate
    only in that of its start. Bins bound how many parts can meet.
    """
    roles = F.array(*[F.lit(part.role) for part in PARTS])
    role = F.get(roles, F.col("rank"))
    reach = parts.select(
        F.col("doc_id").alias("r_doc"),
        F.col("text_key").alias("r_key"),
        role.alias("r_role"),
        (F.col("start") - scope).alias("r_from"),
        (F.col("end") + scope).alias("r_to"),
    )
    reach = reach.withColumn("r_bin", F.explode(F.sequence(F.floor(F.col("r_from") / scope), F.floor(F.col("r_to") / scope))))
    report = parts.filter(F.col("rank") < len(BASE_KINDS))
    for rank, part in enumerate(PARTS):
        if part.needs:
            weak = parts.filter(F.col("rank") == rank).withColumn("bin", F.floor(F.col("start") / scope))
            for need in part.needs:
                weak = weak.join(
                    reach.filter(F.col("r_role") == need),
                    F.expr("doc_id <=> r_doc and text_key = r_key and bin = r_bin and start between r_from and r_to"),
                    "left_semi",
                )
            report = report.unionByName(weak.drop("bin"))
    return report


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind as listed, joined by commas."""
    kinds = F.array(*[F.lit(part.kind) for part in PARTS])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def _count_of_kind(spans: str, rank: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id``, a count per strong
    kind (``n_assign, n_access, n_hex``), ``base_spans`` of these, and
    ``spans`` with the linked weak parts."""
    text = F.col("text")
    matches = F.concat(*[_matches(text, part, rank) for rank, part in enumerate(PARTS)])
    found = docs.select(
        "doc_id", row_key(text).alias("text_key"), F.when(text.rlike(ANY_PART), matches).alias("matches")
    )
    found = materialize(found, scratch_folder(docs.sparkSession, "secret-matches"))
    parts = credential_parts(found.filter("matches is not null"))
    parts = materialize(parts, scratch_folder(docs.sparkSession, "credential-parts"))
    span = F.struct("start", "rank", "end")
    per_text = linked(parts, scope).groupBy("doc_id", "text_key").agg(F.collect_list(span).alias("all"))
    strong = F.filter(F.coalesce("all", F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")), lambda s: s["rank"] < len(BASE_KINDS))
    counts = [_count_of_kind("strong", rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)]
    return (
        found.alias("f")
        .join(per_text.alias("p"), F.expr("f.doc_id <=> p.doc_id and f.text_key = p.text_key"), "left")
        .select("f.doc_id", "p.all", strong.alias("strong"))
        .select("doc_id", *counts, _listed(F.col("strong")).alias("base_spans"), F.coalesce(_listed(F.col("all")), F.lit("")).alias("spans"))
    )
