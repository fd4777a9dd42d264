"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES

WORDS = [f"{a}{b}" for a in ("ber", "lin", "tor", "sem", "vol", "dan") for b in ("a", "et", "ion", "ur", "ily", "os")]


def test_stages_keep_clean_documents_and_extra_columns(spark, tmp_path):
    random_, rows = random.Random(1), []
    for i in range(60):
        lines = [" ".join(random_.choices(WORDS, k=12)).capitalize() + "." for _ in range(4)]
        text = "\n".join(lines) if i % 6 else " | ".join(["###", "$$", "%%"] * 30)
        rows.append((i, text, "en", f"s{i % 3}", len(text), 1.5, "mine", i, None))
    rows += [(60, rows[1][1], "en", "s1", 0, 1.5, "mine", 60, None), (61, None, None, None, None, 1.5, "mine", 61, None), (62, "", "en", "s0", 0, 1.5, "mine", 62, None)]
    extra = "score double, removed string, target long, size string"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")
    labels = [(i, int(i % 6 > 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = docs
    for name, stage in STAGES:
        result = stage(spark, result, str(tmp_path)).cache()
        if name != "packing":
            assert result.columns == docs.columns
            assert result.filter("target != doc_id or score != 1.5 or removed != 'mine' or size is not null").count() == 0
            assert {r["doc_id"] for r in result.select("doc_id").collect()} >= {i for i in range(60) if i % 6} or name == "source mix"
        if name == "line dedup":
            assert result.filter("doc_id = 60").count() == 0
    assert result.count() > 0
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
