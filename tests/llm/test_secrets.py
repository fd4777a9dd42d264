"""Secret spans against Python's own matching. All credentials are made up for these tests."""

from __future__ import annotations

import random
import re

from shelfledger.llm.secrets import scan_secrets

KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for nth, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        found += [(m.start(), nth, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def test_counts_and_spans_equal_plain_matching(spark):
    random_ = random.Random(8)
    parts = ['token = "abc123def"', "PassWord:short", "password: 12345", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0123456789abcdef" * 2, "abcdef0123", "é prose", "secret=" + "af" * 14, "api_key='x.y-z_1=' ", "\n"]
    rows = [(i, " ".join(random_.choices(parts, k=random_.randrange(0, 9)))) for i in range(300)] + [(900, None), (901, "")]
    got = {r["doc_id"]: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        spans, row = base_spans(text or ""), got[doc_id]
        assert row["base_spans"] == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[2] == kind for s in spans) for kind in KINDS]
        assert set(filter(None, row["base_spans"].split(","))) <= set(row["spans"].split(","))
