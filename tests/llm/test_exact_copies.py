"""Exact copies against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import re

from creditflow.llm.exact_copies import drop_copies, find_copies
from tests.llm.samples import documents, texts


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_match_brute_force(spark):
    rows = [*texts(), (9001, "ÄB c"), (9002, "äB c"), (9003, "Äb C")]
    rows += [(10_000 + i, "Shared by MANY rows" if i % 3 else "shared by many ROWS") for i in range(900)]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(lowered(text), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    docs = documents(spark, rows).repartition(7)
    found = find_copies(docs)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["digest"])) for r in found.collect()} == want
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (3, "A"), (3, "a"), (2, "a"), (None, "b"), (None, "B"), (None, None), (5, ""), (5, "other"), (5, "other")]
    docs = documents(spark, rows)
    found = [(lowered(t), *r) for t in ("a", "b", "", "other") for r in sorted(
        (r["keep_id"] or 0, r["group_size"], r["kept"]) for r in find_copies(docs).collect()
        if bytes(r["digest"]) == hashlib.sha256(t.encode()).digest())]
    assert found == [("a", 3, 4, False)] * 3 + [("a", 3, 4, True), ("b", 0, 2, False), ("b", 0, 2, True),
                                                ("", 5, 2, False), ("", 5, 2, True), ("other", 5, 2, False), ("other", 5, 2, True)]
    clashing = docs.withColumn("row_name", docs["doc_id"])
    assert sorted((r["doc_id"] or 0, lowered(r["text"])) for r in drop_copies(clashing).collect()) == [
        (0, "b"), (3, "a"), (5, ""), (5, "other")]


def test_no_documents(spark):
    none = documents(spark, [])
    assert find_copies(none).count() == drop_copies(none).count() == 0
