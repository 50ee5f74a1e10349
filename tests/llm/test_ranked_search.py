"""Ranked search against scores worked out document by document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from creditflow.llm import ranked_search
from tests.llm.samples import documents, sentence, texts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def slow_search(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 24])
def test_search_matches_brute_force(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    monkeypatch.setattr(ranked_search, "ITEMS_TOGETHER", 7)
    rng = random.Random(2)
    rows = texts()
    for i in range(1500):
        common = "the of and " * rng.randrange(3)
        rows.append((10_000 - i, common + sentence(rng, rng.randrange(1, 40), rng.choice([30, 3000]))))
    rows += [(20_000 + i, "equal copies of ONE text") for i in range(50)]
    items = [(f"i{i}", "the and " + sentence(rng, rng.randrange(1, 25), rng.choice([30, 900]))) for i in range(40)]
    items += [("copies", "equal COPIES, copies"), ("long", sentence(rng, 3000)), ("none", "zzz-unknown"), ("empty", ""), ("null", None)]
    docs = documents(spark, rows).withColumnRenamed("answer", "term").repartition(3)
    ranked_search.build_index(docs, f"{tmp_path}/index")
    found = ranked_search.search(spark, f"{tmp_path}/index", spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(tuple(r) for r in found.collect()) == slow_search(rows, items, 20)


def test_missing_and_repeated_ids(spark, tmp_path):
    docs = documents(spark, [(None, "red fox"), (4, "red fox"), (4, "red fox"), (1, "blue hen"), (2, "green"), (3, "grey"), (5, "black")])
    items = spark.createDataFrame([(None, "red"), ("a", "fox"), ("a", "hen"), (None, "fox")], "item_id string, text string")
    ranked_search.build_index(docs, f"{tmp_path}/index")
    found = [tuple(r)[:3] for r in ranked_search.search(spark, f"{tmp_path}/index", items).collect()]
    assert sorted(found, key=str) == sorted([
        (None, 1, 4), (None, 2, 4), (None, 3, None), ("a", 1, 1), ("a", 2, 4), ("a", 3, 4), ("a", 4, None)], key=str)


def test_empty_tables(spark, tmp_path):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    ranked_search.build_index(documents(spark, []), f"{tmp_path}/none")
    assert ranked_search.search(spark, f"{tmp_path}/none", items).count() == 0
    ranked_search.build_index(documents(spark, [(1, "word"), (2, "other")]), f"{tmp_path}/some")
    assert ranked_search.search(spark, f"{tmp_path}/some", items.limit(0)).count() == 0
