"""Periodic runs against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from creditflow.llm.periodic_runs import collapse_runs, periodic_runs
from tests.llm.samples import documents, texts


def slow_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_match_brute_force():
    rng = random.Random(4)
    for trial in range(400):
        groups = []
        for _ in range(rng.randrange(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(0, 70))]
            if words and rng.random() < 0.6:
                words = (words[:rng.randrange(1, 20)] * 9)[:rng.randrange(1, 90)] + words
            groups.append(words)
        least = rng.choice([2, 5, 12])
        flat = np.array([w for g in groups for w in g], np.uint64)
        text = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        start, end, period = periodic_runs(flat, text, least)
        want, at = [], 0
        for g in groups:
            want += [(s + at, n, q) for s, n, q in slow_runs(g, least)]
            at += len(g)
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == want


def test_documents_are_collapsed(spark):
    rng = random.Random(8)
    rows = texts()
    for i in range(40):
        part = " ".join(f"w{rng.randrange(6)}" for _ in range(rng.randrange(1, 40)))
        rows.append((5000 + i, f"Begin here\n{' '.join([part] * rng.randrange(1, 9))}\tand end"))
    rows += [(None, "x " * 20), (None, "x " * 20), (7, "y " * 13)]
    docs = documents(spark, rows).withColumnRenamed("answer", "runs")
    found = sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["text"], r["n_words"], [tuple(x) for x in r["runs"]])
                   for r in collapse_runs(docs).collect())
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words, 12) if len(words) < 3000 else []
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        want.append((i is not None, i or 0, " ".join(kept), len(words), runs))
    assert found == sorted(want)


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
