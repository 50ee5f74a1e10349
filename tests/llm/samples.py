"""Small document tables made up for these tests, with the odd rows that real corpora have."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bucket string, answer string, bits string"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}é" if rng.random() < 0.1 else f"Word{rng.randrange(words)}" for _ in range(n))


def texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Documents with exact and near copies, shared passages, nulls, empties, short texts and a long one."""
    rng = random.Random(seed)
    rows = [sentence(rng, rng.randrange(1, 150)) for _ in range(60)]
    passage, line = sentence(rng, 60), sentence(rng, 36)
    rows += [rows[3], rows[3], rows[4] + " tail", rows[5].upper(), passage, "start " + passage + "\n end"]
    rows += [f"{sentence(rng, 20)}\n{line}\t{sentence(rng, 20)}" for _ in range(8)]
    rows += [f"{line} {line}", "same " * 120, "ab" * 70, "a" * 49, "a" * 50, "a" * 51, None, "", "   \n\t ", "one", "   x\x1cy"]
    rows += [sentence(rng, 6000), "日本語のテキスト。" * 12, "日本語のテキスト。" * 11, "👍🏽 é \x00 nul"]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(7 * i - 20, rows[k]) for i, k in enumerate(order)]


def documents(spark, rows):
    """A table of ``rows`` with further columns, whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "x", "y", "z") for i, t in rows], COLUMNS)
