"""Remove word passages that occur more than once in a corpus.

A count-min sketch first finds the windows of words that may be repeated; only
those are then grouped exactly.  The sketch never misses a repeated window, so
it is enough to find the windows that it named wrongly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.columns import unused_name
from creditflow.llm.hashing import BASES, SPACES, Words, cover, run_hashes, split_words, text_buffers, word_bytes
from creditflow.llm.repeats import bucket_rows, bucketed, plan_layout, possibly_repeated, repeated_cells
from creditflow.session import ship_package

_IS_WORD = word_bytes(spaces=SPACES)


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and two independent hashes of its words."""
    at = words.runs(length)
    return at, run_hashes(words.value, length)[at], run_hashes(words.value, length, BASES[1])[at]


def _window_keys(texts: list[bytes], length: int) -> np.ndarray:
    found = [_windows(split_words(part, _IS_WORD), length)[1] for part in text_buffers(texts)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _without(text: bytes, start: np.ndarray, removed: np.ndarray) -> bytes:
    """``text`` without its removed words and the white space after each of them."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    edges = np.append(start, len(text))[turns].tolist()
    cuts = [0, *edges, len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def cut_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with every column and row as it is, but ``text`` without repeated passages and ``n_chars`` to match.

    Only texts that lose words are joined back, so the others stay byte for
    byte.  What a text loses depends on nothing else in its row, so rows find
    their cleaned text by a digest of the old one and ids may be missing or repeated.
    """
    digest, short = unused_name(docs, "digest"), unused_name(docs, "shortened")
    cleaned = _cleaned(docs, window).where("n_removed > 0").select(
        F.col("digest").alias(digest), F.col("text").alias(short)).dropDuplicates([digest])
    joined = docs.join(cleaned, F.sha2(F.col("text").cast("binary"), 256) == F.col(digest), "left")
    changed = {"text": F.coalesce(short, "text"),
               "n_chars": F.when(F.col(short).isNotNull(), F.length(short).cast("long")).otherwise(F.col("n_chars"))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document as (doc_id, n_words, n_removed, text) without its repeated passages.

    A word goes if it lies in a window of ``window`` words that also starts
    anywhere else in the corpus, the same document included; all copies go.
    Words are runs of bytes other than ASCII white space, unchanged.  A text
    that loses nothing stays as it is; otherwise the white space after a
    removed word goes with it.  A null text has no words and stays null; so
    does a null id, and repeated rows repeat each other's windows.
    """
    return _cleaned(docs, window).drop("digest")


def _cleaned(docs: DataFrame, window: int) -> DataFrame:
    """The columns of ``remove_repeated_passages`` and, for texts that lose words, the SHA-256 digest of the old text."""
    ship_package(docs.sparkSession)
    layout = plan_layout(docs, keys_per_byte=0.2)
    texts = bucketed(docs, layout)
    answers = repeated_cells(texts, lambda raw: _window_keys(raw, window), layout)

    def candidates(rows: pa.Table, known: pa.Table) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """Words by buffer, and of every possibly repeated window: its first word in the bucket and its hashes."""
        _, raw = bucket_rows(rows)
        parts, found, before = [], [], 0
        for part in text_buffers(raw):
            words = split_words(part, _IS_WORD)
            at, one, two = _windows(words, window)
            parts.append(words)
            found.append((at + before, one, two))
            before += len(words.start)
        at, one, two = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.uint64)] * 3
        maybe = possibly_repeated(one, known, layout)
        return parts, at[maybe].astype(np.int64), one[maybe], two[maybe]

    def exact_keys(rows: pa.Table, known: pa.Table) -> pa.Table:
        names = ["one", "two", "bucket", "word", "times"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        if not rows.num_rows:
            return pa.Table.from_arrays([pa.array([], k) for k in kinds], names)
        _, at, one, two = candidates(rows, known)
        order = np.lexsort((two, one))
        at, one, two = at[order], one[order], two[order]
        new = np.ones(len(at), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        first = np.flatnonzero(new)
        times = np.minimum(np.diff(np.append(first, len(at))), 2)
        columns = [one[first].view(np.int64), two[first].view(np.int64),
                   np.full(len(first), rows.column("bucket")[0].as_py()), at[first], times]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    grouped = texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        exact_keys, "one long, two long, bucket int, word int, times int")
    once = (grouped.groupBy("one", "two").agg(F.sum("times").alias("times"), F.min("bucket").alias("bucket"),
                                              F.min("word").alias("word"))
            .where("times = 1").select("bucket", F.lit(None).cast("int").alias("shard"),
                                       F.lit(None).cast("binary").alias("answer"), "word"))
    known = answers.withColumn("word", F.lit(None).cast("int")).unionByName(once)

    def clean(rows: pa.Table, known: pa.Table) -> pa.Table:
        names = ["doc_id", "n_words", "n_removed", "text", "digest"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        if not rows.num_rows:
            return pa.Table.from_arrays([pa.array([], k) for k in kinds], names)
        is_answer = known.column("answer").is_valid()
        parts, at, _, _ = candidates(rows, known.filter(is_answer))
        wrong = known.filter(known.column("word").is_valid()).column("word").to_numpy()
        size = sum(len(w.start) for w in parts)
        removed = cover(np.setdiff1d(at, wrong), window, size)
        ordered, raw = bucket_rows(rows)
        out, row, before = [], 0, 0
        original = ordered.column("text").to_pylist()
        for words in parts:
            offset = 0
            for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                gone = removed[before + a:before + b]
                n = int(gone.sum())
                text, digest = original[row], None
                if n:
                    digest = hashlib.sha256(raw[row]).hexdigest()
                    text = _without(raw[row], words.start[a:b] - offset, gone).decode("utf-8", "replace")
                out.append((b - a, n, text, digest))
                offset += len(raw[row]) + 1
                row += 1
            before += len(words.start)
        return pa.Table.from_arrays([ordered.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds[1:]))], names)

    return texts.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, text string, digest string")
