"""Periodic runs: stretches of a text in which the same words come round again and again.

Every run of words whose length is a power of two gets a name, equal runs the
same one, built by pairing the names of its halves.  Runs that occur once in
their text stay unnamed, so ordinary prose needs few names beyond short runs.

A stretch of period q holds a named run that starts at a multiple of its own
length and returns after q words, within four times that length.  Later
occurrences of such runs therefore propose all periods.  Occurrences at equal,
overlapping steps form a progression; its members repeat the period of its step,
which shorter runs have proposed already.  Names also show in a few steps how
far a proposed period reaches to either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.hashing import BASES, SPACES, mix, split_words, text_groups, word_bytes
from creditflow.session import ship_package

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _name_repeated(key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs more than once and a number for each key, ordered by number and place."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    same = key[1:] == key[:-1]
    repeated = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    number = np.cumsum(np.concatenate([[True], ~same])[repeated])
    return place[order][repeated], number


def _proposals(place: np.ndarray, number: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places at which equal runs of ``length`` words start, at distances that are theirs to propose."""
    spread = number * np.int64(size + 4 * length) + place
    step = np.diff(spread)
    begins = np.flatnonzero(place % length == 0)
    first = np.searchsorted(spread, spread[begins] + 2 * length - 1)
    beyond = np.searchsorted(spread, spread[begins] + 4 * length - 2, side="right")
    if length > 1:
        turns = np.concatenate([np.flatnonzero(np.diff(step)) + 1, [len(step)]])
        follows = begins < len(step)
        within = begins[follows]
        overlaps = step[within] <= length
        last = turns[np.searchsorted(turns, within, side="right")]
        first[follows] = np.where(overlaps, np.maximum(first[follows], last + 1), first[follows])
    count = np.maximum(beyond - first, 0)
    later = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(place[begins], count), place[later]


def periodic_runs(words: np.ndarray, text: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every periodic run, ordered by start and period.

    ``words`` are hashes and ``text`` says which text each belongs to.  A run has
    at least two periods and ``least_words`` words, and is as long as it can be.
    """
    size = len(words)
    names, pairs = [], []
    length, place = 1, np.arange(size)
    key = mix(words + text.astype(np.uint64) * np.uint64(BASES[1]))
    while len(place):
        place, number = _name_repeated(key, place)
        if not len(place):
            break
        name = np.zeros(size + 1, np.int64)
        name[place] = number
        names.append(name)
        pairs.append(_proposals(place, number, length, size))
        place = np.flatnonzero((name[:size - length] > 0) & (name[length:size] > 0))
        key = name[place] * (number[-1] + 1) + name[place + length]
        length *= 2
    if not pairs:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    here, there = (np.concatenate(side) for side in zip(*pairs))
    period = there - here
    start, end = here.copy(), there.copy()
    for level in reversed(range(len(names))):
        name, length = names[level], 1 << level
        known = name[np.minimum(end - period, size)]
        end += length * ((known > 0) & (known == name[end]))
        before = start - length
        known = name[np.maximum(before, 0)]
        start -= length * ((before >= 0) & (known > 0) & (known == name[np.maximum(before, 0) + period]))
    enough = end - start >= np.maximum(least_words, 2 * period)
    start, end, period = start[enough], end[enough], period[enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(least_words: int):
    is_word = word_bytes(spaces=SPACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_groups(batch):
                words = split_words(texts, is_word)
                start, end, period = periodic_runs(words.value, words.text, least_words)
                places = len(words.value) + 1
                repeated = np.cumsum(np.bincount(start + period, minlength=places) - np.bincount(end, minlength=places)) > 0
                of_text = np.searchsorted(start, words.first)
                inside = start - words.first[words.text[start]]
                kept = []
                for number, text in enumerate(texts):
                    parts = text.split()
                    if of_text[number] < of_text[number + 1]:
                        parts = compress(parts, ~repeated[words.first[number]:words.first[number + 1]])
                    kept.append(b" ".join(parts))
                runs = pa.StructArray.from_arrays([pa.array(inside), pa.array(end - start), pa.array(period)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), runs),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row: its periodic runs, and its words with each run told once.

    Words lie between ASCII white space and are numbered from 0.  A run is a
    stretch of at least ``least_words`` words and two periods in which words one
    period apart are identical, and which no neighbouring word extends; its
    period is the smallest one.  ``runs`` are ordered by start, then period.
    ``text`` joins, by single spaces, the words that are in the first period of
    every run that they belong to.

    Rows are judged one by one: null and repeated ids are carried along.  A null
    text has no words, no runs and an empty ``text``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_collapse(least_words), SCHEMA)
