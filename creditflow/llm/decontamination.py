"""Find benchmark passages in documents by winnowed fingerprints.

From every ``window`` consecutive words one run of ``gram`` words is kept as a
fingerprint: the one with the least hash.  Two texts that share ``window``
words keep the same run, so joining fingerprints misses no shared passage.
Each hit is then extended to the windows around it, which must match in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.columns import unused_name
from creditflow.llm.hashing import mix, run_hashes, split_words, text_groups, word_bytes
from creditflow.session import ensure_checkpoint_dir, ship_package

LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTER_BITS = 1 << 23


def _least_runs(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash (leftmost if tied) among ``span`` runs from each of ``starts``."""
    around = hashes[starts[:, None] + np.arange(span)] if len(starts) else np.empty((0, span), np.uint64)
    return np.unique(starts + around.argmin(axis=1)) if len(starts) else starts


def _fingerprints(words, window: int, gram: int, short: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, positions of fingerprints, their hashes, hash of the window at every word) for each window length.

    A length below ``window`` is that of whole short items; their run is the whole window.
    """
    tagged = lambda length: mix(run_hashes(words.value, length) + np.uint64(length))
    if len(words.value) >= window:
        grams = run_hashes(words.value, gram)
        at = _least_runs(grams, words.runs(window), window - gram + 1)
        yield window, at, grams[at], tagged(window)
    for length in short:
        if len(words.value) >= length:
            whole = tagged(length)
            at = words.runs(length)
            yield length, at, whole[at], whole


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def item_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """(item_id, length, print, whole): the windows of every item and the fingerprints inside each of them."""
    is_word = word_bytes(letters=LETTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item_id").to_pylist()
            for row, texts in text_groups(batch):
                for i, text in enumerate(texts):
                    words = split_words([text], is_word, lower=True)
                    n = len(words.value)
                    out = []
                    for length, at, prints, whole in _fingerprints(words, window, gram, [n] if 0 < n < window else []):
                        span = length - gram + 1 if length == window else 1
                        for place, value in zip(at.tolist(), _signed(prints)):
                            low, high = max(0, place - span + 1), min(place, n - length)
                            out += [(names[row + i], length, value, w) for w in _signed(whole[low:high + 1])]
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                            ["item_id", "length", "print", "whole"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, length int, print long, whole long").distinct()


def _bit_filter(prints: DataFrame) -> np.ndarray:
    """A bit field of fixed size that has a bit set for every fingerprint."""
    words = prints.groupBy(F.expr(f"pmod(print, {FILTER_BITS}) div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(print, 64) as int))")).alias("bits"))
    field = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.toLocalIterator():  # FILTER_BITS / 64 rows at most
        field[row["word"]] = row["bits"]
    return field


def document_hits(docs: DataFrame, field, short: list[int], window: int, gram: int) -> DataFrame:
    """(row_key, doc_id, n_words, hits) per row; hits are fingerprints in the bit field with the windows around them.

    ``row_key`` is a hash of id and text.
    """
    is_word = word_bytes(letters=LETTERS)
    schema = "row_key long, doc_id long, n_words long, hits array<struct<print:bigint,start:bigint,length:int,whole:bigint>>"
    hit = pa.struct([("print", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("whole", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = field.value
        for batch in batches:
            for row, texts in text_groups(batch):
                words = split_words(texts, is_word, lower=True)
                hits: list[list] = [[] for _ in texts]
                for length, at, prints, whole in _fingerprints(words, window, gram, short):
                    cell = (prints.view(np.int64) % FILTER_BITS)
                    maybe = (bits[cell // 64] >> (cell % 64)) & 1 == 1
                    span = length - gram + 1 if length == window else 1
                    for place, value in zip(at[maybe].tolist(), _signed(prints[maybe])):
                        doc = int(words.text[place])
                        begin, stop = int(words.first[doc]), int(words.first[doc + 1])
                        for start in range(max(begin, place - span + 1), min(place, stop - length) + 1):
                            hits[doc].append({"print": value, "start": start - begin, "length": length,
                                              "whole": int(whole[start].view(np.int64))})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").slice(row, len(texts)), batch.column("doc_id").slice(row, len(texts)),
                     pa.array(np.diff(words.first)), pa.array(hits, pa.list_(hit))], ["row_key", "doc_id", "n_words", "hits"])

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keyed.mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any shared window), and item_ids with such windows.

    Words are runs of ASCII letters and digits and characters beyond ASCII,
    ignoring the case of A-Z.  An item shorter than ``window`` words must
    occur as a whole; one without words, or a null text, matches nothing.
    Repeated items count once and an item without an id hits words but is not
    listed.  Every row is judged by its own text, also if its id is missing or
    repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    wanted = item_windows(items, window, gram).checkpoint()
    short = [r["length"] for r in wanted.select("length").where(F.col("length") < window).distinct().collect()]
    field = spark.sparkContext.broadcast(_bit_filter(wanted))
    found = document_hits(docs, field, sorted(short), window, gram).checkpoint()

    near = found.where(F.size("hits") > 0).select("row_key", F.inline("hits"))
    shared = near.join(wanted, ["print", "length", "whole"])
    spots = shared.select("row_key", "start", "length").distinct()
    covered = (spots.select("row_key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
               .distinct().groupBy("row_key").agg(F.count(F.lit(1)).alias("n_hit")))
    named = shared.groupBy("row_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    hit = covered.join(named, "row_key")
    return found.select("row_key", "doc_id", "n_words").join(hit, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """``docs`` without the rows that share a window of words with an item.

    Rows go by a hash of id and text, so an id may be missing or repeated.
    """
    row_key = F.xxhash64("doc_id", "text")
    hit = contamination(docs.select(row_key.alias("doc_id"), "text"), items, window, gram).where("n_hit > 0")
    name = unused_name(docs, "hit_key")
    return docs.join(hit.select(F.col("doc_id").alias(name)), row_key == F.col(name), "left_anti")
