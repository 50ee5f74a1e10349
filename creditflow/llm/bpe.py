"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A partition's new words are encoded together: every adjacent pair of symbols
is mapped to all its positions, and merges are applied rank by rank to all of
them at once.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.session import ship_package

# How the vocabulary's published pattern splits text into words before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNEVEN_SPACE = regex.compile(r" \s")
TEXT_TOGETHER = 8 << 20


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the remaining bytes, in
    order, take the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def words_of(piece: str) -> list[str]:
    """The words of a piece; the pattern is spared where letters are followed by at most one full stop or comma."""
    if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
        return [piece]
    if piece[-1] in ".," and piece[1:-1].isalpha() and (piece[0] == " " or piece[0].isalpha()):
        return [piece[:-1], piece[-1]]
    return WORD_PATTERN.findall(piece)


def encode_texts(texts: Iterable[str], special: dict[str, int],
                 encode_words: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Packed ids of every text, encoding each distinct word of all texts once.

    A space before a non-space character always begins a word, so a text is
    cut there, and each distinct piece gets a number; ``spaced`` holds pieces
    without that space.  Only text with other runs of white space needs the pattern.
    """
    splitter = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    following = count()
    plain: defaultdict[str | int, int] = defaultdict(following.__next__)
    spaced: defaultdict[str, int] = defaultdict(following.__next__)
    rows = []
    for text in texts:
        row: list[int] = []
        for part in splitter.split(text) if splitter else [text]:
            if part in special:
                row.append(plain[special[part]])
            elif UNEVEN_SPACE.search(part) or part[-1:] == " ":
                row.extend(map(plain.__getitem__, WORD_PATTERN.findall(part)))
            elif part:
                head, *rest = part.split(" ")
                if head:
                    row.append(plain[head])
                row.extend(map(spaced.__getitem__, rest))
        rows.append(row)
    pieces: list[str | int] = [0] * (len(plain) + len(spaced))
    for piece, number in plain.items():
        pieces[number] = piece
    for piece, number in spaced.items():
        pieces[number] = " " + piece
    words = [[] if piece.__class__ is int else words_of(piece) for piece in pieces]
    single = list({word for found in words for word in found})
    ids = dict(zip(single, encode_words(single)))
    packed = [piece.to_bytes(4, "little") if piece.__class__ is int else
              ids[found[0]] if len(found) == 1 else b"".join([ids[word] for word in found])
              for piece, found in zip(pieces, words)]
    return [b"".join(map(packed.__getitem__, row)) for row in rows]


class Vocabulary:
    """Ids, merges and special tokens of a byte-level vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_id = np.array([ids[bytes([b])] for b in range(256)])
        self.merges: list[tuple[int, int, int]] = []
        for pair in spec["model"]["merges"]:
            left, right = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges.append((ids[left], ids[right], ids[left + right]))
        self.size = max(self.token) + 1
        keys = np.array([left * self.size + right for left, right, _ in self.merges], np.int64)
        self.pair_key, self.pair_rank = np.unique(keys, return_index=True)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols, or -1 where there is none."""
        key = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where((self.pair_key[at] == key) & (left >= 0) & (right >= 0), self.pair_rank[at], -1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers, merging all words together.

        The symbols of all words stand in one row with a gap around each word.
        ``places`` maps the rank of a pair to all its positions.  Active ranks
        are applied in ascending order, each to all its positions at once, and
        the lists of the pairs that this creates are extended.  Positions that
        an earlier merge has changed are left out when their pair's turn comes.
        """
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(w) for w in raw], np.int64)
        stops = np.cumsum(lengths + 1)
        row = np.full(int(stops[-1]) + 1 if len(raw) else 1, -1, np.int64)
        inner = np.ones(len(row), bool)
        inner[0] = inner[stops] = False
        row[inner] = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        after, before = np.arange(1, len(row) + 1), np.arange(-1, len(row) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(ranks: np.ndarray, at: np.ndarray) -> None:
            found = ranks >= 0
            ranks, at = ranks[found], at[found]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
                if rank in places:
                    places[rank].append(at[a:b])
                else:
                    places[rank] = [at[a:b]]
                    heapq.heappush(active, rank)

        add(self._ranks(row[:-1], row[1:]), np.arange(len(row) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            at = places.pop(rank)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            follower = after[at]
            fits = (row[at] == left) & (row[follower] == right)
            at, follower = at[fits], follower[fits]
            if left == right and len(at) > 1:  # in a row of equal symbols, every other pair is merged
                number = np.arange(len(at))
                begins = np.concatenate([[True], at[1:] != follower[:-1]])
                chosen = (number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0
                at, follower = at[chosen], follower[chosen]
            if not len(at):
                continue
            end = after[follower]
            row[at], row[follower] = merged, -2
            after[at], before[end] = end, at
            start = before[at]
            add(self._ranks(np.concatenate([row[start], row[at]]), np.concatenate([row[at], row[end]])),
                np.concatenate([start, at]))
        row = row[row != -2][1:]
        stops = np.flatnonzero(row == -1)
        packed = row.astype("<u4").tobytes()
        starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
        return [packed[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; special tokens in a text become their ids."""
        return encode_texts(texts, self.special, self.merge_words)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, special tokens included; bytes that are not valid UTF-8 become U+FFFD."""
        token = self.token
        return b"".join([token[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


def read_text_file(spark, path: str) -> str:
    """A small definition file, from the local disk of the Spark driver or any file system Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).head()[0]


_loaded: dict[int, Vocabulary] = {}


def worker_vocabulary(definition) -> Vocabulary:
    """The task's vocabulary, kept by its Python worker between tasks."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(definition.value)
    return _loaded[key]


def gathered(batches: Iterable[pa.RecordBatch], size: int = TEXT_TOGETHER) -> Iterator[pa.Table]:
    """Consecutive rows of a partition in tables of about ``size`` bytes; encoding many texts at once is cheaper."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            held.append(batch.slice(at, 512))
            if sum(b.nbytes for b in held) >= size:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.  A
    null text has no tokens, like an empty one; repeated rows and null ids are
    kept, and other columns are dropped.  The vocabulary file is sent to the
    executors once; its size does not depend on the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_text_file(spark, vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(definition)
        for part in gathered(batches):
            ids = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
            rows = pa.Table.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                ["doc_id", "ids", "n_tokens"])
            yield from rows.to_batches(max_chunksize=512)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from its packed ``ids``; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_text_file(spark, vocabulary_path))
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [None if i is None else vocabulary.decode(i) for i in part.column("ids").to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))
