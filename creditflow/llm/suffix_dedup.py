"""Remove byte strings that an earlier document already holds, by sorting suffixes column by column.

Every string of ``length`` bytes has an anchor: the run of ANCHOR bytes inside
it with the least hash.  Equal strings have equal anchors at the same place, so
anchors that may be repeated are cut out with the bytes around them and equal
anchors meet in one task.  There all pieces, aligned at their anchors, are
sorted together: from the last column to the first, each piece gets one more
symbol per round, and the order of the suffixes and the common prefixes of
neighbours are updated from those of the round before.  Neighbours that share
``length`` bytes form a class, and all but its earliest document lose them.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.hashing import BASES, byte_values, cover, mix, powers, run_hashes, text_buffers
from creditflow.llm.repeats import bucket_of, bucket_rows, bucketed, plan_layout, possibly_repeated, repeated_cells
from creditflow.session import ship_package

LAST = np.iinfo(np.int64).max


def shared_windows(pieces: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For every piece, a bit for each window start that an earlier document's piece shares at the same column.

    ``pieces`` has a line of bytes per piece; only windows that start from
    column ``low`` to ``high`` count.  Columns are spooled to a file and read
    back one after the other, so memory holds one column, the order and the
    common prefixes, whatever the width.
    """
    n, width = pieces.shape
    order, common = np.arange(n), np.zeros(n, np.uint8)
    shared = np.zeros(n, np.int64)
    with tempfile.TemporaryFile() as columns:
        np.ascontiguousarray(pieces.T).tofile(columns)
        for column in range(width - 1, -1, -1):
            columns.seek(column * n)
            symbols = np.fromfile(columns, np.uint8, n)[order]
            moved = np.argsort(symbols, kind="stable")
            symbols = symbols[moved]
            cuts = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), n]
            following, renewed = common[1:], np.zeros(n, np.uint8)
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:  # least common prefix between each two neighbours of the new order
                    places = moved[a:b]
                    renewed[a + 1:b] = np.minimum.reduceat(following[:places[-1]], places[:-1]) + 1
            order, common = order[moved], renewed
            if column + length <= width:
                fits = ((low <= column) & (column <= high))[order]
                owner = np.where(fits, doc[order], LAST)
                classes = np.flatnonzero(common < length)
                earliest = np.repeat(np.minimum.reduceat(owner, classes), np.diff(np.append(classes, n)))
                shared[order[fits & (owner > earliest)]] |= 1 << column
    return shared


@dataclass
class Anchors:
    """Anchors of a buffer of texts: the position and hash of each, and the number of its text."""
    at: np.ndarray
    value: np.ndarray
    text: np.ndarray


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, Anchors]:
    """The joined bytes of ``texts``, where each begins, and the anchor of every string of ``length`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *(len(t) for t in texts)])
    size, span = length // 2, length - length // 2 + 1
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return data, begins, Anchors(empty, np.empty(0, np.uint64), empty)
    hashes = run_hashes(byte_values(data), size)
    ranked = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        reach += step
    inside = text[:len(data) - length + 1] == text[length - 1:]
    at = (ranked[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    return data, begins, Anchors(at, hashes[at], text[at])


def _anchor_keys(texts: list[bytes], length: int) -> np.ndarray:
    found = [find_anchors(part, length)[2].value for part in text_buffers(texts)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _piece_keys(pieces: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of each piece and its window columns."""
    key = np.empty(len(pieces), np.uint64)
    for a in range(0, len(pieces), 1 << 15):
        part = slice(a, a + (1 << 15))
        key[part] = (byte_values(pieces[part]) * powers(BASES[0], pieces.shape[1])).sum(axis=1, dtype=np.uint64)
    return mix(key + low.astype(np.uint64) * np.uint64(BASES[1]) + high.astype(np.uint64) * np.uint64(BASES[2]))


def _pieces(data: np.ndarray, begins: np.ndarray, at: np.ndarray, text: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes around each anchor (0 beyond its text), its first and last window column, and a hash of all three."""
    before = length - length // 2
    width = before + length
    left = at - before
    padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
    pieces = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
    low, high = np.maximum(0, begins[text] - left), np.minimum(before, begins[text + 1] - length - left)
    edge = np.flatnonzero((low > 0) | (begins[text + 1] < left + width))
    column = np.arange(width)
    inside = (column >= low[edge, None]) & (column < (begins[text + 1] - left)[edge, None])
    pieces[edge] *= inside
    return pieces, low, high, _piece_keys(pieces, low, high)


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document as (doc_id, n_bytes, n_removed, n_spans, kept) without strings that an earlier one holds.

    A byte of a document's UTF-8 text goes if it lies in a string of
    ``length`` bytes that also starts in a document with a smaller doc_id.
    ``kept`` has the remaining bytes; a cut may fall inside a character.
    Strings never cross documents.  A null text is empty, a null id counts as
    later than all others, and rows that repeat an id count as one document.
    """
    ship_package(docs.sparkSession)
    layout = plan_layout(docs, keys_per_byte=4 / length)
    texts = bucketed(docs, layout)
    answers = repeated_cells(texts, lambda raw: _anchor_keys(raw, length), layout)
    before = length - length // 2

    def candidates(rows: pa.Table, known: pa.Table) -> tuple[pa.Table, list[bytes], list]:
        """Rows and texts of the bucket; by buffer, its first row and the anchors that may be repeated with their pieces."""
        ordered, raw = bucket_rows(rows)
        ids = ordered.column("doc_id").fill_null(LAST).to_numpy()
        parts, row = [], 0
        for part in text_buffers(raw):
            data, begins, anchors = find_anchors(part, length)
            parts.append((row, data, begins, anchors))
            row += len(part)
        keys = [p[3].value for p in parts]
        maybe = possibly_repeated(np.concatenate(keys) if keys else np.empty(0, np.uint64), known, layout)
        out, offset = [], 0
        for row, data, begins, anchors in parts:
            chosen = maybe[offset:offset + len(anchors.at)]
            offset += len(anchors.at)
            at, text = anchors.at[chosen], anchors.text[chosen]
            out.append((row, begins, at, anchors.value[chosen], ids[row + text], *_pieces(data, begins, at, text, length)))
        return ordered, raw, out

    schema = "part int, piece binary, columns int, doc_id long"

    def cut_out(rows: pa.Table, known: pa.Table) -> pa.Table:
        names = ["part", "piece", "columns", "doc_id"]
        kinds = [pa.int32(), pa.binary(), pa.int32(), pa.int64()]
        tables = [pa.Table.from_arrays([pa.array([], k) for k in kinds], names)]
        if rows.num_rows:
            _, _, found = candidates(rows, known)
            seen = np.empty(0, np.uint64)
            for _, _, _, value, doc, pieces, low, high, key in found:
                fresh, first = np.unique(key, return_index=True)  # the bucket's earliest document speaks for the others
                new = ~np.isin(fresh, seen)
                first, seen = first[new], np.concatenate([seen, fresh[new]])
                width = pieces.shape[1]
                packed = np.ascontiguousarray(pieces[first])
                binary = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(
                    np.arange(len(first) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(packed)])
                tables.append(pa.Table.from_arrays(
                    [pa.array((value[first] % np.uint64(layout.buckets)).astype(np.int32)), binary,
                     pa.array((low[first] * width + high[first]).astype(np.int32)), pa.array(doc[first])], names))
        return pa.concat_tables(tables)

    def settle(rows: pa.Table) -> pa.Table:
        """Pieces whose earliest document keeps some of their windows, with a bit for each window it loses."""
        pieces = np.frombuffer(b"".join(rows.column("piece").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        (low, high), doc = np.divmod(rows.column("columns").to_numpy(), pieces.shape[1]), rows.column("doc_id").to_numpy()
        lost = shared_windows(pieces, low, high, doc, length)
        every = (np.int64(1) << (high.astype(np.int64) + 1)) - (np.int64(1) << low.astype(np.int64))
        keeps = pa.array(lost != every)
        key = _piece_keys(pieces, low, high).view(np.int64)
        return pa.Table.from_arrays([rows.column("doc_id"), pa.array(key), pa.array(lost)], ["doc_id", "key", "lost"]).filter(keeps)

    cut = texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(cut_out, schema)
    settled = cut.groupBy("part").applyInArrow(settle, "doc_id long, key long, lost long")
    settled = settled.withColumn("bucket", bucket_of(F.nullif("doc_id", F.lit(LAST)), layout))
    known = answers.unionByName(settled, allowMissingColumns=True)

    def clean(rows: pa.Table, known: pa.Table) -> pa.Table:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        if not rows.num_rows:
            return pa.Table.from_arrays([pa.array([], k) for k in kinds], names)
        ordered, raw, found = candidates(rows, known.filter(known.column("answer").is_valid()))
        own = known.filter(known.column("key").is_valid())
        pair = lambda doc, key: mix(doc.astype(np.uint64) * np.uint64(BASES[0]) + key.view(np.uint64))
        settled = pair(own.column("doc_id").to_numpy(), own.column("key").to_numpy())
        order = np.argsort(settled)
        settled, lost = settled[order], own.column("lost").to_numpy()[order]
        out = []
        for row, begins, at, _, doc, _, low, high, key in found:
            marks = (np.int64(1) << (high + 1)) - (np.int64(1) << low)
            if len(settled):
                wanted = pair(doc, key)
                place = np.minimum(np.searchsorted(settled, wanted), len(settled) - 1)
                marks = np.where(settled[place] == wanted, lost[place], marks)
            starts = [at[(marks >> column) & 1 == 1] - before + column for column in range(before + 1)]
            gone = cover(np.concatenate(starts), length, int(begins[-1]))
            for i, (a, b) in enumerate(zip(begins.tolist(), begins[1:].tolist())):
                removed, text = gone[a:b], raw[row + i]
                n = int(removed.sum())
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum()) if n else 0
                out.append((b - a, n, spans, np.frombuffer(text, np.uint8)[~removed].tobytes() if n else text))
        return pa.Table.from_arrays([ordered.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds[1:]))], names)

    return texts.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
