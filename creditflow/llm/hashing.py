"""Hashes of words, word runs and byte runs over many texts at once, as numpy arrays.

Texts are joined into one byte buffer and hashed with running sums of
polynomials modulo 2**64, so a run of any length costs the same.  Sums are
mixed before use; equal runs always get equal hashes, in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
SPACES = b" \t\n\v\f\r"
BUFFER_BYTES = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[2]))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BUFFER_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def run_hashes(values: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values (``len(values) - length + 1`` of them)."""
    n = len(values)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), n - length + 1)
    return mix((sums[length:] - sums[:n - length + 1]) * back)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_bytes(*, spaces: bytes | None = None, letters: bytes | None = None) -> np.ndarray:
    """Which byte values belong to words: all but ``spaces``, or ``letters`` and everything beyond ASCII."""
    table = np.zeros(256, bool)
    if spaces is not None:
        table[:] = True
        table[list(spaces)] = False
    else:
        table[list(letters or b"")] = True
        table[128:] = True
    return table


@dataclass
class Words:
    """Words of several texts: byte span, hash and text number of each, and where each text's words begin."""
    data: bytes
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    text: np.ndarray
    first: np.ndarray  # per text, and one past the last

    def runs(self, length: int) -> np.ndarray:
        """Word numbers at which a run of ``length`` words of one text starts."""
        if len(self.text) < length:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.text[:len(self.text) - length + 1] == self.text[length - 1:])


def split_words(texts: list[bytes], is_word: np.ndarray, lower: bool = False) -> Words:
    """The words of ``texts`` in order; with ``lower``, hashes ignore the case of A-Z."""
    data = b" ".join([*texts, b""])
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = is_word[raw]
    turns = np.diff(inside)
    start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    table = np.where(is_word, _BYTE_VALUES, np.uint64(0))
    if lower:
        table[65:91] = table[97:123]
    if len(start):
        sums = np.add.reduceat(table[raw] * powers(BASES[0], len(raw)), start)
        value = mix(sums * powers(pow(BASES[0], -1, 1 << 64), len(raw))[start])
    else:
        value = np.empty(0, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
    first = np.concatenate([[0], np.searchsorted(start, ends)]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, value, text, first)


def text_groups(batch: pa.RecordBatch | pa.Table, column: str = "text",
                size: int = BUFFER_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(row number, texts) for consecutive rows of about ``size`` bytes together; a null text is empty."""
    group: list[bytes] = []
    held = at = 0
    for row, value in enumerate(batch.column(column)):
        text = (value.as_py() or "").encode("utf-8", "surrogatepass")
        if group and held + len(text) > size:
            yield at, group
            group, held, at = [], 0, row
        group.append(text)
        held += len(text) + 1
    if group:
        yield at, group


def text_buffers(texts: list[bytes]) -> list[list[bytes]]:
    """Consecutive texts in lists of about one hashing buffer."""
    size = np.cumsum([len(t) for t in texts]) // BUFFER_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def cover(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from any of ``starts``."""
    begun = np.bincount(starts, minlength=size + 1)
    ended = np.bincount(np.minimum(starts + length, size), minlength=size + 1)
    return np.cumsum(begun - ended)[:size] > 0
