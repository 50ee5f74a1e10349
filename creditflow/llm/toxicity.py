"""Score texts for toxicity with a small recurrent network, trained in numpy.

Each word enters as a vector for the word itself and the mean of vectors for
its characters (trigrams and word beginnings), so unseen spellings of known stems are recognised.  A
bidirectional gated recurrent network reads windows of words, attention pools
its states, and a document's score is that of its most toxic window.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.decontamination import LETTERS
from creditflow.llm.hashing import BASES, Words, byte_values, mix, powers, split_words, text_buffers, text_groups, word_bytes
from creditflow.session import ship_package

WINDOW = 6  # words
WORD_ROWS, GRAM_ROWS, VECTOR, STATES, ATTENTION = 1 << 13, 1 << 15, 12, 8, 8
PREFIX = 10  # bytes of a word's longest beginning
MAX_POSITIVE, MAX_NEGATIVE = 2_000, 3_000  # labelled documents that a model is trained on
SLIDE = 2048  # windows that are scored together
DECAY = 0.5  # how fast vectors of words and grams that stop mattering fall back to zero
_IS_WORD = word_bytes(letters=LETTERS)


@dataclass
class Features:
    """Distinct words of some texts: the number of each word's own vector, and of its character grams' vectors."""
    word: np.ndarray
    gram: np.ndarray
    first: np.ndarray  # where each word's grams begin


def word_features(words: Words) -> tuple[Features, np.ndarray]:
    """Features of the distinct words, and for each word of the texts its number among them."""
    _, example, number = np.unique(words.value, return_index=True, return_inverse=True)
    start, size = words.start[example], (words.end - words.start)[example]
    first = np.cumsum(size) - size
    at = np.repeat(start - first, size) + np.arange(int(size.sum()))
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += 32
    data = lower[np.frombuffer(words.data, np.uint8)]
    before, after = data[at - 1], data[np.minimum(at + 1, len(data) - 1)]
    before[first], after[first + size - 1] = 0, 0
    trigram = mix((before << np.uint64(16)) | (data[at] << np.uint64(8)) | after)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(data.astype(np.uint8)) * powers(BASES[0], len(data)), dtype=np.uint64)])
    begin = np.repeat(start, size)
    stop = np.minimum(at, begin + PREFIX - 1) + 1
    prefix = mix((sums[stop] - sums[begin]) * powers(pow(BASES[0], -1, 1 << 64), len(data))[begin])
    grams = (np.stack([trigram, prefix], axis=1).reshape(-1) % np.uint64(GRAM_ROWS)).astype(np.int64)
    return Features((words.value[example] % np.uint64(WORD_ROWS)).astype(np.int64), grams, 2 * first), number


def window_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the windows that start at every word (-1 beyond a short text's end), and each window's text."""
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, np.maximum(0, sizes - WINDOW) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < sizes[text][:, None], place + words.first[text][:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sum_by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the lines of ``values`` in each group; group -1 is left out."""
    out = np.zeros((groups, values.shape[1]), values.dtype)
    order = np.argsort(group, kind="stable")
    order = order[np.searchsorted(group[order], 0):]
    if len(order):
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        out[group[order][first]] = np.add.reduceat(values[order], first)
    return out


class Network:
    """Weights of the network, its forward pass and its gradients."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        w = lambda *shape, scale: (draw(shape) * scale).astype(np.float32)
        self.weights = {
            "words": w(WORD_ROWS, VECTOR, scale=0.1), "grams": w(GRAM_ROWS, VECTOR, scale=0.3),
            "input": w(2 * VECTOR, 6 * STATES, scale=0.3), "bias": np.zeros(6 * STATES, np.float32),
            "state": w(2, STATES, 3 * STATES, scale=0.3), "look": w(2 * STATES, ATTENTION, scale=0.3),
            "weigh": w(ATTENTION, scale=0.3), "out": w(2 * STATES, scale=0.3), "shift": np.full(1, -1, np.float32)}

    def vectors(self, f: Features) -> np.ndarray:
        """Input vector of every distinct word: its own, then the mean of its grams'."""
        if not len(f.word):
            return np.zeros((0, 2 * VECTOR), np.float32)
        size = np.diff(np.append(f.first, len(f.gram)))[:, None]
        chars = np.add.reduceat(self.weights["grams"][f.gram], f.first) / size.astype(np.float32)
        return np.concatenate([self.weights["words"][f.word], chars], axis=1)

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window; ``inputs`` are the distinct words' projected vectors, ``windows`` their numbers."""
        w, n, h = self.weights, len(windows), STATES
        inside = windows >= 0
        padded = np.concatenate([inputs, np.zeros((1, 6 * h), np.float32)])
        both = np.stack([windows, windows[:, ::-1]])
        mask = np.stack([inside, inside[:, ::-1]]).astype(np.float32)
        full = bool(inside.all())
        state, states = np.zeros((2, n, h), np.float32), np.empty((2, WINDOW, n, h), np.float32)
        for t in range(WINDOW):
            x = np.stack([padded[both[0, :, t], :3 * h], padded[both[1, :, t], 3 * h:]])
            own = state @ w["state"]
            gates = _sigmoid(x[..., :2 * h] + own[..., :2 * h])
            reset, hold = gates[..., :h], gates[..., h:]
            new = np.tanh(x[..., 2 * h:] + reset * own[..., 2 * h:])
            after = new + hold * (state - new)
            if not full:
                after = state + mask[:, :, t, None] * (after - state)
            if keep is not None:
                keep.append((state, reset, hold, new, own[..., 2 * h:], mask[:, :, t, None]))
            states[:, t] = state = after
        joined = np.concatenate([states[0], states[1, ::-1]], axis=2)
        seen = np.tanh(joined @ w["look"])
        weight = seen @ w["weigh"]
        weight[~inside.T] = -30
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * joined).sum(axis=0)
        if keep is not None:
            keep.append((joined, seen, weight, pooled, both))
        return pooled @ w["out"] + w["shift"]

    def slide(self, steps: np.ndarray) -> np.ndarray:
        """Logits of the windows that start at each of some consecutive words, given the words' inputs."""
        w, h, n = self.weights, STATES, len(steps) - WINDOW + 1
        joined = np.empty((WINDOW, 2 * h, n), np.float32)
        for way in (0, 1):
            x = np.ascontiguousarray(steps[:, 3 * h * way:3 * h * (way + 1)].T)
            x[:2 * h] *= 0.5
            turn = np.ascontiguousarray((w["state"][way] * np.repeat(np.float32([0.5, 1]), [2 * h, h])).T)
            state = np.zeros((h, n), np.float32)
            for t in range(WINDOW):
                at = WINDOW - 1 - t if way else t
                own = turn @ state
                gates, new = own[:2 * h], own[2 * h:]
                gates += x[:2 * h, at:at + n]
                np.tanh(gates, out=gates)
                gates += 1
                gates *= 0.5
                new *= gates[:h]
                new += x[2 * h:, at:at + n]
                np.tanh(new, out=new)
                state = np.subtract(state, new, out=joined[at, h * way:h * (way + 1)])
                state *= gates[h:]
                state += new
        weight = np.exp(w["weigh"] @ np.tanh(w["look"].T @ joined))
        return (weight * (w["out"] @ joined)).sum(axis=0) / weight.sum(axis=0) + w["shift"]

    def gradients(self, f: Features, windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over ``windows``, whose words are numbers into ``f``."""
        w, h, keep = self.weights, STATES, []
        vectors = self.vectors(f)
        logit = self.forward(vectors @ w["input"] + w["bias"], windows, keep)
        joined, seen, weight, pooled, both = keep.pop()
        error = (_sigmoid(logit) - label).astype(np.float32) / len(label)
        g = {"out": pooled.T @ error, "shift": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_weight = (joined * d_pooled).sum(axis=2)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["weigh"] = np.einsum("tna,tn->a", seen, d_weight)
        d_seen = d_weight[:, :, None] * w["weigh"] * (1 - seen ** 2)
        g["look"] = np.einsum("tnh,tna->ha", joined, d_seen)
        d_joined = weight[:, :, None] * d_pooled + d_seen @ w["look"].T
        d_states = np.stack([d_joined[:, :, :h], d_joined[::-1, :, h:]])
        g["state"], d_steps = np.zeros_like(w["state"]), np.empty((2, WINDOW, len(windows), 3 * h), np.float32)
        carried = np.zeros_like(d_states[:, 0])
        for t in range(WINDOW - 1, -1, -1):
            state, reset, hold, new, own, mask = keep[t]
            d = (d_states[:, t] + carried) * mask
            past = (d_states[:, t] + carried) * (1 - mask) + d * hold
            d_new = d * (1 - hold) * (1 - new ** 2)
            d_gates = np.concatenate([d_new * own * reset * (1 - reset), d * (state - new) * hold * (1 - hold)], axis=2)
            d_own = np.concatenate([d_gates, d_new * reset], axis=2)
            d_steps[:, t] = np.concatenate([d_gates, d_new], axis=2)
            g["state"] += state.transpose(0, 2, 1) @ d_own
            carried = past + d_own @ w["state"].transpose(0, 2, 1)
        d_words = np.concatenate([d_steps[0], d_steps[1, ::-1]], axis=2).reshape(-1, 6 * h)
        d_inputs = _sum_by(windows.T.reshape(-1), d_words, len(f.word))
        g["input"], g["bias"] = vectors.T @ d_inputs, d_inputs.sum(axis=0)
        d_vectors = d_inputs @ w["input"].T
        g["words"] = _sum_by(f.word, d_vectors[:, :VECTOR], WORD_ROWS)
        size = np.diff(np.append(f.first, len(f.gram)))
        g["grams"] = _sum_by(f.gram, np.repeat(d_vectors[:, VECTOR:] / size[:, None], size, axis=0), GRAM_ROWS)
        return g

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text from 0 to 1: that of its most toxic window, 0 for a text without words."""
        words = split_words(texts, _IS_WORD, lower=True)
        best = np.full(len(texts), -np.inf)
        if len(words.value):
            f, number = word_features(words)
            inputs = self.vectors(f) @ self.weights["input"] + self.weights["bias"]
            starts = words.runs(WINDOW)
            for at in range(0, len(number) - WINDOW + 1, SLIDE):
                logits = self.slide(inputs[number[at:at + SLIDE + WINDOW - 1]])
                here = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + SLIDE)]
                if len(here):
                    text, first = np.unique(words.text[here], return_index=True)
                    best[text] = np.maximum(best[text], np.maximum.reduceat(logits[here - at], first))
            size = np.diff(words.first)
            short = np.flatnonzero((size > 0) & (size < WINDOW))
            place = np.arange(WINDOW)
            windows = np.where(place < size[short, None], words.first[short, None] + place, 0)
            if len(short):
                best[short] = self.forward(inputs, np.where(place < size[short, None], number[windows], -1))
        return np.where(np.isneginf(best), 0.0, _sigmoid(best))


def _surprise(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How far each count among toxic texts exceeds its share of both counts, in standard deviations."""
    expected = (toxic + clean) * (toxic.sum() / max(1, toxic.sum() + clean.sum()))
    return np.maximum(0, (toxic - expected) / np.sqrt(expected + 1))


def _learning_words(texts: list[bytes]) -> tuple[Features, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words of all texts; number and text of every word; words and text of every window.

    Texts are taken a buffer at a time, so the hashes of single bytes never fill the memory.
    """
    values, own, grams, sizes, numbers, owners, windows, window_text = ([] for _ in range(8))
    row = distinct = 0
    for part in text_buffers(texts):
        words = split_words(part, _IS_WORD, lower=True)
        if len(words.value):
            f, number = word_features(words)
            places, text = window_words(words)
            values.append(np.unique(words.value))
            own.append(f.word)
            grams.append(f.gram)
            sizes.append(np.diff(np.append(f.first, len(f.gram))))
            numbers.append(number + distinct)
            owners.append(words.text + row)
            windows.append(np.where(places >= 0, number[places] + distinct, -1).astype(np.int32))
            window_text.append(text + row)
            distinct += len(f.word)
        row += len(part)
    if not values:
        empty = np.empty(0, np.int64)
        return Features(empty, empty, empty), empty, empty, np.empty((0, WINDOW), np.int32), empty
    _, example, renumber = np.unique(np.concatenate(values), return_index=True, return_inverse=True)
    size = np.concatenate(sizes)
    first, taken = np.cumsum(size) - size, size[example]
    start = np.cumsum(taken) - taken
    gram = np.concatenate(grams)[np.repeat(first[example] - start, taken) + np.arange(int(taken.sum()))]
    joined = np.concatenate(windows)
    return (Features(np.concatenate(own)[example], gram, start), renumber[np.concatenate(numbers)], np.concatenate(owners),
            np.where(joined >= 0, renumber[joined], -1).astype(np.int32), np.concatenate(window_text))


def _telling_words(owner: np.ndarray, f: Features, number: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How typical of toxic texts each distinct word is, by itself or by its grams; counts are of texts."""
    text, word = np.divmod(np.unique(owner * len(f.word) + number), len(f.word))
    size = np.diff(np.append(f.first, len(f.gram)))
    counts = [np.bincount(word[labels[text] == y], minlength=len(f.word)) for y in (1, 0)]
    grams = _surprise(*(np.bincount(f.gram, np.repeat(c, size), GRAM_ROWS) for c in counts))
    return np.maximum(np.maximum(_surprise(*counts), np.maximum.reduceat(grams[f.gram], f.first)) - 2.5, 0)


def train(texts: list[str | None], labels: list[int], rounds: int = 3, steps: int = 200, batch: int = 192,
          rate: float = 0.01) -> Network:
    """A network fitted to labelled texts; the same texts in the same order give the same network.

    A toxic text is mostly clean, so its label belongs to one window.  At first
    that is the window with the most telling words; each later round takes the
    window that the network scores highest.  Clean texts give the window that
    looks most toxic and another one.
    """
    network = Network()
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    labels = np.array(labels, np.float32)
    f, number, owner, windows, text = _learning_words(raw)
    if not len(owner) or len(np.unique(labels[owner])) < 2:
        network.weights["shift"][:] = 5 if len(labels) and labels.min() == 1 else -5
        network.weights["out"][:] = 0
        return network
    size = np.diff(np.append(f.first, len(f.gram)))
    told = np.append(_telling_words(owner, f, number, labels), 0).astype(np.float32)[windows].sum(axis=1)
    draw = np.random.default_rng(11)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    for step in range(rounds * steps):
        if step % steps == 0:
            if step:
                inputs = network.vectors(f) @ network.weights["input"] + network.weights["bias"]
                told = np.concatenate([network.forward(inputs, windows[a:a + 4096]) for a in range(0, len(windows), 4096)])
            order = np.lexsort((told, text))
            last = order[np.append(text[order][1:] != text[order][:-1], True)]
            positive, hard = last[labels[text[last]] == 1], last[labels[text[last]] == 0]
            clean = np.flatnonzero(labels[text] == 0)
        chosen = np.concatenate([draw.choice(positive, batch // 3), draw.choice(hard, batch // 3), draw.choice(clean, batch // 3)])
        used, inner = np.unique(windows[chosen], return_inverse=True)
        inner = inner.reshape(-1, WINDOW)
        if used[0] == -1:
            used, inner = used[1:], inner - 1
        first = np.cumsum(size[used]) - size[used]
        take = np.repeat(f.first[used] - first, size[used]) + np.arange(int(size[used].sum()))
        pace = rate * min(1, 2 * (1 - step / (rounds * steps)))
        for k, g in network.gradients(Features(f.word[used], f.gram[take], first), inner, labels[text[chosen]]).items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            fall = pace * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-6)
            network.weights[k] -= fall + (pace * DECAY * network.weights[k] if k in ("words", "grams") else 0)
    return network


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of the labelled documents that a network learns from, none of them held out.

    These are at most MAX_POSITIVE toxic and MAX_NEGATIVE other documents, the
    first in order of a hash of their id.  An id that repeats gives one text.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = lambda value, most: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = some(1, MAX_POSITIVE).unionByName(some(0, MAX_NEGATIVE))
    return docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("toxic").alias("toxic"))


def _train_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for batch in batches for r in batch.to_pylist())
    file = io.BytesIO()
    np.savez(file, **train([text for _, text, _ in rows], [toxic for _, _, toxic in rows]).weights)
    yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()])], ["weights"])


def train_on(docs: DataFrame, labels: DataFrame) -> Network:
    """A network for ``training_sample``, trained in one Spark task; only its weights reach the driver."""
    ship_package(docs.sparkSession)
    trained = training_sample(docs, labels).repartition(1).mapInArrow(_train_rows, "weights binary").first()
    if trained is None:
        return train([], [])
    network = Network()
    network.weights = dict(np.load(io.BytesIO(trained["weights"])))
    return network


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) of every document from all overlapping windows of its whole text.

    A null text or one without words scores 0; null ids and repeated rows are kept.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(network.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network()
        model.weights = sent.value
        for batch in batches:
            for row, texts in text_groups(batch):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.array(model.scores(texts), pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, whatever their ids."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels).weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network()
        model.weights = sent.value
        for batch in batches:
            for row, texts in text_groups(batch):
                yield batch.slice(row, len(texts)).filter(pa.array(model.scores(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)
