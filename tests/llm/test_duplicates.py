"""Near duplicates, repeated passages, repeated strings and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from creditflow.llm import decontamination, passages, simhash, suffix_dedup
from tests.llm.samples import documents, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Least id reachable from each id over all pairs within ``distance`` bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(spark):
    rows = texts()
    got = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"])
           for r in simhash.near_duplicates(documents(spark, rows), 3, 2).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    groups = plain_groups(prints, 2)
    assert got == {i: (prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("pair_limit", [32, 2])
def test_close_links_connect_chains_and_crowded_blocks(spark, pair_limit):
    base = 0x0123456789ABCDEF
    chain = [base ^ ((1 << 2 * i) - 1) for i in range(20)]  # each two bits from the next
    crowd = [(base ^ (0xFFFF << 48)) ^ (1 << i) ^ (1 << (i + 1) % 40) for i in range(40)]
    prints = dict(enumerate(dict.fromkeys([*chain, *crowd, 0, (1 << 64) - 1])))
    rows = [(simhash._signed(p), i) for i, p in prints.items()]
    links = simhash.close_links(spark.createDataFrame(rows, "bits long, first long"), 2, pair_limit=pair_limit).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    found = plain_groups({i: i for i in prints}, -1)
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= (found[a], found[b]) != (low, low)
            found[a] = found[b] = low
    assert found == plain_groups(prints, 2)


def test_repeated_passages_match_brute_force(spark):
    rows, window = texts(), 35
    words = {i: WORD.findall(t or "") for i, t in rows}
    count = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    want = {}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        want[doc] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], WORD.findall(r["text"] or ""))
           for r in passages.remove_repeated_passages(documents(spark, rows), window).collect()}
    assert got == want
    assert sum(n > 0 for _, n, _ in want.values()) > 10


def test_cut_passages_keeps_rows_and_columns(spark):
    docs = documents(spark, texts())
    cut = passages.cut_passages(docs)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()


def test_earlier_strings_match_brute_force(spark):
    rows, length = texts(), 50
    raw = {i: (t or "").encode() for i, t in rows}
    first: dict[bytes, int] = {}
    for doc in sorted(raw):
        for i in range(len(raw[doc]) - length + 1):
            first.setdefault(raw[doc][i:i + length], doc)
    want = {}
    for doc, data in raw.items():
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in suffix_dedup.remove_earlier_strings(documents(spark, rows), length).collect()}
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 10


def test_benchmark_passages_match_brute_force(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = texts()
    long_text = next(t for _, t in rows if t and len(t) > 20_000)
    items = [("a", " ".join(long_text.split()[50:75]).upper()), ("b", "one"), ("c", None), ("d", ""), ("e", "same, same; same"),
             ("f", "a" * 51), ("g", "same " * 11), ("h", "not in any text at all"), ("b", "one"), ("i", "日本語のテキスト。日本語のテキスト。")]
    items += [(f"s{i}", t) for i, t in rows[5:12]]
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(name)
    want = {}
    for doc, text in rows:
        w, hit, names = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        want[doc] = (len(w), len(hit), sorted(names))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"])
           for r in decontamination.contamination(documents(spark, rows), table).collect()}
    assert got == want


def test_empty_tables_and_repeated_rows(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([("a", "x y z")], "item_id string, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_earlier_strings(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(documents(spark, [(1, "x y z")]), items.limit(0)).head()["n_hit"] == 0
    import random
    text = sentence(random.Random(3), 50)
    twice = documents(spark, [(1, text), (1, text), (None, text), (2, "other")])
    assert {r["component_id"] for r in simhash.near_duplicates(twice).where("doc_id = 1 or doc_id is null").collect()} == {1}
    assert sorted(r["n_removed"] for r in passages.remove_repeated_passages(twice).collect()) == [0, 50, 50, 50]
    cleaned = suffix_dedup.remove_earlier_strings(twice).collect()
    assert sorted((r["doc_id"] or 99, r["n_removed"]) for r in cleaned) == [(1, 0), (1, 0), (2, 0), (99, len(text.encode()))]
    assert hashlib.sha256(bytes(min(cleaned, key=lambda r: r["doc_id"] or 99)["kept"])).digest() == hashlib.sha256(text.encode()).digest()


def test_rows_without_an_id_link_and_hit_by_their_own_text(spark):
    rng = random.Random(12)
    while True:  # two texts with close, different fingerprints
        text = sentence(rng, 300)
        near = text.rsplit(" ", 1)[0]
        if 1 <= (simhash.fingerprint(text) ^ simhash.fingerprint(near)).bit_count() <= 2:
            break
    docs = documents(spark, [(None, near), (5, text), (None, "alone here"), (7, "x y z"), (7, "no item"), (None, "x y z"), (None, "z")])
    groups = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == sorted([(None, 5), (5, 5), (7, 7), (7, 7), (None, 7), (None, None), (None, None)], key=str)
    hits = decontamination.contamination(docs, spark.createDataFrame([("a", "x y z")], "item_id string, text string"))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in hits.where("n_words < 10").collect()) == [
        (0, 1, 0), (0, 2, 0), (0, 3, 3), (7, 2, 0), (7, 3, 3)]


def test_columns_may_have_any_name(spark):
    text = sentence(random.Random(5), 50)
    docs = documents(spark, [(1, text), (2, text + " tail"), (3, "x y z"), (4, "other")])
    for name in ("digest", "cleaned", "shortened", "row_key", "row_name", "hit_key", "component", "first", "least", "bucket_", "n_removed"):
        docs = docs.withColumn(name, docs["source"])
    items = spark.createDataFrame([("a", "x y z")], "item_id string, text string")
    for stage in (simhash.first_of_each, passages.cut_passages, lambda d: decontamination.without_benchmark_text(d, items)):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {r["least"] for r in kept.collect()} <= {"src0", "src1", "src2"}
