"""Line cleaning, page text, site quality and toxicity on made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np

from creditflow.llm import line_cleaning, page_text, site_quality, toxicity
from creditflow.llm.decontamination import LETTERS
from creditflow.llm.hashing import split_words, word_bytes
from tests.llm.samples import documents, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_line_counts_match_brute_force(spark):
    rows = texts() + [(9000, "a b c a b c a\n# $ x | y\n\n# $ x | y\nz"), (9001, "a a a a"), (9002, "x y\r\nx y\n x y\nx y")]
    got = {r["doc_id"]: r for r in line_cleaning.clean_lines(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_documents_of_page_furniture_are_rejected(spark):
    rng = random.Random(5)
    prose = "\n".join(sentence(rng, 12, 5000) + "." for _ in range(8))
    menu = "\n".join(f"Home | {sentence(rng, 3, 5000)} | Shop | Contact | Sign in" for _ in range(12))
    got = {r["doc_id"]: r for r in line_cleaning.clean_lines(documents(
        spark, [(1, prose), (2, prose[:200] + "\n" + menu), (3, prose + "\nAccept cookies")])).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, False, True]
    assert "cookies" not in got[3]["text"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home page</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie">We use cookies</div>
{begin}<h1>A &amp; B</h1><p>First  <b>bold</b>
 text&nbsp;here, one two three four five.</p><div class="ad">Buy now</div><p>Second &#233;t&eacute; block with several words.</p>{end}
<div class="comments"><p>I like this a lot, dear author, thank you for it</p></div><footer>All rights reserved</footer></body></html>"""
WANT = "A & B\nFirst bold text here, one two three four five.\nSecond été block with several words."


def test_main_text_of_pages(spark):
    pages = [PAGE.format(begin="<article>", end="</article>"), PAGE.format(begin="<div class='post'>", end="</div>"),
             None, "", "<p>", "just text", "<p>unclosed <b>tag", "<!-- open comment"]
    table = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(table).collect()}
    assert got == {0: WANT, 1: WANT, 2: "", 3: "", 4: "", 5: "just text", 6: "unclosed tag", 7: ""}
    assert page_text.extract_main_text(table.limit(0)).count() == 0


def test_class_names_and_empty_drawings_never_lose_the_text(spark):
    body = PAGE.format(begin="<article>", end="</article>")
    post = PAGE.format(begin="<div class='post'>", end="</div>")
    pages = [body.replace("<body>", '<body class="no-sidebar">'), post.replace("<body>", '<body class="sidebar menu">'),
             body.replace("<body>", '<body><div class="sidebar">').replace("</body>", "</div></body>"),
             body.replace("<article>", '<article class="related" id="share">'), post.replace("<body>", '<body><div class="has-banner">'),
             post.replace("<h1>", "<svg/><h1>"), body.replace("<h1>", '<svg class="i" /><h1>').replace("<footer>", "<svg><text>x</text></svg><footer>")]
    pages = [body, *pages, '<div class="page sidebar-right"><p>one two three</p></div>']
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(table).collect()}
    assert got == dict.fromkeys(range(8), WANT) | {8: "one two three"}


def test_stray_quotes_in_tags_neither_lose_text_nor_show():
    weights = {"p": 1.0, "article": 1.0}
    for tag in ("<p data-x=it's>", '<p title="5" tall">', "<p title = 'a > b'>", '<p title="it\'s > that" =x>', "<p 'a'\"b\">", "<p a=b=\">\">"):
        page = f"<article>{tag}One two three.</p><p>Don't lose \"this\".</p></article>"
        assert page_text.main_text(page, weights) == "One two three.\nDon't lose \"this\".", tag


def test_long_broken_pages_take_time_in_proportion():
    pieces = [("<a ", ""), ("<a x='", ""), ("<! ", ""), ("<div>", "</none>"), ("<article></article>", ""), ("<p><div>", "</p>"), ("<", "")]
    for first, second in pieces:
        page = "<p>text</p>" + first * (500_000 // len(first)) + second * (500_000 // len(first))
        begin = time.process_time()
        page_text.page_parts(page)
        assert time.process_time() - begin < 20, first  # a search that starts anew at every tag takes many minutes


def test_rare_names_keep_their_weight_among_many(spark):
    box = lambda i: f'<div class="box{i}">{"some words around the text " * 5}</div>'
    pages = ["".join(map(box, range(i, i + 100))) + "<article><p>short</p></article>" for i in range(0, 6000, 100)]
    pages += ['<article><div class="story">a story of its own</div></article>', '<div class="story">text that stands directly in it</div>']
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(table).collect()}
    assert got[len(pages) - 1] == "text that stands directly in it"


def test_best_stretch_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.randrange(-4, 5) for _ in range(rng.randrange(0, 12))]
        begin, end = page_text.best_stretch(scores)
        most = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        assert sum(scores[begin:end]) == max(0, most)


def test_sparse_sites_are_drawn_to_the_corpus(spark):
    rng = random.Random(4)
    good = lambda: sentence(rng, 80, 5000)
    bad = lambda: "$$$ !!! BUY " * 30
    rows = [(i, good() if i % 4 else bad(), "en", "good") for i in range(80)]
    rows += [(100 + i, bad(), "en", "bad") for i in range(80)] + [(300, good(), "en", "tiny"), (301, good(), None, None), (302, None, "en", "bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i < 100 and i % 4 != 0)) for i, *_ in rows[:160] if i % 2 == 1], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in site_quality.judge_documents(docs, labels).collect()}
    assert len(got) == len(rows)
    held = [(got[i]["kept"], bool(i < 100 and i % 4)) for i, *_ in rows[:160] if i % 2 == 0]
    assert sum(a == b for a, b in held) >= 0.9 * len(held)
    prior = lambda r: r["score"] / (1 - r["score"]) / 2.718281828 ** r["evidence"]
    assert prior(got[101]) < prior(got[300]) < prior(got[1])
    assert site_quality.judge_documents(docs.limit(0), labels).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(6)
    insults = ["zorgface", "blargwit", "snivelgrub"]  # made-up insults
    def text(toxic: int) -> str:
        words = sentence(rng, rng.randrange(30, 200), 900).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "!"]))
        return " ".join(words)
    labelled = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = documents(spark, [(i, t) for i, t, _ in labelled] + [(1000, None), (1001, ""), (1002, "..."), (None, "word")])
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.train_on(docs, labels))
    rows = scored.withColumn("held_out", toxicity.held_out("doc_id")).collect()
    assert len(rows) == 604
    truth = {i: y for i, _, y in labelled}
    held = [(r["score"] >= 0.7, bool(truth[r["doc_id"]])) for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_training_sample_holds_two_thousand_toxic_and_three_thousand_others(spark):
    labels = spark.range(10_000).selectExpr("id doc_id", "cast(id % 5 < 2 as int) toxic")
    docs = spark.range(10_000).selectExpr("id doc_id", "'word' text")
    found = Counter(r["toxic"] for r in toxicity.training_sample(docs.unionByName(docs), labels).collect())
    assert found == {1: 2000, 0: 3000}


def test_toxicity_of_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert toxicity.score_documents(docs.limit(0), toxicity.train_on(docs.limit(0), labels)).count() == 0
    assert toxicity.without_toxic(docs, labels).count() == 2


def toxicity_windows(texts: list[str]):
    """Features, word numbers of all windows, and each window's text."""
    words = split_words([t.encode() for t in texts], word_bytes(letters=LETTERS), lower=True)
    features, number = toxicity.word_features(words)
    places, text = toxicity.window_words(words)
    return features, np.where(places >= 0, number[places], -1), text


def test_scores_are_those_of_the_most_toxic_of_all_windows(monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(toxicity, "SLIDE", 64)
    texts = [sentence(rng, n, 50) for n in (1, 3, toxicity.WINDOW, toxicity.WINDOW + 1, 40, 500)] + ["", "..."]
    network = toxicity.Network()
    features, windows, text = toxicity_windows(texts)
    assert Counter(text.tolist()) == {0: 1, 1: 1, 2: 1, 3: 2, 4: 41 - toxicity.WINDOW, 5: 501 - toxicity.WINDOW}
    logits = network.forward(network.vectors(features) @ network.weights["input"] + network.weights["bias"], windows)
    want = [1 / (1 + np.exp(-logits[text == i].max())) if i in text else 0 for i in range(len(texts))]
    assert np.allclose(network.scores([t.encode() for t in texts]), want, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = random.Random(3)
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    features, windows, _ = toxicity_windows([sentence(rng, n, 20) for n in (2, 9, 12)])
    label = np.arange(len(windows)) % 2

    def loss() -> float:
        logit = network.forward(network.vectors(features) @ network.weights["input"] + network.weights["bias"], windows)
        return float(np.mean(np.log1p(np.exp(-np.where(label == 1, logit, -logit)))))

    for name, gradient in network.gradients(features, windows, label).items():
        weights, flat = network.weights[name].reshape(-1), gradient.reshape(-1)
        for at in np.argsort(-np.abs(flat))[:5]:
            old = weights[at]
            weights[at] = old + 1e-3
            above = loss()
            weights[at] = old - 1e-3
            slope = (above - loss()) / 2e-3
            weights[at] = old
            assert abs(slope - flat[at]) < 1e-3 * max(0.05, abs(slope)), name
