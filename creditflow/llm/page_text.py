"""The main text of web pages: the best-scoring stretch of a page's words and tags.

Words and tags get weights from pages that mark their own text with an
``article`` or ``main`` element: how much more often they stand inside than
outside of it.  Words of the text score above zero, tags below.  One linear scan
then finds the stretch with the highest sum.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import ensure_checkpoint_dir, ship_package

# A quote opens a value only after an equals sign; elsewhere in a tag it is a character like others.  What a page leaves
# open ends with the page.  No part of the pattern is tried twice, so its time grows with the length of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NO_TEXT = {"script", "style", "title", "template", "textarea", "noscript", "iframe", "svg"}
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# Words in class, id and role names of parts that are not the page's own text.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|menu|nav|navigation|newsletter|"
                       r"notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe)(?:$|[\s_-])", re.I)
# Names such as no-sidebar or has-banner tell what an element holds, not what it is.
HOLDS = re.compile(r"(?<!\S)(?:no|has|with|without)[_-]\S*", re.I)
OWN_TEXT = {"html", "body", "main", "article"}
BUCKET_BYTES = 1 << 20  # html of the pages that look up their weights together


@dataclass(slots=True)
class Block:
    """A block element: its name, with its first class, and whether its kind or its names tell that it is no text of the page's own."""
    name: str
    label: str
    marked: bool
    left_out: bool
    furniture: bool
    outer: Block | None
    holds_own_text: bool = False


def page_parts(page: str) -> list[tuple[str, bool, bool, str]]:
    """(element, marked, left out, text) of every tag and text run of a page, in order.

    A tag has the text None.  ``element`` names the innermost block element,
    with its first class; ``marked`` tells if it stands inside an ``article``
    or ``main`` element, ``left out`` if it is part of a menu, notice or the like.
    Class, id and role names never leave out the elements in OWN_TEXT or what
    encloses them, nor all text of a page.
    """
    parts, at = [], 0
    blocks = [Block("", "", False, False, False, None)]
    open_blocks, open_names = blocks[:], Counter()
    while True:
        found = TAG.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text and not text.isspace():
            parts.append((open_blocks[-1].label, open_blocks[-1], text))
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name in NO_TEXT:
            if not found[1] and not (name == "svg" and found[3].endswith("/")):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE or name in VOID:
            if name == "br":
                parts.append((open_blocks[-1].label, open_blocks[-1], " "))
            continue
        if found[1]:
            while open_names[name]:
                closed = open_blocks.pop().name
                open_names[closed] -= 1
                if closed == name:
                    break
            parts.append(("/" + name, open_blocks[-1], None))
            continue
        if name in ("p", "li") and open_blocks[-1].name == name:
            open_names[open_blocks.pop().name] -= 1
        names = " ".join(a or b or c for a, b, c in NAMED.findall(found[3])) if found[3] else ""
        label = f"{name}.{names.split()[0].lower()}" if names.strip() else name
        outer = open_blocks[-1]
        if name in OWN_TEXT:
            for block in reversed(open_blocks):
                if block.holds_own_text:
                    break
                block.furniture, block.holds_own_text = False, True
        furniture = name not in OWN_TEXT and bool(FURNITURE.search(HOLDS.sub("", names)))
        open_blocks.append(Block(name, label, outer.marked or name in ("article", "main"), name in LEFT_OUT, furniture, outer))
        open_names[name] += 1
        blocks.append(open_blocks[-1])
        parts.append(("<" + label, open_blocks[-1], None))
    for block in blocks[1:]:  # outer blocks come first
        block.left_out |= block.outer.left_out
        block.furniture |= block.outer.furniture
    by_name = any(text and not text.isspace() and not block.left_out and not block.furniture for _, block, text in parts)
    return [(label, block.marked, block.left_out or by_name and block.furniture, text) for label, block, text in parts]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the consecutive scores with the highest sum; the first such stretch, empty if none is above zero."""
    best, total, begin, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, found = total, (begin, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, one per line, without markup and page furniture."""
    parts = page_parts(page or "")
    scores = []
    for label, _, out, text in parts:
        known = weights.get(label, weights.get(label.partition(".")[0], 0.0))
        if text is None:
            scores.append(min(-0.01, known))
        else:
            # Text that is left out anyway costs nothing, so an advert between two paragraphs does not part them.
            scores.append(len(text.split()) * (0.0 if out else max(0.1, known) if known >= 0 else known))
    begin, end = best_stretch(scores)
    blocks, block = [], []
    for _, _, out, text in [*parts[begin:end], ("", False, False, None)]:
        if text is None:
            words = " ".join(html.unescape("".join(block)).split())
            blocks += [words] if words else []
            block = []
        elif not out:
            block.append(text)
    return "\n".join(blocks)


def learn_weights(pages: DataFrame) -> DataFrame:
    """(bucket, name, weight) of every element name and tag that the pages (bucket, html) of a bucket hold.

    The weight is the log of how much likelier the name stands inside marked
    text than outside.  Counts cover every page that marks its text; names that
    no such page holds have no weight.
    """
    ship_package(pages.sparkSession)
    ensure_checkpoint_dir(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside, keys = Counter(), Counter(), set()
            for bucket, page in zip(batch.column("bucket").to_pylist(), batch.column("html")):
                parts = page_parts(page.as_py() or "")
                counted = any(marked for _, marked, _, _ in parts)
                for label, marked, _, text in parts:
                    n = 1 if text is None else len(text.split())
                    for key in {(bucket, label), (bucket, label.partition(".")[0])}:
                        keys.add(key)
                        if counted:
                            (inside if marked else outside)[key] += n
            columns = [[b for b, _ in keys], [n for _, n in keys], [inside[k] for k in keys], [outside[k] for k in keys]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                                             ["bucket", "name", "inside", "outside"])

    sums = [F.sum("inside").alias("inside"), F.sum("outside").alias("outside")]
    counts = pages.select("bucket", "html").mapInArrow(run, "bucket int, name string, inside long, outside long")
    counts = counts.groupBy("bucket", "name").agg(*sums).checkpoint()
    weight = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), F.log((F.col("inside") + 1) / (F.col("outside") + 1))))
    weights = counts.groupBy("name").agg(*sums).where("inside + outside > 0").select("name", weight.alias("weight"))
    return counts.select("bucket", "name").join(weights, "name").select("bucket", "name", "weight")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page, from its whole html.

    A null or empty html, or one without text, gives an empty text; repeated
    rows and null ids are kept and other columns dropped.  Pages are dealt into
    buckets, and each bucket gets the weights of its own names only.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).head()[0] or 0
    bucket = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(size // BUCKET_BYTES + 1)).cast("int")
    dealt = pages.select(bucket.alias("bucket"), F.col("page_id").cast("long").alias("page_id"), "url", "html")

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        weights = dict(zip(known.column("name").to_pylist(), known.column("weight").to_pylist()))
        texts = pa.array([main_text(page.as_py(), weights) for page in rows.column("html")], pa.string())
        return rows.select(["page_id", "url"]).append_column("text", texts)

    return dealt.groupBy("bucket").cogroup(learn_weights(dealt).groupBy("bucket")).applyInArrow(
        run, "page_id long, url string, text string")
