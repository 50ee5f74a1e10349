"""Clean documents line by line, then reject those that lose too much text.

Everything is a built-in column function, so the work stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE_MARKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases of notices and page furniture, each a sign that a line is not part of the text.
BOILERPLATE = r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|sign in|log in|subscribe now)\b"


def _left_out(text: Column, marks: str) -> Column:
    """Characters of ``text`` that remain without ``marks``."""
    return F.length(F.translate(text, marks, ""))


def _repeated_words(words: Column, sort: Column, found: Column) -> tuple[Column, Column, Column]:
    """Three steps to the number of words in repeated three-word windows.

    First every window's hash with its place, in order of the hash; then the
    places whose neighbour has the same hash, in text order; then the words
    these windows cover.  Each step reads the column of the one before.
    """
    windows = F.when(F.size(words) >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))))
    same = lambda a, b: F.get(sort, a)["hash"] == F.get(sort, b)["hash"]
    repeated = F.when(F.size(sort) > 1, F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(sort) - 1),
                 lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))),
        lambda i: F.get(sort, i)["at"])))
    covered = F.when(F.size(found) > 1, F.aggregate(
        F.sequence(F.lit(1), F.size(found) - 1), F.lit(3),
        lambda total, i: total + F.least(F.lit(3), F.get(found, i) - F.get(found, i - 1)))).otherwise(0)
    return windows, repeated, covered


def _keeps_line(line: Column) -> Column:
    """Whether a line reads as text: no page furniture, few symbols, not shouted, and some punctuation or length."""
    size = F.length(line)
    symbols = size - _left_out(line, SYMBOLS)
    shouts = (size - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    spaces = size - _left_out(line, " ") + 1
    navigation = (size - F.length(F.replace(line, F.lit(" | "), F.lit("")))) / 3
    punctuated = line.rlike(r"[.!?:;,…。！？]") | (spaces >= 4)
    return ((symbols * 10 <= size) & (shouts * 3 <= spaces) & (navigation < 3) & punctuated
            & ~((spaces <= 20) & line.rlike(BOILERPLATE)))


def clean_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Every document with its counts, its cleaned text and the verdict on it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and text (the lines that pass).  A
    document fails at once with fewer than 50 words or with more than half of
    them in repeated three-word windows; otherwise it is rejected if its
    failing lines hold more than ``most_lost`` of its characters.  A null text
    has no words; null ids and repeated rows are kept.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), F.split("text", "\n").alias("lines"))
    windows, repeated, covered = _repeated_words(F.col("words"), F.col("windows"), F.col("repeated"))
    with_words = F.filter("lines", lambda line: _left_out(line, SPACE_MARKS) > 0)
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), _left_out(F.col("text"), SPACE_MARKS).cast("long").alias("word_chars"),
        (F.length("text") - _left_out(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        with_words.alias("lines"), windows.alias("windows"))
    rows = rows.select("*", repeated.alias("repeated"), F.filter("lines", _keeps_line).alias("passed")).drop("windows")
    rows = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), F.length(F.array_join("lines", "\n")).alias("before"),
        F.array_join("passed", "\n").alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & (F.length("text") >= (1 - most_lost) * F.col("before"))).alias("kept"), "text")
