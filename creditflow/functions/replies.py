"""Parsing of free-text model replies: scores and borrower labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in a reply: digits, optionally a '.' and more digits.
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# The two borrower labels, exactly as factsheets show them; the cut between them is a score of 50.
GOOD = "Good Borrower"
BAD = "Bad Borrower"


def _score_decimal(text: Column) -> Column:
    return F.nullif(text, F.lit("")).try_cast("decimal(5,2)")


def reply_score(col: Column) -> Column:
    """The score in a model's score reply, DECIMAL(5,2).

    The first number in the text; when the text mentions ``credit score`` (any
    case), the first number after that mention.  NULL when there is no number
    or it does not fit DECIMAL(5,2).  ``'**Credit Score:** 72.5/100'`` gives 72.5.
    """
    after_phrase = F.regexp_extract(col, rf"(?is)credit score.*?({NUMBER})", 1)
    anywhere = F.regexp_extract(col, rf"({NUMBER})", 1)
    mentions = col.rlike("(?is)credit score")
    return _score_decimal(F.when(mentions, after_phrase).otherwise(anywhere))


def stated_score(col: Column) -> Column:
    """The number right after the first ``credit score`` in an analysis text.

    Any ``*``, ``:`` and spaces right after the phrase are skipped; anything else
    there, or no phrase at all, gives NULL.
    """
    tail = F.regexp_extract(col, r"(?is)credit score(.*)$", 1)
    return _score_decimal(F.regexp_extract(tail, rf"(?s)^[*: ]*({NUMBER})", 1))


def normalized_label(col: Column) -> Column:
    """Borrower label trimmed, unquoted and without one final period, in canonical case; else NULL."""
    trimmed = F.trim(col)
    unquoted = F.when(trimmed.rlike(r'(?s)^".*"$') & (F.length(trimmed) >= 2),
                      F.substring(trimmed, 2, F.length(trimmed) - 2)).otherwise(trimmed)
    no_period = F.regexp_replace(unquoted, r"\.$", "")
    lowered = F.lower(no_period)
    return (F.when(lowered == GOOD.lower(), F.lit(GOOD))
             .when(lowered == BAD.lower(), F.lit(BAD)))


def label_for_score(score: Column) -> Column:
    """``Good Borrower`` at 50 or more, ``Bad Borrower`` below, NULL stays NULL."""
    return F.when(score >= 50, F.lit(GOOD)).when(score < 50, F.lit(BAD))
