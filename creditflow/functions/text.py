"""Column expressions for the text fields of applications, files and the ledger.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DOC_KEY = "[0-9a-f]{8}"
SUFFIX_KEY = r"_([0-9a-f]{8})\.pdf$"
STAGE_PREFIX = "@loan_docs/"


def strip_ws(col: Column) -> Column:
    """Trim outer white space (spaces, tabs, line breaks), not just the space character."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def rupiah_amount(col: Column, strict: bool = False) -> Column:
    """Read a rupiah amount as a whole number, DECIMAL(38,0).

    Every ``'Rp '`` is removed, then every ``'.'``; what is left, with outer
    white space trimmed, must be an optionally signed whole number.  So
    ``'Rp 150.000.000'`` is 150000000, ``'Rp 1.5'`` is 15 and ``'Rp -5.000'`` is
    -5000, while ``'Rp150.000'``, ``'Rp. 150.000'``, ``'rp 5.000'`` or
    ``'Rp 1.500,50'`` are unreadable: NULL, or an error when ``strict``.
    """
    cleaned = strip_ws(F.replace(F.replace(col, F.lit("Rp "), F.lit("")), F.lit("."), F.lit("")))
    readable = cleaned.rlike(WHOLE_NUMBER)
    value = F.when(readable, cleaned.try_cast("decimal(38,0)"))
    if strict:
        return F.when(col.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("unreadable loan amount: "), col))
        )
    return value


def rupiah_text(col: Column) -> Column:
    """Format a whole amount for display: ``'Rp 150,000,000'``; NULL stays NULL."""
    return F.when(col.isNotNull(), F.concat(F.lit("Rp "), F.format_number(col.cast("decimal(38,0)"), 0)))


def first_hex_key(col: Column) -> Column:
    """First run of 8 lower-case hex characters in a file name; NULL when none."""
    return F.regexp_substr(col, F.lit(DOC_KEY))


def suffix_key(col: Column) -> Column:
    """The 8 hex characters of a trailing ``_XXXXXXXX.pdf``; NULL when the name does not end that way."""
    return F.nullif(F.regexp_extract(col, SUFFIX_KEY, 1), F.lit(""))


def hash_prefix(col: Column) -> Column:
    """An application's short document key: the first 8 characters of its content hash."""
    return F.substring(col, 1, 8)


def relative_name(col: Column) -> Column:
    """Stage name without its first ``/``-separated segment; kept whole when there is none."""
    return F.regexp_replace(col, r"(?s)^[^/]+/(.+)$", "$1")


def base_name(col: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(col, r"([^/]*)$", 1)


def is_hidden_name(col: Column) -> Column:
    """True when the last path segment starts with ``_`` or ``.``; file readers skip such names."""
    return base_name(col).rlike(r"^[_.]")


def staged_file_name(company_name: Column, file_hash: Column) -> Column:
    """``<company, spaces to _>_<first 8 hex of hash>.pdf``."""
    return F.concat(F.replace(company_name, F.lit(" "), F.lit("_")), F.lit("_"), hash_prefix(file_hash), F.lit(".pdf"))


def path_file_name(path: Column) -> Column:
    """An application's staged file name: ``financial_statement_path`` without ``@loan_docs/``."""
    return F.when(path.startswith(STAGE_PREFIX), F.substring(path, len(STAGE_PREFIX) + 1, 1 << 30)).otherwise(path)


def ledger_time_utc(col: Column) -> Column:
    """Ledger text ``'2024-03-01 10:00:00.123 -0800'`` as a UTC TIMESTAMP_NTZ.

    The local part is read without any session time zone and the written offset
    is then subtracted, so the result does not depend on ``spark.sql.session.timeZone``.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?) ([+-])(\d{2})(\d{2})$"
    local = F.nullif(F.regexp_extract(col, pattern, 1), F.lit("")).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(col, pattern, 2) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (
        F.regexp_extract(col, pattern, 3).try_cast("int") * 60 + F.regexp_extract(col, pattern, 4).try_cast("int")
    )
    return F.timestamp_add("MINUTE", -minutes, local)


def http_time_utc(col: Column) -> Column:
    """Stage listing time ``'Tue, 15 Oct 2024 08:12:41 GMT'`` as a UTC TIMESTAMP_NTZ; NULL when malformed."""
    pattern = r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$"
    core = F.regexp_extract(col, pattern, 1)
    return F.when(core != "", F.to_timestamp_ntz(core, F.lit("dd MMM yyyy HH:mm:ss")))


def hour_floor(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour by arithmetic, independent of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(3_600_000_000)), ts)


def month_text(ts: Column) -> Column:
    """``'YYYY-MM'`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def industry_key(col: Column) -> Column:
    """Industry trimmed and lower-cased so ``' Retail'`` and ``'retail '`` group together."""
    return F.lower(F.trim(col))
