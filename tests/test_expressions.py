"""Column expressions on hand-built rows: amounts, keys, names, times, reply parsing, band edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow.functions import scorecard as sc
from creditflow.functions.replies import normalized_label, reply_score, stated_score
from creditflow.functions.text import (
    first_hex_key, http_time_utc, ledger_time_utc, relative_name, rupiah_amount, rupiah_text, suffix_key,
)
from creditflow.operators.scoring import area_scores, credit_decision, statement_line_items


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rupiah_amounts(spark):
    values = ["Rp 150.000.000", "150000000", "Rp 1.5", "Rp -5.000", " Rp 150.000.000 ", "Rp150.000",
              "Rp. 150.000", "rp 5.000", "Rp 1.500,50", "", None, "IDR 150.000", "Rp 150 juta", "Rp 150,000", "+12"]
    got = one_column(spark, values, rupiah_amount)
    assert got == [Decimal(150000000), Decimal(150000000), Decimal(15), Decimal(-5000), Decimal(150000000),
                   None, None, None, None, None, None, None, None, None, Decimal(12)]


def test_rupiah_strict_raises(spark):
    df = spark.createDataFrame([("Rp150.000",)], "v string")
    with pytest.raises(Exception):
        df.select(rupiah_amount(F.col("v"), strict=True)).collect()


def test_rupiah_text(spark):
    df = spark.createDataFrame([(Decimal(150000000),), (Decimal(-5000),), (None,)], "v decimal(38,0)")
    assert [r[0] for r in df.select(rupiah_text(F.col("v"))).collect()] == ["Rp 150,000,000", "Rp -5,000", None]


def test_document_keys(spark):
    names = ["PT_20240101_701e46e5.pdf", "x.pdf", "X_701E46E5.pdf", "PT_Kacamata_Dua_701e46e5.pdf", None]
    assert one_column(spark, names, first_hex_key) == ["20240101", None, None, "701e46e5", None]
    assert one_column(spark, names, suffix_key) == ["701e46e5", None, None, "701e46e5", None]


def test_relative_names(spark):
    names = ["borrower_docs_stage/PT_Kacamata_Dua_701e46e5.pdf", "stage/2024/a.pdf", "a.pdf",
             "loan_docs/archive/2024/b.pdf"]
    assert one_column(spark, names, relative_name) == ["PT_Kacamata_Dua_701e46e5.pdf", "2024/a.pdf", "a.pdf",
                                                       "archive/2024/b.pdf"]


def test_times(spark):
    got = one_column(spark, ["2024-03-01 10:00:00.123 -0800", "2024-12-31 20:00:00.000 -0800", "garbage"],
                     ledger_time_utc)
    assert got == [dt.datetime(2024, 3, 1, 18, 0, 0, 123000), dt.datetime(2025, 1, 1, 4, 0), None]
    got = one_column(spark, ["Tue, 15 Oct 2024 08:12:41 GMT", "15 Oct 2024"], http_time_utc)
    assert got == [dt.datetime(2024, 10, 15, 8, 12, 41), None]


def test_reply_scores(spark):
    # Replies below are made up for the test, in the shapes models write.
    values = ["72", "Credit Score: 72", "**Credit Score:** 72.5/100", "**72**", "N/A", None, "no score",
              "Score 12, credit score 64", "1234.5"]
    assert one_column(spark, values, reply_score) == [
        Decimal("72.00"), Decimal("72.00"), Decimal("72.50"), Decimal("72.00"), None, None, None,
        Decimal("64.00"), None]


def test_stated_scores(spark):
    values = ["Credit Score: 72", "**Credit Score:** 72.5/100", "weighted result is 67", None,
              "Credit score - 70", "credit score: x then credit score: 50"]
    assert one_column(spark, values, stated_score) == [Decimal("72.00"), Decimal("72.50"), None, None, None, None]


def test_labels(spark):
    values = ["Good Borrower", "good borrower", '"Bad Borrower"', "Bad Borrower.", "  Good Borrower  ", "Maybe",
              None, "Good Borrower.."]
    assert one_column(spark, values, normalized_label) == [
        "Good Borrower", "Good Borrower", "Bad Borrower", "Bad Borrower", "Good Borrower", None, None, None]


def statement(**figures) -> str:
    """A made-up statement with one table row per given figure."""
    lines = ["# Financial Statement", "| Item | Amount |", "|---|---|"]
    for label, column in sc.LINE_ITEMS:
        if column in figures:
            lines.append(f"| {label} | Rp {figures[column]:,} |".replace(",", "."))
    return "\n".join(lines)


def score_statements(spark, texts):
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, extracted_layout string")
    areas = area_scores(statement_line_items(docs))
    return {r["id"]: r for r in credit_decision(areas, keep=sc.AREAS).collect()}


def test_line_item_matching(spark):
    # made-up statement lines for the test, including misread and foreign-language ones
    text = "\n".join([
        "REVENUE: Rp 309.776.000",
        "Revenue: Rp 1",  # a later line never overrides the first match
        "| Net Income | (Rp 5.000) |",
        "Revenue (FY2022): Rp 7",
        "Pendapatan: Rp 9",
        "  Equity:   Rp -398.473.224  ",
        "Total Assets : Rp 5",
        "| total liabilities | Rp 1,500 |",
        "| Cash Obligations | Rp 1O.000 |",
    ])
    docs = spark.createDataFrame([("1", text)], "id string, extracted_layout string")
    row = statement_line_items(docs).collect()[0]
    assert row["revenue"] == Decimal(309776000)
    assert row["net_income"] is None
    assert row["equity"] == Decimal(-398473224)
    assert row["total_assets"] is None
    assert row["total_liabilities"] is None
    assert row["cash_obligations"] is None


def test_no_figures_gives_nulls(spark):
    got = score_statements(spark, ["nothing to read here", ""])
    for row in got.values():
        assert row["score"] is None and row["grade"] is None and row["classify_borrower"] is None
        assert all(row[a] is None for a in sc.AREAS)


def test_band_edges(spark):
    texts = [
        statement(revenue=1_000_000_000, net_income=149_999_999),
        statement(revenue=1_000_000_000, net_income=150_000_000),
        statement(revenue=99_999_999), statement(revenue=100_000_000),
        statement(revenue=1_000_000_000), statement(revenue=1_000_000_001),
        statement(total_liabilities=100, equity=0),
        statement(operating_cash_flow=0, current_liabilities=100, cash_obligations=100),
        statement(gross_profit=0),
    ]
    got = score_statements(spark, texts)
    # net margin just under 15% earns 25, at 15% earns 30 (growth adds 20 + 15 in both)
    assert got["0"]["profitability"] == 25 and got["1"]["profitability"] == 30
    assert [got[k]["growth"] for k in "2345"] == [5, 10, 20, 25]
    assert got["6"]["solvency"] == 0
    assert got["7"]["cash_flow"] == 6
    assert got["8"]["growth"] == 0


def test_grades_and_labels(spark):
    rows = [(str(s), s) for s in [39, 40, 49, 50, 54, 55, 69, 70, 84, 85, 100]]
    df = spark.createDataFrame(rows, "id string, score int")
    graded = df.select("id", sc.grade_for(F.col("score")).alias("g"), sc.term_for(sc.grade_for(F.col("score")), 1)
                       .alias("rate")).collect()
    assert [r["g"] for r in graded] == ["F", "D", "D", "D", "D", "C", "C", "B", "B", "A", "A"]
    assert [r["rate"] for r in graded] == [None, 24, 24, 24, 24, 18, 18, 12, 12, 8, 8]


def test_normalised_weights():
    assert sc.UNITS_PER_POINT == {"profitability": 330, "liquidity": 330, "solvency": 220, "cash_flow": 165,
                                  "growth": 120, "efficiency": 66}
    assert sum(sc.UNITS_PER_POINT[a] * sc.AREA_MAX[a] for a in sc.AREAS) == 66000


def test_hour_floor_ignores_session_zone(spark):
    from creditflow.functions.text import hour_floor

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kathmandu", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = one_column(spark, ["2024-03-10 10:47:12.5", "1969-12-31 23:59:59"],
                             lambda c: hour_floor(c.cast("timestamp_ntz")))
            assert got == [dt.datetime(2024, 3, 10, 10, 0), dt.datetime(1969, 12, 31, 23, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
