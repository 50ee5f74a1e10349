"""Lending reports against plain Python over the tables they build on."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.functions.scorecard import AREA_MAX, AREAS, FIGURES
from creditflow.operators.matching import join_by_key
from creditflow.operators.replies import model_refresh_drift
from creditflow.operators.reuse import altered_statement_reuse
from creditflow.plans import analytics, common, factsheets, intake, scoring
from tests.compare import normalized


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_join_splits_frequent_keys_without_changing_rows(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") < 4000, F.col("id").cast(
        "string")).alias("doc_key"))
    single = spark.createDataFrame([("hot", 1), ("3", 2), ("unused", 3)], "doc_key STRING, value INT")
    for how in ("inner", "left"):
        assert normalized(join_by_key(rows, single, how=how).collect()) == normalized(
            rows.join(single, "doc_key", how).collect())


def test_funding_queue(spark, data_dir):
    money = {r.id: r.loan_amount_numeric for r in common.identity(spark, data_dir).collect()}
    companies = [r for r in scoring.company_credit_decision(spark, data_dir).collect()
                 if r.grade in ("A", "B", "C", "D") and (money[r.id] or 0) > 0]
    expected, total = [], Decimal(0)
    for position, r in enumerate(sorted(companies, key=lambda r: (-r.score, int(r.id))), 1):
        total += money[r.id]
        expected.append((position, r.company_name, r.id, r.score, r.grade, money[r.id], total))
    assert normalized(analytics.funding_queue(spark, data_dir).collect()) == normalized(expected)


def test_company_financial_trend(spark, data_dir):
    figures = {r.id: r for r in common.line_items(spark, data_dir).collect()}
    newest = {}
    for r in common.matched(spark, data_dir).collect():
        year = re.search(r"(?:FY|tahun buku )([0-9]{4})", r.extracted_layout)
        if year and r.company_name is not None:
            key = (r.company_name, int(year[1]))
            newest[key] = max(newest.get(key, 0), int(r.id))
    expected = []
    for (company, year), number in newest.items():
        now, before = figures[str(number)], figures.get(str(newest.get((company, year - 1))))
        growth = change = None
        if before and now.revenue is not None and (before.revenue or 0) > 0:
            growth = float(now.revenue - before.revenue) / float(before.revenue)
        if before and now.net_income is not None and before.net_income is not None:
            change = now.net_income - before.net_income
        expected.append((company, year, str(number), now.revenue, now.net_income, growth, change))
    assert normalized(analytics.company_financial_trend(spark, data_dir).collect()) == normalized(expected)


def test_scorecard_weight_fit(spark, data_dir):
    areas = {r.id: [r[a] for a in AREAS] for r in common.areas(spark, data_dir).collect()}
    newest = {}
    for r in factsheets.model_score_parse(spark, data_dir).collect():
        newest[r.id] = max(newest.get(r.id, (dt.datetime.min, None)), (r.refreshed_at, r.score_value), key=lambda v: v[0])
    seen = [(areas[i], float(score)) for i, (_, score) in newest.items() if score is not None and areas.get(i, [None])[0] is not None]
    shares = np.array([[p / AREA_MAX[a] for p, a in zip(points, AREAS)] + [1] for points, _ in seen])
    weights, _, rank, _ = np.linalg.lstsq(shares, np.array([score for _, score in seen]), rcond=None)
    got = {r.area: r for r in factsheets.scorecard_weight_fit(spark, data_dir).collect()}
    assert {r.observations for r in got.values()} == {len(seen)}
    for area, weight in zip([*AREAS, "constant"], weights):
        assert got[area].fitted_weight == (pytest.approx(weight, abs=1e-6) if rank == 7 else None)


def test_altered_statement_reuse(spark):
    # Made-up statements: "a" to "d" are alike to different degrees, "e" has too few figures, "f" stands alone.
    base = list(range(101, 113))
    figures = {"a": base, "b": base[:11] + [7], "c": base[:10] + [8, 9], "d": base, "e": base[:9], "f": range(12)}
    labels = [c.replace("_", " ") for c in FIGURES]
    texts = {n: f"Company {n}\n" + "\n".join(f"{k}: Rp {v}" for k, v in zip(labels, vs)) for n, vs in figures.items()}
    rows = [(n, bytearray(t, "utf-8")) for n, t in texts.items()] + [("a copy", bytearray(texts["a"], "utf-8")),
                                                                   ("junk", bytearray(b"\xff\xfe")), ("empty", bytearray())]
    files = spark.createDataFrame(rows, "name STRING, content BINARY")
    named = {r.file_names[0]: r for r in altered_statement_reuse(files).collect()}
    hashes = {r.name: r.h for r in files.select("name", F.sha2("content", 256).alias("h")).collect()}
    assert set(named) == {"a", "b", "c", "d"} and named["a"].file_names == ["a", "a copy"]
    for name, row in named.items():
        equal = defaultdict(list)
        for other in "abcdf":
            if other != name:
                equal[sum(x == y for x, y in zip(figures[name], figures[other]))].append(hashes[other])
        assert (row.equal_figures, row.match_hash) == (max(equal), min(equal[max(equal)]))


def test_model_refresh_drift(spark):
    day = lambda n: dt.datetime(2024, 5, n)
    rows = [("1", day(1), "x.pdf", "Credit Score: 72", "Good Borrower"), ("1", day(3), "y.pdf", "40.5", "bad borrower."),
            ("1", day(4), "y.pdf", None, '"Bad Borrower"'), ("1", day(4), "y.pdf", None, '"Bad Borrower"'),
            ("2", day(1), "z.pdf", "60", None)]
    replies = spark.createDataFrame(rows, "id STRING, refreshed_at TIMESTAMP_NTZ, file_name STRING, score STRING, classify_borrower STRING")
    assert normalized(model_refresh_drift(replies).collect()) == normalized([
        ("1", day(3), day(1), True, Decimal("-31.5"), True), ("1", day(4), day(3), False, None, False)])


def test_posted_applications_are_decided_once(spark, data_dir):
    first = intake.posted_application_decisions(spark, data_dir).collect()
    checks = intake.submission_validate(spark, data_dir)
    assert {r.post_id for r in first} == {r.post_id for r in checks.where("accepted").collect()}
    assert any(r.matched and r.score is not None for r in first)
    assert normalized(intake.posted_application_decisions(spark, data_dir).collect()) == normalized(first)
