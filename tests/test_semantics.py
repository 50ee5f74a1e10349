"""Hand-built rows for tie-breaks and orderings, property checks, and the shape of the rule-path plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditflow.functions.text import rupiah_amount, rupiah_text
from creditflow.operators import factsheet as fs
from creditflow.operators.documents import latest_document, parsed_documents
from creditflow.operators.extraction import unprocessed_files
from creditflow.operators.intake import numbered
from creditflow.operators.matching import application_document_join
from creditflow.plans import analytics, documents, factsheets, scoring
from creditflow.sources.tables import FACTSHEET_REPLIES, OCR_LEDGER


def ledger_row(name, status, at, text="t"):
    """A made-up ledger row for the test."""
    return (name, f"@loan_docs/{name}", "h", text, at, 1, "Tue, 15 Oct 2024 08:12:41 GMT", len(text), status)


def test_latest_document_prefers_newest_success_then_greater_name(spark):
    rows = [
        ledger_row("A_701e46e5.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800", "first"),
        ledger_row("A_701e46e5.pdf", "FAILED", "2024-03-02 10:00:00.000 -0800", "Error: boom"),
        ledger_row("Copy_701e46e5.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800", "copy"),
        ledger_row("B_12345678.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800", "b"),
        ledger_row("B_12345678.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800", "b"),
        ledger_row("x.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800", "no key"),
    ]
    ledger = spark.createDataFrame(rows, OCR_LEDGER)
    got = {r.doc_key: (r.file_name, r.extracted_layout) for r in latest_document(parsed_documents(ledger)).collect()}
    # a later failure never hides the success; equal times go to the greater file name
    assert got == {"701e46e5": ("Copy_701e46e5.pdf", "copy"), "12345678": ("B_12345678.pdf", "b")}


def test_join_keeps_one_row_per_application(spark):
    ledger = spark.createDataFrame([
        ledger_row("A_701e46e5.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800"),
        ledger_row("PT_20240101_9abcdef0.pdf", "PROCESSED", "2024-03-01 10:00:00.000 -0800"),
    ], OCR_LEDGER)
    identity = spark.createDataFrame(
        [(str(i), h) for i, h in [(1, "701e46e5" + "0" * 56), (2, "701e46e5" + "0" * 56), (3, "9abcdef0" + "1" * 56),
                                  (4, None)]], "id string, file_hash string")
    for c in ["company_name", "business_name", "business_type", "industry", "business_address", "phone_number",
              "key_customers", "main_products", "loan_purpose"]:
        identity = identity.withColumn(c, F.lit(None).cast("string"))
    identity = (identity.withColumn("incorporation_date", F.lit(None).cast("date"))
                .withColumn("num_employees", F.lit(None).cast("bigint"))
                .withColumn("loan_amount_numeric", F.lit(None).cast("decimal(38,0)")))
    first_hex = application_document_join(identity, parsed_documents(ledger)).collect()
    suffix = application_document_join(identity, parsed_documents(ledger), "suffix").collect()
    # two applications share one document; the digits in a company name hide the third from the short key
    assert sorted(r.id for r in first_hex) == ["1", "2"]
    assert sorted(r.id for r in suffix) == ["1", "2", "3"]


def reply(i, company, at):
    """A made-up factsheet row for the test."""
    return (str(i), f"f{i}.pdf", company, None, None, Decimal(1), None, "s", "r", "72", "Good Borrower", at)


def test_lookup_orders_ids_as_numbers(spark):
    t0 = dt.datetime(2024, 3, 1)
    replies = spark.createDataFrame([
        reply(9, "O'Neil Jaya", t0), reply(10, "O'Neil Jaya", t0), reply(10, "O'Neil Jaya", t0 + dt.timedelta(1)),
        reply(11, "O'Neil  Jaya", t0),
    ], FACTSHEET_REPLIES)
    found = fs.factsheet_lookup(replies, "O'Neil Jaya").collect()
    assert [(r.id, r.refreshed_at) for r in found] == [("10", t0 + dt.timedelta(1))]
    assert fs.factsheet_lookup(replies, "Unknown").collect() == []


def test_retry_skips_only_successes(spark):
    listing = spark.createDataFrame([("a.pdf",), ("b.pdf",), ("c.pdf",)], "file_name string")
    ledger = spark.createDataFrame([("a.pdf", "FAILED"), ("b.pdf", "PROCESSED")], "file_name string, processing_status string")
    assert sorted(r.file_name for r in unprocessed_files(listing, ledger).collect()) == ["c.pdf"]
    assert sorted(r.file_name for r in unprocessed_files(listing, ledger, retry_failed=True).collect()) == ["a.pdf", "c.pdf"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**30, max_value=10**30), min_size=1, max_size=20))
def test_amount_format_then_parse_round_trips(spark, amounts):
    df = spark.createDataFrame([(Decimal(a),) for a in amounts], "v decimal(38,0)")
    # display text uses ',' groups; the reading rule wants '.' groups
    back = df.select(rupiah_amount(F.replace(rupiah_text(F.col("v")), F.lit(","), F.lit("."))).alias("w")).collect()
    assert [r.w for r in back] == [Decimal(a) for a in amounts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), unique=True, min_size=1, max_size=40),
       st.integers(min_value=1, max_value=9))
def test_numbering_is_dense_and_partition_independent(spark, post_ids, partitions):
    rows = spark.createDataFrame([(p,) for p in post_ids], "post_id bigint").repartition(partitions)
    got = numbered(rows, F.lit(100), buckets=4).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(101, 101 + len(post_ids)))
    again = {r.post_id: r.id for r in numbered(rows.repartition(1), F.lit(100), buckets=4).collect()}
    assert {r.post_id: r.id for r in got} == again


def test_scores_stay_in_range_and_partitioning_does_not_change_results(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    decided = scoring.applicant_credit_decision(spark, data_dir)
    bounds = decided.agg(F.min("score"), F.max("score"), F.min("score_units"), F.max("score_units")).collect()[0]
    assert 0 <= bounds[0] and bounds[1] <= 100 and 0 <= bounds[2] and bounds[3] <= 66000
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = sorted(tuple(r) for r in scoring.applicant_credit_decision(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert narrow == sorted(tuple(r) for r in decided.collect())


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_path_plans_stay_in_the_jvm(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for df in [scoring.applicant_credit_decision(spark, data_dir), scoring.statement_line_items(spark, data_dir),
               documents.application_statement_match_suffix(spark, data_dir),
               analytics.monthly_intake_funnel(spark, data_dir), factsheets.factsheet_report(spark, data_dir)]:
        plan = plan_text(df)
        for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
            assert python_node not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_over_data_rows_are_partitioned(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for df in [scoring.applicant_credit_decision(spark, data_dir), scoring.company_credit_decision(spark, data_dir),
               documents.latest_statement_per_key(spark, data_dir), factsheets.factsheet_latest_per_company(spark, data_dir)]:
        plan = plan_text(df)
        assert "Window [" not in plan or "SinglePartition" not in plan


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=-10**9, max_value=10**9), st.integers(min_value=1, max_value=10**9))
def test_more_net_income_never_lowers_the_score(spark, net_income, extra):
    from creditflow.operators.scoring import area_scores, credit_decision, statement_line_items

    # a made-up statement for the test, varied only in net income
    base = "\n".join(["Revenue: Rp 2.000.000.000", "Total Assets: Rp 3.000.000.000", "Equity: Rp 1.000.000.000",
                      "Total Liabilities: Rp 2.000.000.000", "Current Assets: Rp 500.000.000",
                      "Current Liabilities: Rp 400.000.000"])
    texts = [base + f"\nNet Income: Rp {net_income}", base + f"\nNet Income: Rp {net_income + extra}"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, extracted_layout string")
    scores = {r.id: r.score_units for r in credit_decision(area_scores(statement_line_items(docs)), keep=()).collect()}
    assert scores["1"] >= scores["0"]


def test_clusters_follow_long_chains(spark):
    from creditflow.operators.clusters import applicant_clusters
    from creditflow.sources.tables import LOAN_APPLICATIONS

    # made-up applications: each shares its statement with the next and its contact with the one after,
    # so one 40-long chain and a lone application; ids are shuffled so the least id sits mid-chain
    order = [17, 3, 29, 11, 38, 5, 22, 31, 8, 14, 26, 1, 35, 19, 9, 40, 24, 6, 33, 12,
             27, 2, 37, 15, 21, 30, 7, 39, 18, 10, 25, 34, 4, 28, 16, 36, 13, 23, 32, 20]
    rows = []
    for pos, app_id in enumerate(order):
        file_hash = f"{pos // 2:064x}" if pos % 2 == 0 else f"{(pos - 1) // 2:064x}"
        contact = f"contact-{(pos + 1) // 2}" if pos % 2 == 1 or pos == 0 else f"contact-{pos // 2}"
        row = {f.name: None for f in LOAN_APPLICATIONS.fields}
        row.update(id=app_id, company_name=f"PT Chain {app_id % 3}", file_hash=file_hash, contact_info=contact,
                   created_at=dt.datetime(2024, 1, 1))
        rows.append(tuple(row[f.name] for f in LOAN_APPLICATIONS.fields))
    lone = {f.name: None for f in LOAN_APPLICATIONS.fields}
    lone.update(id=99, created_at=dt.datetime(2024, 1, 1))
    rows.append(tuple(lone[f.name] for f in LOAN_APPLICATIONS.fields))
    got = {r.id: (r.cluster_id, r.cluster_size, r.cluster_companies)
           for r in applicant_clusters(spark.createDataFrame(rows, LOAN_APPLICATIONS)).collect()}
    assert got[99] == (99, 1, 0)
    assert {got[i] for i in order} == {(1, 40, 3)}


def test_flagship_scans_are_pruned_and_filtered(spark, data_root):
    plan = scoring.applicant_credit_decision(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # the ledger scan reads only the four columns scoring needs, with the status filter pushed down
    assert "struct<file_name:string,extracted_layout:string,processed_at:string,processing_status:string>" in plan
    assert "EqualTo(processing_status,PROCESSED)" in plan
    # the application scan reads ids, names and hashes only, never payloads or addresses
    assert "raw_payload" not in plan and "business_address" not in plan


def test_failed_replace_keeps_previous_version(spark):
    import tempfile

    import pytest

    from creditflow.sources.store import TableStore

    # a made-up table whose second version fails while it is being written

    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    store.replace("t", spark.range(3))
    failing = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error(F.lit("write fails midway"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_factsheet_merge_is_idempotent(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = sorted(tuple(r) for r in factsheets.factsheet_upsert(spark, data_dir).collect())
    second = sorted(tuple(r) for r in factsheets.factsheet_upsert(spark, data_dir).collect())
    assert first == second


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=30), st.integers(min_value=1, max_value=5))
def test_late_rows_across_id_blocks_match_brute_force(spark, minutes, block_size):
    from creditflow.operators.quality import late_application_rows

    # made-up applications for the test: id i was created at minute minutes[i]
    start = dt.datetime(2024, 1, 1)
    rows = [(i + 1, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    got = {r.id: (r.previous_max_at, r.lag_seconds) for r in late_application_rows(df, block_size).collect()}
    want, running = {}, None
    for app_id, created in rows:
        if running is not None and created < running:
            want[app_id] = (running, (running - created).total_seconds())
        running = created if running is None else max(running, created)
    assert got == want
