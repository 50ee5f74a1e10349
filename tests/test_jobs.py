"""Jobs without reference SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditflow.functions.text import relative_name
from creditflow.operators.extraction import files_to_extract, run_report, utf8_extractor
from creditflow.operators.quality import FORM_FIELDS
from creditflow.plans import analytics, common, documents, factsheets, intake, models, quality, scoring
from creditflow.session import TABLES_DIR_KEY
from creditflow.sources import tables
from creditflow.sources.store import reserve_ids

FOLDERS = ["sf0.001", "odd"]


def table(data_root, folder, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_root}/{folder}/{name}.parquet")


def relative(name: str) -> str:
    head, sep, rest = name.partition("/")
    return rest if sep and rest else name


def expected_extraction(files: pd.DataFrame, ledger: pd.DataFrame, skip: set[str]) -> dict[str, tuple]:
    out = {}
    for row in files.itertuples():
        name = relative(row.name)
        if name in skip:
            continue
        try:
            text, status = utf8_extractor(row.content), "PROCESSED"
        except ValueError as exc:
            text, status = f"Error: {exc}", "FAILED"
        ref = hashlib.sha256(f"{name}{row.size}{row.last_modified}".encode()).hexdigest()
        out[name] = (ref, text, row.size, row.last_modified, len(text), status)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_extraction_run_matches_brute_force(spark, data_root, folder):
    files, ledger = table(data_root, folder, "statement_files"), table(data_root, folder, "ocr_ledger")
    want = expected_extraction(files, ledger, set(ledger.file_name))
    rows = documents.statement_extraction_run(spark, f"{data_root}/{folder}").collect()
    got = {r.file_name: (r.reference_hash, r.extracted_layout, r.file_size, r.last_modified, r.content_length,
                         r.processing_status) for r in rows}
    assert len(rows) == len(got) == len(want)
    assert got == want
    assert len({r.processed_at for r in rows}) <= 1
    failed = sum(r.processing_status == "FAILED" for r in rows)
    report = documents.extraction_run_message(spark, f"{data_root}/{folder}").collect()
    assert [tuple(r) for r in report] == [(f"Processed {len(want)} new file(s).", len(want), failed)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_retry_run_matches_brute_force(spark, data_root, folder):
    files, ledger = table(data_root, folder, "statement_files"), table(data_root, folder, "ocr_ledger")
    done = set(ledger[ledger.processing_status == "PROCESSED"].file_name)
    want = expected_extraction(files, ledger, done)
    rows = documents.extraction_retry_run(spark, f"{data_root}/{folder}").collect()
    assert {r.file_name for r in rows} == set(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_intake_appends_each_accepted_post_once(spark, data_root, folder):
    posts = table(data_root, folder, "submissions").drop_duplicates("post_id")
    apps = table(data_root, folder, "loan_applications")
    checks = {r.post_id: r.reject_reason for r in intake.submission_validate(spark, f"{data_root}/{folder}").collect()}
    rows = intake.application_intake(spark, f"{data_root}/{folder}").collect()
    accepted = {p for p, reason in checks.items() if reason is None}
    assert {r.post_id for r in rows} == accepted
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids, default=apps.id.max() + 1) > apps.id.max()
    by_post = posts.set_index("post_id")
    for r in rows:
        post = by_post.loc[r.post_id]
        digest = hashlib.sha256(bytes(post.content)).hexdigest()
        assert r.file_hash == digest
        assert r.financial_statement_path == f"@loan_docs/{post.company_name.replace(' ', '_')}_{digest[:8]}.pdf"
        payload = json.loads(r.raw_payload)
        same = lambda value: None if pd.isna(value) else str(int(value) if isinstance(value, float) else value)
        assert {k: same(v) for k, v in payload.items()} == {k: same(post[k]) for k in FORM_FIELDS}
        assert len(payload) == 11 and isinstance(payload["num_employees"], int)
        assert r.business_name is None


def test_overlapping_reservations_share_no_id(spark, tmp_path):
    folder = str(tmp_path / "ids")
    with ThreadPoolExecutor(8) as pool:
        starts = list(pool.map(lambda n: (reserve_ids(spark, folder, n, 100), n), range(1, 25)))
    ids = [i for start, n in starts for i in range(start + 1, start + n + 1)]
    assert sorted(ids) == list(range(101, 101 + sum(range(1, 25))))
    assert reserve_ids(spark, folder, 1, 10_000) == 10_000


def test_overlapping_intake_runs_give_distinct_ids(spark, data_root, tmp_path):
    def run(_):
        session = spark.newSession()
        session.conf.set(TABLES_DIR_KEY, str(tmp_path))
        return intake.application_intake(session, f"{data_root}/odd").collect()

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run, range(2)))
    written = spark.read.parquet(*map(str, tmp_path.glob("application_intake-*/batch=*"))).select("id", "post_id").collect()
    assert len({r.id for r in written}) == len(written)
    rows = run(None)
    assert {r.post_id for r in rows} == {r.post_id for r in written} and len({r.post_id for r in rows}) == len(rows)


def expected_reason(post) -> str | None:
    if post.business_type not in ("CV", "PT"):
        return "business_type"
    if post.num_employees is None or (isinstance(post.num_employees, float) and math.isnan(post.num_employees)) \
            or post.num_employees < 1:
        return "num_employees"
    if post.content is None:
        return "no_file"
    if post.upload_name is None or not post.upload_name.lower().endswith(".pdf"):
        return "not_pdf"
    if len(post.content) == 0:
        return "empty_file"
    staged = (post.company_name or "").replace(" ", "_") + "_"
    if staged[0] in "_.":
        return "hidden_name"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_submission_reasons(spark, data_root, folder):
    posts = table(data_root, folder, "submissions").drop_duplicates("post_id")
    want = {p.post_id: expected_reason(p) for p in posts.itertuples()}
    got = {r.post_id: r.reject_reason for r in intake.submission_validate(spark, f"{data_root}/{folder}").collect()}
    assert got == want


def union_find_clusters(apps: pd.DataFrame) -> dict[int, int]:
    parent = {i: i for i in apps.id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for row in apps.itertuples():
        if row.file_hash is not None:
            groups["h" + row.file_hash].append(row.id)
        if row.contact_info is not None:
            groups["c" + row.contact_info.strip().lower()].append(row.id)
    for members in groups.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in apps.id}


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_match_union_find(spark, data_root, folder):
    apps = table(data_root, folder, "loan_applications")
    roots = union_find_clusters(apps)
    members = defaultdict(list)
    for i, root in roots.items():
        members[root].append(i)
    least = {root: min(ids) for root, ids in members.items()}
    names = apps.set_index("id").company_name
    got = {r.id: r for r in quality.applicant_clusters(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(roots)
    for i, root in roots.items():
        assert got[i].cluster_id == least[root]
        assert got[i].cluster_size == len(members[root])
        assert got[i].cluster_companies == len({names[m] for m in members[root] if names[m] is not None})


def payload_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_mismatch_matches_json_module(spark, data_root, folder):
    apps = table(data_root, folder, "loan_applications")
    fields = ["company_name", "business_type", "industry", "incorporation_date", "business_address", "contact_info",
              "num_employees", "key_customers", "main_products", "loan_amount", "loan_purpose"]
    want = set()
    for row in apps.to_dict("records"):
        if row["raw_payload"] is None:
            continue
        payload = json.loads(row["raw_payload"])
        for field in fields:
            value = row[field]
            if value is None or (isinstance(value, float) and math.isnan(value)):
                column = None
            elif field == "incorporation_date":
                column = value.isoformat()
            elif field == "num_employees":
                column = str(int(value))
            else:
                column = value
            found = payload_text(payload.get(field))
            if column != found:
                want.add((row["id"], field, column, found))
    got = {tuple(r) for r in quality.payload_column_mismatch(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_factsheet_lookup_is_latest_per_company_row(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    latest = {r.company_name: r for r in factsheets.factsheet_latest_per_company(spark, data_dir).collect()}
    for name in list(latest)[:5] + ["PT Sinar Abadi Nusantara", "no such company"]:
        rows = factsheets.factsheet_lookup(spark, data_dir, name).collect()
        assert [tuple(r) for r in rows] == ([tuple(latest[name])] if name in latest else [])


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_rules_agree_with_decisions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    decided = {r.id: r for r in scoring.applicant_credit_decision(spark, data_dir).collect()}
    sheet = {r.id: r for r in factsheets.factsheet_refresh_rules(spark, data_dir).collect()}
    assert set(sheet) == set(decided)
    for i, row in sheet.items():
        d = decided[i]
        if d.score is None:
            assert row.score is None and row.summary is None and row.result is None and row.classify_borrower is None
        else:
            assert row.score == Decimal(d.score) and row.classify_borrower == d.classify_borrower
            assert f"Credit Score: {d.score}" in row.result.split("\n")
            assert f"grade {d.grade}" in row.summary
            assert ("not eligible" in row.summary) == (d.grade == "F")


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_keeps_old_rows_and_prefers_updates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    merged = {r.id: r for r in factsheets.factsheet_upsert(spark, data_dir).collect()}
    rules = {r.id for r in factsheets.factsheet_refresh_rules(spark, data_dir).collect()}
    replies = table(data_root, folder, "factsheet_replies")
    assert set(merged) == rules | set(replies.id)
    assert all((merged[i].source == "rules") == (i in rules) for i in merged)


@pytest.mark.parametrize("folder", FOLDERS)
def test_derived_tables_rebuild_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = {r.table_name: r.row_count for r in factsheets.derived_tables_rebuild(spark, data_dir).collect()}
    assert counts["identity"] == len(table(data_root, folder, "loan_applications"))
    ledger = table(data_root, folder, "ocr_ledger")
    assert counts["parsed"] == int((ledger.processing_status == "PROCESSED").sum())
    assert counts["joined"] == counts["factsheet"] == documents.application_statement_match(spark, data_dir).count()


def nearest_rank(values, q):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_within_tolerance(spark, data_root, folder):
    ledger = table(data_root, folder, "ocr_ledger").drop_duplicates()
    ledger = ledger[ledger.processing_status == "PROCESSED"]
    delays = defaultdict(list)
    for row in ledger.itertuples():
        local = dt.datetime.strptime(row.processed_at[:23], "%Y-%m-%d %H:%M:%S.%f")
        sign = -1 if row.processed_at[24] == "-" else 1
        utc = local - sign * dt.timedelta(hours=int(row.processed_at[25:27]), minutes=int(row.processed_at[27:29]))
        uploaded = dt.datetime.strptime(row.last_modified[5:25], "%d %b %Y %H:%M:%S")
        delays[utc.strftime("%Y-%m")].append((utc - uploaded).total_seconds())
    got = {r.month: r for r in analytics.extraction_latency_quantiles(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(delays)
    for month, values in delays.items():
        assert got[month].rows == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = nearest_rank(values, q)
            assert abs(got[month][col] - exact) <= max(0.01 * abs(exact), 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_companies_within_tolerance(spark, data_root, folder):
    apps = table(data_root, folder, "loan_applications")
    apps["month"] = apps.created_at.dt.strftime("%Y-%m")
    got = {r.month: r for r in analytics.distinct_companies_monthly(spark, f"{data_root}/{folder}").collect()}
    for month, group in apps.groupby("month"):
        exact = group.company_name.dropna().nunique()
        assert got[month].applications == len(group)
        assert abs(got[month].approx_companies - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_quantiles_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    apps = table(data_root, folder, "loan_applications").set_index("id")
    scores = defaultdict(list)
    for r in scoring.applicant_credit_decision(spark, data_dir).collect():
        if r.score is not None:
            industry = apps.industry[int(r.id)]
            scores[industry.strip(" ").lower() if industry is not None else None].append(r.score)
    got = {r.industry_key: r for r in analytics.score_quantiles_by_industry(spark, data_dir).collect()}
    assert set(got) == set(scores)
    for key, values in scores.items():
        assert got[key].applicants == len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = nearest_rank(values, q)
            assert abs(got[key][col] - exact) <= max(0.01 * abs(exact), 1)


def test_prompts_are_null_when_a_part_is_null(spark, data_root):
    rows = models.prompt_build(spark, f"{data_root}/odd").collect()
    joined = {r.id: r for r in documents.application_statement_match(spark, f"{data_root}/odd").collect()}
    for r in rows:
        j = joined[r.id]
        parts = [j.extracted_layout, j.num_employees, j.main_products, j.loan_amount_numeric, j.loan_purpose]
        assert (r.analysis_prompt is None) == any(p is None for p in parts)
        if r.analysis_prompt is not None:
            assert r.analysis_prompt.endswith(f"{j.num_employees}{j.main_products}{j.loan_amount_numeric}{j.loan_purpose}")
        assert r.summary_prompt.endswith(j.extracted_layout)



def test_runs_go_on_where_they_stopped(spark, data_root):
    data_dir = f"{data_root}/odd"
    for job in (documents.statement_extraction_run, intake.application_intake):
        first, second = job(spark, data_dir).collect(), job(spark, data_dir).collect()
        assert sorted(first, key=repr) == sorted(second, key=repr)
    quarantine = common.table_store(spark).path(documents.run_table("intake_quarantine", data_dir))
    rejected = spark.read.parquet(f"{quarantine}/batch=*")
    assert rejected.count() == rejected.select("post_id").distinct().count() > 0


def test_a_run_without_new_files_reports_none(spark):
    nothing = spark.createDataFrame([], "processing_status string")
    assert [tuple(r) for r in run_report(nothing).collect()] == [("Processed 0 new file(s).", 0, 0)]


def test_one_new_file_is_read_without_shuffling_bytes(spark, data_root):
    files = tables.statement_files(spark, f"{data_root}/odd")
    new = files.orderBy("name").first()["name"]
    known = files.where(F.col("name") != new).select(relative_name(F.col("name")).alias("file_name"))
    found = files_to_extract(files, known)
    assert [r["name"] for r in found.collect()] == [new]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and f"EqualTo(name,{new})" in plan


def test_current_factsheets_cover_stored_and_posted_applications(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = intake.factsheet_refresh_current(spark, data_dir).collect()
    assert len({(r.source, r.source_id) for r in rows}) == len(rows)
    posted = {r.post_id: r for r in intake.posted_application_decisions(spark, data_dir).collect() if r.matched}
    assert {r.source_id: (int(r.id), r.file_name) for r in rows if r.source == "post"}.keys() == posted.keys()
    assert all(r.classify_borrower == posted[r.source_id].classify_borrower for r in rows if r.source == "post")
    stored = {int(r.id) for r in factsheets.factsheet_refresh_rules(spark, data_dir).collect()}
    assert stored <= {r.source_id for r in rows if r.source == "table"}
    assert sorted(rows, key=repr) == sorted(intake.factsheet_refresh_current(spark, data_dir).collect(), key=repr)


def test_long_chain_is_one_cluster(spark):
    from creditflow.operators.clusters import connected_labels

    links = spark.createDataFrame([(i, f"k{k}") for i in range(150) for k in (i, i + 1)], "id long, link string")
    labels = connected_labels(links, links.select("id").distinct())
    assert labels.select("label").distinct().collect() == [(0,)]


def test_hostile_upload_names_stay_on_the_stage(spark, tmp_path):
    from creditflow.sources.stage import land_documents

    # File names made up for the test.
    docs = spark.createDataFrame([("a/../../out.pdf", b"x"), ("good.pdf", b"x")], "file_name string, content binary")
    landed = {r.file_name: r.status for r in land_documents(docs, f"file:{tmp_path}/stage").collect()}
    assert landed == {"a/../../out.pdf": "rejected", "good.pdf": "landed"}
    assert (tmp_path / "stage" / "good.pdf").exists() and not (tmp_path / "out.pdf").exists()


def test_a_landing_that_fails_shows_no_file(spark, tmp_path):
    from creditflow.sources.stage import land_documents

    docs = spark.range(40).selectExpr("concat('f', id, '.pdf') file_name", "cast(if(id = 39, raise_error('lost'), 'x') as binary) content")
    with pytest.raises(Exception, match="lost"):
        land_documents(docs.repartition(4), str(tmp_path / "stage"))
    assert not [f for _, _, found in os.walk(tmp_path / "stage") for f in found if f.startswith("f")]
    assert land_documents(docs.where("file_name <> 'f39.pdf'"), str(tmp_path / "stage")).count() == 39
    assert len(list((tmp_path / "stage").glob("f*.pdf"))) == 39
