"""Landing uploads on a stage folder, reading it back, and the model jobs with a fake client."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditflow.operators import inference as inf
from creditflow.operators.documents import stage_listing
from creditflow.operators.extraction import extraction_batch, utf8_extractor
from creditflow.operators.factsheet import latest_reply_per_id
from creditflow.plans import documents
from creditflow.sources import tables
from creditflow.sources.stage import land_documents, read_stage
from creditflow.sources.store import TableStore
from creditflow.streaming.common import drain
from creditflow.streaming.matching import IDENTITY, PARSED, stream_identity, stream_parsed


def test_land_and_read_stage(spark):
    stage = os.path.join(tempfile.mkdtemp(prefix="stage-"), "loan_docs")
    # made-up statements for the test; one is not valid UTF-8, one is empty, one has a hidden name
    docs = spark.createDataFrame([
        ("PT_A_11111111.pdf", b"Revenue: Rp 1.000"),
        ("PT_B_22222222.pdf", b"\xff\xfe not text"),
        ("_33333333.pdf", b"hidden"),
        ("PT_C_44444444.pdf", b""),
        ("archive/2024/PT_D_55555555.pdf", b"Equity: Rp 5"),
    ], "file_name string, content binary")
    status = {r.file_name: r.status for r in land_documents(docs, stage).collect()}
    assert status == {"PT_A_11111111.pdf": "landed", "PT_B_22222222.pdf": "landed", "_33333333.pdf": "rejected",
                      "PT_C_44444444.pdf": "rejected", "archive/2024/PT_D_55555555.pdf": "landed"}
    # landing the same names again overwrites them in place
    land_documents(docs, stage).collect()
    listed = read_stage(spark, stage)
    got = {r.name: (r.size, bytes(r.content)) for r in listed.collect()}
    assert got == {"loan_docs/PT_A_11111111.pdf": (17, b"Revenue: Rp 1.000"),
                   "loan_docs/PT_B_22222222.pdf": (11, b"\xff\xfe not text"),
                   "loan_docs/archive/2024/PT_D_55555555.pdf": (12, b"Equity: Rp 5")}
    assert all(r.last_modified.endswith(" GMT") for r in listed.collect())
    names = {r.file_name for r in stage_listing(listed).collect()}
    assert names == {"PT_A_11111111.pdf", "PT_B_22222222.pdf", "archive/2024/PT_D_55555555.pdf"}
    # extraction over the real stage: one failure, two successes, nothing skipped twice
    empty_ledger = spark.createDataFrame([], tables.OCR_LEDGER)
    rows = {r.file_name: r for r in extraction_batch(listed, empty_ledger, utf8_extractor, dt.datetime(2025, 1, 1)).collect()}
    assert rows["PT_B_22222222.pdf"].processing_status == "FAILED"
    assert rows["PT_B_22222222.pdf"].extracted_layout == "Error: corrupt document"
    assert rows["PT_A_11111111.pdf"].processing_status == "PROCESSED"


def fake_backend():
    """A made-up model client for the test: replies name the prompt they answer."""
    def client(prompts):
        out = []
        for p in prompts:
            digest = hashlib.sha256(p.encode()).hexdigest()[:12]
            if p.startswith(inf.SCORE_INSTRUCTION):
                out.append(f"Credit Score: {int(digest, 16) % 101}")
            elif p.startswith(inf.LABEL_INSTRUCTION):
                out.append("Good Borrower" if "5" in p else "Bad Borrower")
            else:
                out.append(f"reply {digest}")
        return out
    return client


def test_batch_complete_one_reply_per_row_and_prompt(spark, data_root):
    joined = documents.application_statement_match(spark, f"{data_root}/odd")
    prompts = inf.prompt_build(joined)
    replied = inf.batch_complete(prompts, "analysis_prompt", fake_backend).collect()
    assert len(replied) == joined.count()
    for r in replied:
        if r.analysis_prompt is None:
            assert r.reply is None
        else:
            assert r.reply == f"reply {hashlib.sha256(r.analysis_prompt.encode()).hexdigest()[:12]}"


def test_model_factsheet_chains_four_replies(spark, data_root):
    joined = documents.application_statement_match(spark, f"{data_root}/odd")
    sheet = {r.id: r for r in inf.model_factsheet(joined, fake_backend).collect()}
    source = {r.id: r for r in joined.collect()}
    assert set(sheet) == set(source)
    for i, row in sheet.items():
        src = source[i]
        assert row.summary == f"reply {hashlib.sha256((inf.SUMMARY_INSTRUCTION + src.extracted_layout).encode()).hexdigest()[:12]}"
        if row.result is not None:
            expected = hashlib.sha256((inf.SCORE_INSTRUCTION + row.result).encode()).hexdigest()[:12]
            assert row.score == f"Credit Score: {int(expected, 16) % 101}"
            assert row.classify_borrower == ("Good Borrower" if "5" in inf.LABEL_INSTRUCTION + row.score else "Bad Borrower")
        else:
            assert row.score is None and row.classify_borrower is None


def test_identity_and_parsed_streams(spark, data_root):
    import pyarrow.parquet as pq

    land = tempfile.mkdtemp(prefix="landing-")
    for name in ("loan_applications", "ocr_ledger"):
        pq.write_table(pq.read_table(f"{data_root}/odd/{name}.parquet"), os.path.join(land, f"{name}-000.parquet"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    from creditflow.streaming.common import table_stream

    drain(stream_identity(table_stream(spark, land, "loan_applications"), store, tempfile.mkdtemp()))
    drain(stream_parsed(table_stream(spark, land, "ocr_ledger"), store, tempfile.mkdtemp(), {"availableNow": True}))
    identity = store.read_appended(IDENTITY, documents.identity_refresh(spark, f"{data_root}/odd").schema)
    assert identity.count() == documents.identity_refresh(spark, f"{data_root}/odd").count()
    parsed = store.read_appended(PARSED, documents.parsed_refresh(spark, f"{data_root}/odd").schema)
    assert parsed.exceptAll(documents.parsed_refresh(spark, f"{data_root}/odd")).count() == 0
    assert parsed.where(F.col("processing_status") != "PROCESSED").count() == 0


def test_pdf_extractor_handles_text_pdf_and_junk():
    from creditflow.operators.extraction import pdf_layout_extractor

    assert pdf_layout_extractor(b"Revenue: Rp 1") == "Revenue: Rp 1"
    # made-up bytes for the test: a PDF header without a parser, and bytes that are not UTF-8
    for junk in (b"%PDF-1.7 not really a pdf", b"\xff\xfe\x00"):
        try:
            pdf_layout_extractor(junk)
        except Exception as exc:
            assert str(exc) in ("no PDF parser installed", "corrupt document") or junk.startswith(b"%PDF")
        else:
            assert junk.startswith(b"%PDF")


def test_extraction_stream_over_a_stage_folder(spark):
    from creditflow.streaming.common import stage_stream
    from creditflow.streaming.extraction import added_rows, stream_extraction

    stage = os.path.join(tempfile.mkdtemp(prefix="stage-"), "loan_docs")
    # made-up statements for the test
    first = spark.createDataFrame([("PT_A_11111111.pdf", b"Revenue: Rp 1.000"), ("PT_B_22222222.pdf", b"\xff\xfe")],
                                  "file_name string, content binary")
    land_documents(first, stage).collect()
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    ledger = spark.createDataFrame([], tables.OCR_LEDGER)

    def run():
        drain(stream_extraction(stage_stream(spark, stage), ledger, store, checkpoint, utf8_extractor,
                                {"availableNow": True}))
        return {r.file_name: r.processing_status for r in added_rows(store).collect()}

    assert run() == {"PT_A_11111111.pdf": "PROCESSED", "PT_B_22222222.pdf": "FAILED"}
    second = spark.createDataFrame([("PT_C_33333333.pdf", b"Equity: Rp 5")], "file_name string, content binary")
    land_documents(second, stage).collect()
    assert run() == {"PT_A_11111111.pdf": "PROCESSED", "PT_B_22222222.pdf": "FAILED", "PT_C_33333333.pdf": "PROCESSED"}
    assert run() == {"PT_A_11111111.pdf": "PROCESSED", "PT_B_22222222.pdf": "FAILED", "PT_C_33333333.pdf": "PROCESSED"}


def test_batch_complete_retries_a_failed_chunk(spark):
    import uuid

    marker = os.path.join(tempfile.mkdtemp(prefix="flaky-"), uuid.uuid4().hex)

    def flaky_backend():
        """A made-up client for the test that fails on its first call, then echoes."""
        def client(prompts):
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise ConnectionError("temporary failure")
            return [p.upper() for p in prompts]
        return client

    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "id string, p string").coalesce(1)
    got = {r.id: r.reply for r in inf.batch_complete(df, "p", flaky_backend, backoff_seconds=0.01,
                                                     max_clients=1).collect()}
    assert got == {"1": "A", "2": "B", "3": None}


def test_a_failed_job_asks_only_the_missing_prompts_again(spark, tmp_path):
    calls, broken = tmp_path / "calls", tmp_path / "broken"
    calls.mkdir()
    broken.touch()

    def named_backend(model):
        """A made-up client for the test: notes every prompt it answers, and fails after four while the service is broken."""
        def client(prompts):
            for prompt in prompts:
                if broken.exists() and len(list(calls.iterdir())) == 4:
                    raise ConnectionError("service is down")
                with open(calls / prompt, "a") as file:
                    file.write("x")
            return [f"{model} {prompt}" for prompt in prompts]
        return client

    df = spark.createDataFrame([(i, f"p{i % 10}") for i in range(20)] + [(20, None)], "id int, p string")
    ask = dict(batch_size=1, retries=0, max_clients=1, journal_dir=str(tmp_path / "replies"))
    with pytest.raises(Exception, match="service is down"):
        inf.batch_complete(df, "p", named_backend, model="m/1", **ask)
    assert len(list(calls.iterdir())) == 4
    broken.unlink()
    for _ in range(2):
        got = {r.id: r.reply for r in inf.batch_complete(df, "p", named_backend, model="m/1", **ask).collect()}
        assert got == {**{i: f"m/1 p{i % 10}" for i in range(20)}, 20: None}
    assert all((calls / f"p{i}").read_text() == "x" for i in range(10))
    other = inf.batch_complete(df, "p", named_backend, model="m2", **ask).where("id = 3").collect()
    assert other[0].reply == "m2 p3"


def test_incremental_model_refresh_calls_only_for_changed_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    joined = documents.application_statement_match(spark, data_dir)
    replies = tables.factsheet_replies(spark, data_dir)
    rows = {r.id: r for r in inf.incremental_model_factsheet(joined, replies, fake_backend).collect()}
    from creditflow.plans import factsheets

    stale = {r.id for r in factsheets.factsheet_rescore_candidates(spark, data_dir).collect()}
    stale |= {r.id for r in latest_reply_per_id(replies).where("summary IS NULL OR result IS NULL").collect()}
    assert set(rows) == {r.id for r in joined.collect()}
    for i, row in rows.items():
        if i in stale:
            assert row.source == "model" and row.summary.startswith("reply ")
        else:
            assert row.source == "existing"


def test_analysis_instruction_states_the_whole_scorecard():
    from creditflow.functions.scorecard import GRADES, SCORECARD
    from creditflow.operators.inference import ANALYSIS_INSTRUCTION

    for measures in SCORECARD.values():
        for *_, rungs in measures:
            for sign, threshold, points in rungs:
                assert (f"any value: {points}" if sign == "any" else f"{sign} {threshold}: {points}") in ANALYSIS_INSTRUCTION
    for grade, lowest, interest, value, months in GRADES[:-1]:
        assert f"{grade} from {lowest}: interest {interest}%, loan to value {value}%, {months} months" in ANALYSIS_INSTRUCTION


def test_real_pdfs_need_an_extractor_of_the_callers(monkeypatch):
    import sys
    import types

    import pytest

    from creditflow.operators.extraction import pdf_layout_extractor

    page = types.SimpleNamespace(extract_text=lambda **_: "text")
    monkeypatch.setitem(sys.modules, "pypdf", types.SimpleNamespace(PdfReader=lambda _: types.SimpleNamespace(pages=[page])))
    with pytest.raises(ValueError, match="no PDF parser installed"):
        pdf_layout_extractor(b"%PDF-1.7 made up for this test")
