"""Streaming jobs end equal to the batch queries over the same inputs, whatever the arrival order."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditflow.plans import documents, factsheets, intake, streams
from creditflow.sources import tables
from creditflow.streaming.monitor import hourly_status_counts


def drop(folder: str, name: str, part: int, frame: pa.Table) -> None:
    """Land one part of a table in a watched folder, keeping its Parquet types."""
    pq.write_table(frame, os.path.join(folder, f"{name}-{part:03d}.parquet"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def source(data_root, folder, name) -> pa.Table:
    return pq.read_table(f"{data_root}/{folder}/{name}.parquet")


def copy_table(data_root, folder, name, land) -> None:
    pq.write_table(source(data_root, folder, name), os.path.join(land, f"{name}.parquet"))


@pytest.mark.parametrize("order", ["documents_first", "applications_first", "newer_document_later"])
def test_matching_and_factsheet_streams_equal_batch(spark, data_root, order):
    folder = "odd"
    apps, ledger = source(data_root, folder, "loan_applications"), source(data_root, folder, "ocr_ledger")
    ledger = ledger.sort_by("processed_at")
    older, newer = ledger.slice(0, len(ledger) // 2), ledger.slice(len(ledger) // 2)
    steps = {
        "documents_first": [("ocr_ledger", ledger), ("loan_applications", apps)],
        "applications_first": [("loan_applications", apps), ("ocr_ledger", ledger)],
        "newer_document_later": [("ocr_ledger", older), ("loan_applications", apps), ("ocr_ledger", newer)],
    }[order]
    land = tempfile.mkdtemp(prefix="landing-")
    for part, (name, frame) in enumerate(steps):
        drop(land, name, part, frame)
        joined = streams.joined_upsert_stream(spark, land)
        sheet = streams.factsheet_incremental_stream(spark, land)
    expected_joined = documents.application_statement_match(spark, f"{data_root}/{folder}")
    expected_sheet = factsheets.factsheet_refresh_rules(spark, f"{data_root}/{folder}")
    assert rows(joined) == rows(expected_joined)
    assert rows(sheet) == rows(expected_sheet)
    assert joined.groupBy("id").count().where("count > 1").count() == 0
    # a restart with nothing new changes nothing
    assert rows(streams.joined_upsert_stream(spark, land)) == rows(expected_joined)


def test_extraction_stream_equals_batch_run_and_resumes(spark, data_root):
    folder = "odd"
    files = source(data_root, folder, "statement_files")
    land = tempfile.mkdtemp(prefix="landing-")
    copy_table(data_root, folder, "ocr_ledger", land)
    drop(land, "statement_files", 0, files.slice(0, len(files) // 2))
    first = streams.statement_extraction_stream(spark, land).count()
    drop(land, "statement_files", 1, files.slice(len(files) // 2))
    added = streams.statement_extraction_stream(spark, land)
    batch = documents.statement_extraction_run(spark, f"{data_root}/{folder}")
    columns = [c for c in added.columns if c != "processed_at"]
    assert rows(added.select(columns)) == rows(batch.select(columns))
    assert added.groupBy("file_name").count().where("count > 1").count() == 0
    assert 0 < first <= added.count()
    assert streams.statement_extraction_stream(spark, land).count() == added.count()


def test_intake_stream_ingests_each_post_once(spark, data_root):
    folder = "odd"
    posts = source(data_root, folder, "submissions")
    land = tempfile.mkdtemp(prefix="landing-")
    copy_table(data_root, folder, "loan_applications", land)
    half = len(posts) // 2
    drop(land, "submissions", 0, posts.slice(0, half))
    streams.intake_stream(spark, land)
    # the second part redelivers some posts of the first
    drop(land, "submissions", 1, pa.concat_tables([posts.slice(half), posts.slice(0, half // 3)]))
    added = streams.intake_stream(spark, land)
    batch = intake.application_intake(spark, f"{data_root}/{folder}")
    assert sorted(r.post_id for r in added.collect()) == sorted(r.post_id for r in batch.collect())
    ids = [r.id for r in added.collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > pc.max(source(data_root, folder, "loan_applications")["id"]).as_py()
    keep = ["post_id", "company_name", "business_type", "loan_amount", "financial_statement_path", "file_hash"]
    assert rows(added.select(keep)) == rows(batch.select(keep))


def test_status_monitor_counts_late_rows(spark, data_root):
    folder = "odd"
    ledger = source(data_root, folder, "ocr_ledger").sort_by("processed_at")
    land = tempfile.mkdtemp(prefix="landing-")
    late = ledger.slice(0, 20)
    drop(land, "ocr_ledger", 0, ledger.slice(20))
    streams.extraction_status_monitor_stream(spark, land)
    drop(land, "ocr_ledger", 1, late)
    counts = streams.extraction_status_monitor_stream(spark, land)
    expected = hourly_status_counts(tables.ocr_ledger(spark, f"{data_root}/{folder}"))
    assert rows(counts) == rows(expected)
    assert counts.agg(F.sum("rows")).collect()[0][0] == len(ledger)


def ledger_rows(*seen: tuple[str, str, int]) -> pa.Table:
    """Ledger rows made up for a test from (processed_at, processing_status, content_length)."""
    return pa.table({
        "file_name": [f"PT_Example_0000000{i}.pdf" for i in range(len(seen))],
        "extracted_layout": ["| Revenue | Rp 1.000 |"] * len(seen),
        "processed_at": [at for at, _, _ in seen],
        "processing_status": [status for _, status, _ in seen],
        "content_length": pa.array([length for _, _, length in seen], pa.int64()),
    })


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    table = tmp_path / "ocr_ledger.parquet"
    table.mkdir()
    ten, eleven = datetime(2024, 5, 1, 10), datetime(2024, 5, 1, 11)
    drop(table, "part", 0, ledger_rows(("2024-05-01 02:10:00.000 -0800", "PROCESSED", 5),
                                       ("2024-05-01 03:00:00.000 -0800", "FAILED", 0)))
    counts = streams.extraction_status_monitor_stream(spark, str(tmp_path))
    assert rows(counts) == [(ten, "PROCESSED", 1, 5), (eleven, "FAILED", 1, 0)]
    # more rows arrive as another part and as a file beside the table's folder
    drop(table, "part", 1, ledger_rows(("2024-05-01 02:59:59.999 -0800", "PROCESSED", 7)))
    drop(tmp_path, "ocr_ledger", 0, ledger_rows(("2024-05-01 03:30:00.000 -0800", "FAILED", 0)))
    counts = streams.extraction_status_monitor_stream(spark, str(tmp_path))
    assert rows(counts) == [(ten, "PROCESSED", 2, 12), (eleven, "FAILED", 2, 0)]
    applications = tmp_path / "loan_applications.parquet"
    applications.mkdir()
    for i in range(2):  # only the first one's statement was read
        drop(applications, "part", i, pa.table({
            "id": [i + 1], "company_name": ["PT Example"], "loan_amount": ["Rp 1.000"],
            "financial_statement_path": [f"@loan_docs/PT_Example_0000000{i}.pdf"], "file_hash": [f"0000000{i}" * 8],
            "created_at": [ten]}))
    joined = streams.joined_upsert_stream(spark, str(tmp_path)).collect()
    assert [(r.id, r.company_name) for r in joined] == [("1", "PT Example")]


def test_a_stream_over_a_missing_folder_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.joined_upsert_stream(spark, f"{tmp_path}/missing")


@pytest.mark.parametrize("fan", [0, 2])
def test_matching_stream_over_many_small_batches(spark, data_root, fan):
    from creditflow.sources.store import TableStore
    from creditflow.streaming.common import drain, table_stream
    from creditflow.streaming.matching import current_factsheet, current_joined, joined_log, stream_matching

    folder = "odd"
    apps = source(data_root, folder, "loan_applications")
    ledger = source(data_root, folder, "ocr_ledger").sort_by("processed_at")
    land = tempfile.mkdtemp(prefix="landing-")
    parts = 5
    for i in range(parts):
        # newest ledger rows land first and applications arrive in between, so keys are revisited often
        lo, hi = len(ledger) * (parts - 1 - i) // parts, len(ledger) * (parts - i) // parts
        drop(land, "ocr_ledger", i, ledger.slice(lo, hi - lo))
        a_lo, a_hi = len(apps) * i // parts, len(apps) * (i + 1) // parts
        drop(land, "loan_applications", i, apps.slice(a_lo, a_hi - a_lo))
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    query = stream_matching(table_stream(spark, land, "loan_applications", max_files_per_trigger=1),
                            table_stream(spark, land, "ocr_ledger", max_files_per_trigger=1),
                            store, tempfile.mkdtemp(prefix="ckpt-"), score=True, trigger={"availableNow": True},
                            fan=fan)
    drain(query)
    runs = joined_log(store).runs()
    assert len(runs) == 1 if fan else len(runs) >= parts
    assert rows(current_joined(store)) == rows(documents.application_statement_match(spark, f"{data_root}/{folder}"))
    assert rows(current_factsheet(store)) == rows(factsheets.factsheet_refresh_rules(spark, f"{data_root}/{folder}"))


def replay_last_batch(checkpoint: str) -> None:
    """Forget the last committed batch of a checkpoint this test created, so a restart runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_change_nothing(spark, data_root):
    from creditflow.streaming.common import job_locations

    folder = "odd"
    land = tempfile.mkdtemp(prefix="landing-")
    drop(land, "loan_applications", 0, source(data_root, folder, "loan_applications"))
    drop(land, "ocr_ledger", 0, source(data_root, folder, "ocr_ledger"))
    first = rows(streams.factsheet_incremental_stream(spark, land))
    checkpoint, _ = job_locations(spark, "factsheet_incremental_stream", land)
    replay_last_batch(checkpoint)
    assert rows(streams.factsheet_incremental_stream(spark, land)) == first

    copy_table(data_root, folder, "ocr_ledger", land)
    files = source(data_root, folder, "statement_files")
    drop(land, "statement_files", 0, files)
    added = streams.statement_extraction_stream(spark, land)
    before = added.count()
    checkpoint, _ = job_locations(spark, "statement_extraction_stream", land)
    replay_last_batch(checkpoint)
    again = streams.statement_extraction_stream(spark, land)
    assert again.count() == before
    assert again.groupBy("file_name").count().where("count > 1").count() == 0


def test_replayed_intake_batch_keeps_ids(spark, data_root):
    from creditflow.streaming.common import job_locations

    folder = "odd"
    land = tempfile.mkdtemp(prefix="landing-")
    copy_table(data_root, folder, "loan_applications", land)
    drop(land, "submissions", 0, source(data_root, folder, "submissions"))
    first = {r.post_id: r.id for r in streams.intake_stream(spark, land).collect()}
    checkpoint, _ = job_locations(spark, "intake_stream", land)
    replay_last_batch(checkpoint)
    again = {r.post_id: r.id for r in streams.intake_stream(spark, land).collect()}
    assert again == first


def test_extraction_and_intake_streams_with_snapshots(spark, data_root):
    from creditflow.sources.store import TableStore
    from creditflow.streaming.common import drain, table_stream
    from creditflow.streaming.extraction import added_log, added_rows as extracted_rows, stream_extraction
    from creditflow.streaming.intake import added_rows as intake_rows, stream_intake
    from creditflow.operators.extraction import utf8_extractor

    folder = "odd"
    land = tempfile.mkdtemp(prefix="landing-")
    files, posts = source(data_root, folder, "statement_files"), source(data_root, folder, "submissions")
    for i in range(3):
        drop(land, "statement_files", i, files.slice(len(files) * i // 3, len(files) // 3 + 1))
        drop(land, "submissions", i, posts.slice(len(posts) * i // 3, len(posts) // 3 + 1))
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    drain(stream_extraction(table_stream(spark, land, "statement_files", max_files_per_trigger=1),
                            tables.ocr_ledger(spark, f"{data_root}/{folder}"), store, tempfile.mkdtemp(),
                            utf8_extractor, {"availableNow": True}, fan=2))
    assert len(added_log(store).runs()) == 1
    got = extracted_rows(store)
    batch = documents.statement_extraction_run(spark, f"{data_root}/{folder}")
    assert sorted(r.file_name for r in got.collect()) == sorted(r.file_name for r in batch.collect())

    intake_store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    drain(stream_intake(table_stream(spark, land, "submissions", max_files_per_trigger=1),
                        tables.applications(spark, f"{data_root}/{folder}"), intake_store, tempfile.mkdtemp(),
                        tempfile.mkdtemp(prefix="stage-"), {"availableNow": True}, compact_every=1))
    added = intake_rows(intake_store).collect()
    expected = intake.application_intake(spark, f"{data_root}/{folder}").collect()
    assert sorted(r.post_id for r in added) == sorted(r.post_id for r in expected)
    assert len({r.id for r in added}) == len(added)


def test_a_new_release_resumes_streams(spark, monkeypatch):
    import creditflow
    from creditflow.streaming.common import job_locations

    before, _ = job_locations(spark, "intake_stream", "somewhere")
    monkeypatch.setattr(creditflow, "__version__", "99.0")
    assert job_locations(spark, "intake_stream", "somewhere/")[0] == before
