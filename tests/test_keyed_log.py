"""Sorted runs: lookups open few row groups, merging leaves large runs alone, repeated batches change nothing."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.sources import keyed_log
from creditflow.sources.keyed_log import KeyedLog, one_of
from creditflow.sources.store import TableStore
from creditflow.streaming.matching import JOINED_SCHEMA, changed_matches

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])


def rows(spark, first: int, count: int):
    """Made-up rows in scattered key order; every third has one very frequent key and some have none."""
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 10 != 1, F.sha2(F.col("id").cast("string"), 256))
    return spark.range(first, first + count).withColumn("key", key).withColumn("text", F.repeat(F.sha2(F.col("id").cast("string"), 512), F.lit(4)))


@pytest.fixture
def log(spark, tmp_path):
    return KeyedLog(TableStore(spark, str(tmp_path)), "log", SCHEMA, "key", "id", fan=3)


def test_a_lookup_opens_only_matching_row_groups(spark, log, monkeypatch):
    monkeypatch.setattr(keyed_log, "ROW_GROUP_BYTES", 100_000)
    log.write(rows(spark, 0, 20_000), 0)
    wanted = rows(spark, 0, 20_000).where("id = 7").first()["key"]
    groups = [g.column(0).statistics for f in glob.glob(f"{log.runs()[0].path.removeprefix('file:')}/*.parquet")
              for g in (pq.ParquetFile(f).metadata.row_group(i) for i in range(pq.ParquetFile(f).num_row_groups))]
    assert len(groups) > 20
    assert sum(s.has_min_max and s.min <= wanted <= s.max for s in groups) == 1
    keys = spark.createDataFrame([(wanted,)], "key string")
    found = log.rows_of(keys)
    assert [r["id"] for r in found.collect()] == [7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and f"EqualTo(key,{wanted})" in plan


def test_few_and_many_keys_find_the_same_rows(spark, log, monkeypatch):
    log.write(rows(spark, 0, 500), 0)
    log.write(rows(spark, 500, 500), 1)
    keys = rows(spark, 0, 1000).where("id % 40 = 2 or id = 0").where("key is not null").select("key").distinct()
    few = sorted(r["id"] for r in log.rows_of(keys).collect())
    monkeypatch.setattr(keyed_log, "FEW_KEYS", 3)
    assert sorted(r["id"] for r in log.rows_of(keys).collect()) == few
    assert len(few) > 340
    assert log.rows_of(keys.limit(0)).count() == 0
    assert rows(spark, 0, 30).where(one_of("id", list(range(0, 60, 2)))).count() == 15


def test_merging_leaves_a_large_run_alone(spark, log, monkeypatch):
    monkeypatch.setattr(keyed_log, "SMALL_RUN_BYTES", 50_000)
    log.write(rows(spark, 0, 20_000), 0)
    large = log.runs()[0]
    for batch in range(1, 8):
        log.write(rows(spark, 20_000 + batch * 10, 10), batch)
        log.merge()
        assert log.runs()[0] == large
        assert len(log.runs()) <= 4
    assert log.read().count() == 20_070
    log.write(rows(spark, 20_070, 10), 7)  # the last batch again, after it was merged
    assert log.read().count() == log.read().select("id").distinct().count() == 20_070


def test_unwritten_and_unfinished_runs_do_not_count(spark, log, tmp_path):
    assert log.read().count() == 0 and log.merge() is None
    log.write(rows(spark, 0, 10), 0)
    os.makedirs(tmp_path / "log" / "run=000000000000-000000000009-cutoff")
    assert log.read().count() == 10
    assert log.read(without_batch=0).count() == 0


def test_only_changed_matches_are_written_and_only_changed_inputs_scored(spark):
    empty = {f.name: None for f in JOINED_SCHEMA.fields}
    frame = lambda *changes: spark.createDataFrame([tuple((empty | c).values()) for c in changes], JOINED_SCHEMA)
    before = frame({"id": "1", "company_name": "A"}, {"id": "2", "company_name": "B"}, {"id": "3", "key_customers": "C"})
    none = spark.createDataFrame([], "id string, batch long, digest string, scored_digest string")
    stored = changed_matches(before, none).withColumn("batch", F.lit(4).cast("long"))
    assert stored.where("rescore").count() == 3
    after = frame({"id": "1", "company_name": "A"}, {"id": "2", "company_name": "B", "phone_number": "1"},
                  {"id": "3", "main_products": "C"}, {"id": "4"})
    assert {r["id"]: r["rescore"] for r in changed_matches(after, stored).collect()} == {"2": False, "3": True, "4": True}
