"""Named queries that produce, read, check and merge factsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Row

from creditflow.operators import factsheet as fs
from creditflow.operators import replies as rp
from creditflow.operators.documents import parsed_documents
from creditflow.operators.identity import identity_transform
from creditflow.operators.matching import application_document_join
from creditflow.plans import common
from creditflow.sources import tables

DEFAULT_COMPANY = "PT Sinar Abadi Nusantara"


def factsheet_refresh_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the factsheet table with rule-scored rows for every matched application (no model calls)."""
    rows = common.rule_factsheet_rows(common.identity(spark, data_dir), parsed_documents(tables.ocr_ledger(spark, data_dir)))
    return common.table_store(spark).replace("factsheet", rows)


def derived_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace identity, parsed, joined and factsheet in full; one row count per table.

    Each table is written as a new committed version and the next one is built
    from what was written, so the four tables are consistent with each other
    and a failed run leaves the previous versions readable.
    """
    store = common.table_store(spark)
    identity = store.replace("identity", identity_transform(tables.applications(spark, data_dir)))
    parsed = store.replace("parsed", parsed_documents(tables.ocr_ledger(spark, data_dir)))
    joined = store.replace("joined", application_document_join(identity, parsed))
    factsheet = store.replace("factsheet", common.rule_factsheet_rows(identity, parsed))
    counts = [Row(table_name=name, row_count=df.count())
              for name, df in (("identity", identity), ("parsed", parsed), ("joined", joined), ("factsheet", factsheet))]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def factsheet_lookup(spark: SparkSession, data_dir: str, company_name: str = DEFAULT_COMPANY) -> DataFrame:
    """The factsheet row a named company sees on the results page, or nothing."""
    return fs.factsheet_lookup(tables.factsheet_replies(spark, data_dir), company_name)


def factsheet_latest_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every company with a factsheet, the single row its lookup would show."""
    return fs.factsheet_latest_per_company(tables.factsheet_replies(spark, data_dir))


def factsheet_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each applying company has any factsheet yet."""
    return fs.factsheet_readiness(tables.applications(spark, data_dir), tables.factsheet_replies(spark, data_dir))


def factsheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest factsheet row per application rendered as display text."""
    return fs.factsheet_report(tables.factsheet_replies(spark, data_dir))


def factsheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh rule-scored rows into the existing factsheet by id and write the merged table."""
    updates = common.rule_factsheet_rows(common.identity(spark, data_dir), parsed_documents(tables.ocr_ledger(spark, data_dir)))
    merged = fs.factsheet_upsert(tables.factsheet_replies(spark, data_dir), updates)
    return common.table_store(spark).replace("factsheet_merged", merged)


def factsheet_rescore_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched applications whose factsheet is missing or stale and would need new model calls."""
    return fs.factsheet_rescore_candidates(common.matched_documents(spark, data_dir),
                                           tables.factsheet_replies(spark, data_dir))


def model_score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model score reply as a number."""
    return rp.model_score_parse(tables.factsheet_replies(spark, data_dir))


def result_score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit score stated inside each model analysis."""
    return rp.result_score_parse(tables.factsheet_replies(spark, data_dir))


def model_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised model labels checked against their own scores."""
    return rp.model_label_check(tables.factsheet_replies(spark, data_dir))


def score_validation(spark: SparkSession, data_dir: str, tolerance: float = 10) -> DataFrame:
    """Flag model-written rows that break the business rules, and write them for analyst review."""
    flags = rp.score_validation(tables.factsheet_replies(spark, data_dir), common.decisions(spark, data_dir), tolerance)
    written = common.table_store(spark).replace("score_validation", flags)
    common.table_store(spark).replace("score_review_queue", written.where("needs_review"))
    return written


def rule_model_agreement_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely model scores track rule scores, per rule grade."""
    return rp.rule_model_agreement_by_grade(tables.factsheet_replies(spark, data_dir), common.decisions(spark, data_dir))


def model_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far model score and label move between successive refreshes of the same application."""
    return rp.model_refresh_drift(tables.factsheet_replies(spark, data_dir))


def scorecard_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights that model scores really give the scorecard areas, beside the stated ones."""
    return rp.scorecard_weight_fit(tables.factsheet_replies(spark, data_dir), common.areas(spark, data_dir))
