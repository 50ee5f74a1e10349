"""Shared building blocks of the named queries: the matched table, scored documents and rule decisions.

Scoring runs per document, not per application: documents are parsed where they
are read, the latest of each key is scored once, and only its twelve figures and
six area points are joined to the applications that share it.  A statement resubmitted by many
applications is therefore read once, and the join shuffles numbers, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.scorecard import AREAS, FIGURES
from creditflow.functions.text import hash_prefix
from creditflow.operators.documents import latest_document, parsed_documents, with_doc_key
from creditflow.operators.factsheet import rule_factsheet
from creditflow.operators.identity import identity_transform
from creditflow.operators.matching import application_document_join, application_key, join_by_key
from creditflow.operators.scoring import area_scores, credit_decision, statement_line_items
from creditflow.session import tables_root
from creditflow.sources import tables
from creditflow.sources.store import TableStore

FACTSHEET_CARRIED = ("company_name", "key_customers", "main_products", "loan_amount_numeric", "loan_purpose")


def table_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, tables_root(spark))


def stage_dir(spark: SparkSession) -> str:
    """Where accepted uploads are landed: ``creditflow.stage.dir``, else a ``stage`` folder beside the tables."""
    return spark.conf.get("creditflow.stage.dir", None) or tables_root(spark) + "/stage/loan_docs"


def identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_transform(tables.applications(spark, data_dir))


def matched(spark: SparkSession, data_dir: str, key_mode: str = "first_hex") -> DataFrame:
    """Applications joined to their latest parsed statement (the joined table)."""
    files = tables.statement_files(spark, data_dir) if key_mode == "content" else None
    return application_document_join(identity(spark, data_dir), parsed_documents(tables.ocr_ledger(spark, data_dir)),
                                      key_mode, files)


def matched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, file_name) of every matched application, without carrying statement text through the join."""
    latest = latest_document(parsed_documents(tables.ocr_ledger(spark, data_dir)), "first_hex", columns=("file_name",))
    apps = application_key(identity(spark, data_dir)).select("id", "doc_key")
    return join_by_key(apps, latest).select("id", "file_name")


def document_figures(parsed: DataFrame, **facts: Column) -> DataFrame:
    """Figures of the latest document of every short key, and further ``facts`` read from its text.

    Every ledger row is parsed where it is read, so the aggregate that picks
    the latest one moves twelve numbers, not the text.
    """
    keyed = with_doc_key(parsed.select("processed_at", "file_name", "extracted_layout")).select(
        "doc_key", "processed_at", "file_name", "extracted_layout", *[fact.alias(name) for name, fact in facts.items()])
    carried = ("processed_at", "file_name", *facts)
    figures = statement_line_items(keyed, keep=carried, key="doc_key")
    latest = figures.groupBy("doc_key").agg(F.max(F.struct(*carried, *FIGURES)).alias("doc"))
    return latest.select("doc_key", *[f"doc.{c}" for c in ("file_name", *facts, *FIGURES)])


def document_scores(parsed: DataFrame) -> DataFrame:
    """Figures and area points of the latest document of every short key."""
    return area_scores(document_figures(parsed), keep=("file_name", *FIGURES), key="doc_key")


def scored_applications(identity_rows: DataFrame, parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every matched application with its document's file name, figures and area points."""
    apps = application_key(identity_rows).select("id", "doc_key", *keep)
    return join_by_key(apps, document_scores(parsed)).drop("doc_key")


def scored(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return scored_applications(identity(spark, data_dir), parsed_documents(tables.ocr_ledger(spark, data_dir)), keep)


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select("id", *FIGURES)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select("id", *AREAS)


def decisions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rule decision of every matched application (id, company, units, score, grade, terms, label).

    ``keep`` carries more identity columns through the same scan, for reports
    that group decisions by application attributes.
    """
    carried = ("company_name", *[c for c in keep if c != "company_name"])
    return credit_decision(scored(spark, data_dir, keep=carried), keep=carried)


def decided_applications(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every application, matched or not, with its rule decision (NULL decision columns when unmatched).

    One scan of the applications and a left join to the scored documents.
    Applications without a file get a per-row placeholder key that no
    document key can equal, so they spread evenly over the join instead of
    piling into the one partition a NULL key would hash to.
    """
    placeholder = F.concat(F.lit("#"), F.col("id"))
    apps = identity(spark, data_dir).select(
        "id", "file_hash", *keep, F.coalesce(hash_prefix(F.col("file_hash")), placeholder).alias("doc_key"))
    scored_docs = document_scores(parsed_documents(tables.ocr_ledger(spark, data_dir)))
    rows = join_by_key(apps, scored_docs, how="left").drop("doc_key")
    return credit_decision(rows, keep=("file_hash", "file_name", *keep))


def rule_factsheet_rows(identity_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """The rule-path factsheet of every matched application."""
    rows = scored_applications(identity_rows, parsed, keep=FACTSHEET_CARRIED)
    return rule_factsheet(credit_decision(rows, keep=(*FACTSHEET_CARRIED, "file_name", *AREAS)))
