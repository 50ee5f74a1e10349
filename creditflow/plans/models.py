"""Named model-backed queries: prompts, batch completion, the four factsheet replies and layout extraction.

Every model job takes a backend factory that opens a client to the model service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.replies import reply_score
from creditflow.operators import inference as inf
from creditflow.operators.documents import stage_listing
from creditflow.operators.extraction import Extractor, document_extract, pdf_layout_extractor
from creditflow.plans import common
from creditflow.plans.documents import run_time
from creditflow.sources import tables


def prompt_build(spark: SparkSession, data_dir: str, summary_instruction: str = inf.SUMMARY_INSTRUCTION,
                 analysis_instruction: str = inf.ANALYSIS_INSTRUCTION) -> DataFrame:
    """Summary and analysis prompts for every matched application."""
    return inf.prompt_build(common.matched(spark, data_dir), summary_instruction, analysis_instruction)


def batch_complete(spark: SparkSession, data_dir: str, backend: inf.BackendFactory) -> DataFrame:
    """One reply per matched application's summary prompt, sent in parallel (each distinct prompt once)."""
    prompts = prompt_build(spark, data_dir)
    return inf.batch_complete(prompts.select("id", "summary_prompt"), "summary_prompt",
                              backend, "reply")


def document_summary_model(spark: SparkSession, data_dir: str, backend: inf.BackendFactory) -> DataFrame:
    """The model's summary and eligibility conclusion for every matched statement."""
    joined = common.matched(spark, data_dir)
    return inf.document_summary(joined, backend).select("id", "file_name", "summary")


def credit_analysis_model(spark: SparkSession, data_dir: str, backend: inf.BackendFactory) -> DataFrame:
    """The model's scored analysis of every matched statement."""
    joined = common.matched(spark, data_dir)
    return inf.credit_analysis(joined, backend).select("id", "file_name", "result")


def score_extract_model(spark: SparkSession, data_dir: str, backend: inf.BackendFactory) -> DataFrame:
    """The model's reading of the credit score in each written analysis, and that reply parsed."""
    replies = tables.factsheet_replies(spark, data_dir).select("id", "refreshed_at", "result")
    scored = inf.score_extract(replies, backend)
    return scored.select("id", "refreshed_at", F.col("score").alias("score_text"),
                         reply_score(F.col("score")).alias("score_value"))


def borrower_classify_model(spark: SparkSession, data_dir: str, backend: inf.BackendFactory) -> DataFrame:
    """The model's borrower label for each written score."""
    replies = tables.factsheet_replies(spark, data_dir).select("id", "refreshed_at", "score")
    return inf.borrower_classify(replies, backend).select(
        "id", "refreshed_at", "score", "classify_borrower")


def kept_replies(spark: SparkSession, model: str | None) -> dict[str, str]:
    """Arguments that make a job of a named model go on from the replies it already has."""
    return {"model": model, "journal_dir": common.table_store(spark).path("model_replies")} if model else {}


def factsheet_refresh_model(spark: SparkSession, data_dir: str, backend: inf.BackendFactory,
                            model: str | None = None) -> DataFrame:
    """Write the factsheet with four model replies per matched application.

    With a ``model`` name, prompts that this model has answered before are not sent again.
    """
    rows = inf.model_factsheet(common.matched(spark, data_dir), backend, **kept_replies(spark, model))
    return common.table_store(spark).replace("factsheet_model", rows)


def statement_layout_ocr(spark: SparkSession, data_dir: str, extractor: Extractor | None = None) -> DataFrame:
    """Layout text of every staged statement through a pluggable document parser; bad files never fail the run."""
    listing = stage_listing(tables.statement_files(spark, data_dir))
    extracted = document_extract(listing, extractor or pdf_layout_extractor, "layout",
                                 carry=("file_name", "size", "last_modified"))
    return extracted.select("file_name", "size", "last_modified", F.col("text").alias("extracted_layout"),
                            F.col("error"))


def factsheet_refresh_model_changed(spark: SparkSession, data_dir: str,
                                    backend: inf.BackendFactory, model: str | None = None) -> DataFrame:
    """Write the model factsheet, calling the model only for applications whose factsheet is missing or stale.

    With a ``model`` name, prompts that this model has answered before are not sent again.
    """
    store = common.table_store(spark)
    name = "factsheet_model_changed"
    written = (store.read(name) if store.current_path(name) else tables.factsheet_replies(spark, data_dir))
    rows = inf.incremental_model_factsheet(common.matched(spark, data_dir), written, backend,
                                            **kept_replies(spark, model))
    return store.replace(name, rows.withColumn("refreshed_at", F.lit(run_time().isoformat(sep=" ")).cast("timestamp_ntz")))
