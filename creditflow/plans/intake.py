"""Named intake queries: validating form posts and appending accepted applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.text import path_file_name
from creditflow.operators import intake as ik
from creditflow.plans import common
from creditflow.operators.documents import LEDGER_COLUMNS, PROCESSED, parsed_documents
from creditflow.operators.identity import identity_transform
from creditflow.operators.scoring import credit_decision
from creditflow.plans.documents import extraction_run, run_id, run_table, run_time
from creditflow.session import ensure_checkpoint_dir
from creditflow.sources import tables
from creditflow.sources.stage import land_documents
from creditflow.sources.store import reserve_ids


def submission_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rejection reason of every distinct form post; rejected posts go to quarantine."""
    checked = ik.submission_validate(tables.submissions(spark, data_dir))
    written = common.table_store(spark).replace("submission_checks", checked)
    common.table_store(spark).replace("submission_quarantine", written.where("NOT accepted"))
    return written


def application_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posts, land accepted statements on the stage and append accepted applications.

    Steps, each a distributed write: rejected posts with their reason to the
    quarantine table; accepted bytes to ``<stage>/<file_name>`` (one writer per
    name, overwriting); accepted rows appended to the application table.  Posts
    that an earlier run accepted or rejected are left out and ids go on after the
    highest given so far, so running again adds only what is new.  Each run
    reserves its ids, so runs at the same time never give the same one; of a post
    that both accept, the row with the smaller id counts.  Uploads are checked and
    hashed once, and all steps read the stored result.  Returns the accepted rows
    of all runs over this source folder.
    """
    store = common.table_store(spark)
    posts, applications = tables.submissions(spark, data_dir), tables.applications(spark, data_dir).select("id")
    name, quarantine = run_table("application_intake", data_dir), run_table("intake_quarantine", data_dir)
    accepted_schema, rejected_schema = (df.schema for df in ik.accepted_applications(posts, applications, run_time()))
    earlier = store.read_appended(name, accepted_schema)
    known = earlier.select("post_id").unionByName(store.read_appended(quarantine, rejected_schema).select("post_id"))
    posts = posts.join(known, "post_id", "left_anti").select(*posts.columns)
    ensure_checkpoint_dir(spark)
    checked = ik.checked_posts(posts).checkpoint()
    accepted = checked.where("reject_reason IS NULL").count()
    highest = applications.unionByName(earlier.select("id")).agg(F.max("id")).head()[0] or 0
    base = reserve_ids(spark, store.path(run_table("application_ids", data_dir)), accepted, highest) if accepted else highest
    batch = run_id()
    store.append("landed_documents", land_documents(ik.uploads_to_land(checked), common.stage_dir(spark)), batch)
    store.append(name, ik.application_rows(checked, F.lit(base), run_time()), batch)
    store.append(quarantine, ik.rejected_posts(checked), batch)
    return ik.first_acceptances(store.read_appended(name, accepted_schema))


def extracted_with_posts(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Successful extractions of the ledger and of all runs of ``job``, which reads the stage and the accepted uploads.

    An upload replaces a staged file of the same name.
    """
    staged = tables.statement_files(spark, data_dir).select("name", "size", "last_modified", "content")
    uploads = ik.documents_to_land(tables.submissions(spark, data_dir)).select(
        F.concat(F.lit("loan_docs/"), "file_name").alias("name"), F.length("content").cast("bigint").alias("size"),
        F.lit(f"{run_time():%a, %d %b %Y %H:%M:%S} GMT").alias("last_modified"), "content")
    files = staged.join(uploads.select("name"), "name", "left_anti").unionByName(uploads)
    extracted = extraction_run(spark, data_dir, job, files=files)
    return parsed_documents(tables.ocr_ledger(spark, data_dir)).unionByName(
        extracted.where(F.col("processing_status") == PROCESSED).select(*LEDGER_COLUMNS))


def posted_application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take waiting posts through intake, extraction, matching and scoring; one row per accepted post.

    Each step goes on from what earlier runs added, so running again returns the
    same rows.
    """
    accepted = application_intake(spark, data_dir)
    parsed = extracted_with_posts(spark, data_dir, "posted_extraction")
    decided = credit_decision(common.scored_applications(identity_transform(accepted), parsed), keep=())
    rows = accepted.withColumn("file_name", path_file_name(F.col("financial_statement_path")))
    return rows.select("post_id", "id", "company_name", "file_name").join(
        decided.select(F.col("id").cast("bigint").alias("id"), F.lit(True).alias("matched"), "score", "grade",
                       "interest_rate_pct", "loan_to_value_pct", "term_months", "classify_borrower"), "id", "left"
    ).select("post_id", "id", "company_name", "file_name", F.coalesce("matched", F.lit(False)).alias("matched"), "score",
             "grade", "interest_rate_pct", "loan_to_value_pct", "term_months", "classify_borrower")


def factsheet_refresh_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run intake, extraction, matching and scoring once, and replace the factsheet of every application, old and new.

    ``source`` and ``source_id`` name the post or the stored application behind
    each row.  Each step sees what the ones before it and earlier runs added.
    """
    accepted = application_intake(spark, data_dir)
    parsed = extracted_with_posts(spark, data_dir, "scheduled_extraction")
    sheets = common.rule_factsheet_rows(common.identity(spark, data_dir).unionByName(identity_transform(accepted)), parsed)
    posts = accepted.select(F.col("id").cast("string").alias("id"), "post_id")
    rows = sheets.join(posts, "id", "left").select(
        F.when(F.col("post_id").isNull(), "table").otherwise("post").alias("source"),
        F.coalesce("post_id", F.col("id").cast("bigint")).alias("source_id"), *sheets.columns)
    return common.table_store(spark).replace("factsheet_current", rows)
