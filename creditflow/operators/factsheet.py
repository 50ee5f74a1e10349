"""Factsheet operators: rule-based factsheet rows, lookups, display formatting and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.replies import reply_score
from creditflow.functions.text import rupiah_text

FACTSHEET_COLUMNS = [
    "id", "file_name", "company_name", "key_customers", "main_products", "loan_request",
    "loan_purpose", "summary", "result", "score", "classify_borrower",
]
REPLY_COLUMNS = [
    "id", "company_name", "key_customers", "main_products", "loan_request", "loan_purpose",
    "summary", "result", "score", "classify_borrower", "refreshed_at",
]


def rule_summary() -> F.Column:
    """A short summary stating the grade and the eligibility conclusion (eligible unless grade F)."""
    eligible = F.when(F.col("grade") == "F", F.lit("not eligible")).otherwise(F.lit("eligible"))
    return F.when(F.col("score").isNotNull(), F.format_string(
        "Statement scored %d/100 on the six-area scorecard, risk grade %s: the company is %s for the requested loan.",
        F.col("score"), F.col("grade"), eligible))


def rule_result() -> F.Column:
    """The scored analysis: the six area points, the credit score line, grade and terms."""
    terms = F.when(F.col("grade") == "F", F.lit("Terms: rejected")).otherwise(F.format_string(
        "Terms: %d%% interest, %d%% loan-to-value, %d months",
        F.col("interest_rate_pct"), F.col("loan_to_value_pct"), F.col("term_months")))
    return F.when(F.col("score").isNotNull(), F.concat_ws(
        "\n",
        F.format_string("Profitability: %d/50 pts", F.col("profitability")),
        F.format_string("Liquidity: %d/40 pts", F.col("liquidity")),
        F.format_string("Solvency: %d/60 pts", F.col("solvency")),
        F.format_string("Cash Flow: %d/60 pts", F.col("cash_flow")),
        F.format_string("Growth: %d/55 pts", F.col("growth")),
        F.format_string("Efficiency: %d/100 pts", F.col("efficiency")),
        F.format_string("Credit Score: %d", F.col("score")),
        F.format_string("Risk Grade: %s", F.col("grade")),
        terms,
    ))


def rule_factsheet(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Factsheet rows from matched applications that carry their areas and rule decision, with the ``keep`` columns last."""
    return scored.select(
        "id", "file_name", "company_name", "key_customers", "main_products",
        F.col("loan_amount_numeric").alias("loan_request"), "loan_purpose",
        rule_summary().alias("summary"),
        rule_result().alias("result"),
        F.col("score").cast("decimal(5,2)").alias("score"),
        "classify_borrower", *keep,
    )


def latest_reply_per_id(replies: DataFrame) -> DataFrame:
    """Each id's factsheet row from its newest refresh (copies of one refresh are identical)."""
    cols = [c for c in replies.columns if c not in ("refreshed_at", "id")]
    best = replies.groupBy("id").agg(F.max(F.struct("refreshed_at", *cols)).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in ["refreshed_at", *cols]])


def _lookup_order() -> F.Column:
    return F.struct(F.col("id").try_cast("decimal(38,0)").alias("_n"), F.col("refreshed_at"), F.col("id").alias("_id"))


def factsheet_lookup(replies: DataFrame, company_name: str) -> DataFrame:
    """The factsheet a company sees: its row with the highest numeric id, then newest refresh; or nothing."""
    wanted = replies.where(F.col("company_name") == F.lit(company_name))
    return (wanted.withColumn("_order", _lookup_order())
            .orderBy(F.col("_order").desc())
            .limit(1)
            .select(*REPLY_COLUMNS))


def factsheet_latest_per_company(replies: DataFrame) -> DataFrame:
    """For every company with a factsheet, the single row its lookup would show."""
    rest = [c for c in REPLY_COLUMNS if c != "company_name"]
    best = (replies.where(F.col("company_name").isNotNull())
            .groupBy("company_name")
            .agg(F.max(F.struct(_lookup_order().alias("o"), *rest)).alias("r")))
    return best.select(*[F.col("company_name") if c == "company_name" else F.col(f"r.{c}").alias(c)
                         for c in REPLY_COLUMNS])


def factsheet_readiness(applications: DataFrame, replies: DataFrame) -> DataFrame:
    """Per applying company: application count, whether any factsheet exists, and its newest refresh."""
    apps = applications.groupBy("company_name").agg(F.count(F.lit(1)).alias("applications"))
    ready = (replies.where(F.col("company_name").isNotNull())
             .groupBy("company_name").agg(F.max("refreshed_at").alias("latest_refresh")))
    return apps.join(ready, "company_name", "left").select(
        "company_name", "applications", F.col("latest_refresh").isNotNull().alias("ready"), "latest_refresh")


def factsheet_report(replies: DataFrame) -> DataFrame:
    """Latest row per id as display text: ``Rp 150,000,000`` and real line breaks."""
    latest = latest_reply_per_id(replies)
    return latest.select(
        "id", "company_name",
        rupiah_text(F.col("loan_request")).alias("loan_request_text"),
        F.replace(F.col("summary"), F.lit("\\n"), F.lit("\n")).alias("summary_text"),
        F.replace(F.col("result"), F.lit("\\n"), F.lit("\n")).alias("result_text"),
        "score", "classify_borrower",
    )


def factsheet_upsert(existing_replies: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge rule factsheet rows into the existing factsheet by id; ids without an update are kept.

    The merge is a full outer join on ``id`` between the existing table (one
    row per id) and the updates (one row per id); rerunning it with the same
    updates returns the same table.
    """
    existing = latest_reply_per_id(existing_replies).select(
        "id", "file_name", "company_name", "key_customers", "main_products", "loan_request", "loan_purpose",
        "summary", "result", reply_score(F.col("score")).alias("score"), "classify_borrower")
    old = existing.select(F.col("id"), F.struct(*[F.col(c) for c in FACTSHEET_COLUMNS]).alias("old"))
    new = updates.select(F.col("id"), F.struct(*[F.col(c) for c in FACTSHEET_COLUMNS]).alias("new"))
    merged = old.join(new, "id", "full_outer")
    chosen = F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old"))
    return merged.select(chosen.alias("row"),
                         F.when(F.col("new").isNotNull(), F.lit("rules")).otherwise(F.lit("existing")).alias("source")
                         ).select(*[F.col(f"row.{c}").alias(c) for c in FACTSHEET_COLUMNS], "source")


def factsheet_rescore_candidates(joined: DataFrame, replies: DataFrame) -> DataFrame:
    """Matched applications whose newest factsheet is missing or names another document."""
    latest = latest_reply_per_id(replies).select("id", F.col("file_name").alias("previous_file_name"),
                                                 F.lit(True).alias("_has"))
    both = joined.select("id", "file_name").join(latest, "id", "left")
    reason = F.when(F.col("_has").isNull(), F.lit("missing")).when(
        ~F.col("previous_file_name").eqNullSafe(F.col("file_name")), F.lit("new_document"))
    return (both.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "file_name", "previous_file_name", "reason", F.lit(4).cast("int").alias("model_calls")))
