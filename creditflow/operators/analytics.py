"""Portfolio and intake analytics over applications, rule decisions and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from creditflow.functions.text import http_time_utc, industry_key, ledger_time_utc, month_text
from creditflow.operators.documents import LEDGER_COLUMNS, PROCESSED


def grade_mix_by_industry(decided: DataFrame) -> DataFrame:
    """Matched applicants and requested amounts per (industry, grade)."""
    return (decided.groupBy(industry_key(F.col("industry")).alias("industry_key"), "grade")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.sum("loan_amount_numeric").cast("decimal(38,0)").alias("requested_total")))


def loan_exposure_by_grade(decided: DataFrame) -> DataFrame:
    """Requested totals and offered terms per risk grade, NULL grade included."""
    amount = F.col("loan_amount_numeric")
    return (decided.groupBy("grade")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count(amount).alias("readable_amounts"),
                 F.sum(amount).cast("decimal(38,0)").alias("requested_total"),
                 F.max("interest_rate_pct").alias("interest_rate_pct"),
                 F.max("term_months").alias("term_months")))


def score_by_employee_band(decided: DataFrame) -> DataFrame:
    """Mean rule score and good-borrower share per company size band."""
    n = F.col("num_employees")
    band = (F.when(n.isNull() | (n < 1), F.lit("unknown"))
            .when(n < 10, F.lit("1-9")).when(n < 50, F.lit("10-49")).when(n < 250, F.lit("50-249"))
            .otherwise(F.lit("250+")))
    return (decided.where(F.col("score").isNotNull())
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.avg(F.col("score").cast("double")).alias("mean_score"),
                 F.avg(F.when(F.col("classify_borrower") == "Good Borrower", 1.0).otherwise(0.0)).alias("good_share")))


def score_quantiles_by_industry(decided: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the rule score per industry (``percentile_approx``, mergeable sketches)."""
    return (decided.where(F.col("score").isNotNull())
            .groupBy(industry_key(F.col("industry")).alias("industry_key"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("industry_key", "applicants",
                    F.col("q")[0].cast("double").alias("q25"),
                    F.col("q")[1].cast("double").alias("q50"),
                    F.col("q")[2].cast("double").alias("q75")))


def monthly_intake_funnel(decided: DataFrame) -> DataFrame:
    """Applications per month through file attached, matched, scored, eligible and good-borrower stages.

    ``decided`` holds every application with its decision columns (NULL when unmatched).
    """
    return (decided.groupBy(month_text(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count("file_hash").alias("with_file"),
                 F.count("file_name").alias("matched"),
                 F.count("score").alias("scored"),
                 F.count(F.when(F.col("grade").isin("A", "B", "C", "D"), 1)).alias("eligible"),
                 F.count(F.when(F.col("classify_borrower") == "Good Borrower", 1)).alias("good_borrowers")))


def company_application_history(decided: DataFrame) -> DataFrame:
    """Per company: applications, distinct statements, first and last time, newest id and its grade."""
    per_company = decided.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("file_hash").alias("distinct_statements"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max(F.struct(F.col("id").cast("bigint").alias("n"), F.col("grade"))).alias("latest"))
    return per_company.select(
        "company_name", "applications", "distinct_statements", "first_created", "last_created",
        F.col("latest.n").alias("latest_id"), F.col("latest.grade").alias("latest_grade"))


def top_applicant_companies(applications: DataFrame, top: int = 10) -> DataFrame:
    """The companies with most applications and their share of all applications (a top-k report)."""
    total = applications.select(F.count(F.lit(1))).scalar()
    counts = (applications.where(F.col("company_name").isNotNull())
              .groupBy("company_name").agg(F.count(F.lit(1)).alias("applications")))
    ranked = counts.orderBy(F.col("applications").desc(), F.col("company_name").asc()).limit(top)
    ordered = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("applications").desc(), F.col("company_name").asc())))
    return ordered.select(
        F.col("rank").cast("int"), "company_name", "applications",
        (F.col("applications") / total).cast("double").alias("share"))


def extraction_latency_quantiles(ledger: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate p50/p90/p99 delay from upload to successful extraction, per month of extraction."""
    rows = ledger.select(*LEDGER_COLUMNS).distinct().where(F.col("processing_status") == PROCESSED)
    processed = ledger_time_utc(F.col("processed_at"))
    uploaded = http_time_utc(F.col("last_modified"))
    delays = rows.select(
        month_text(processed).alias("month"),
        (F.timestamp_diff("MICROSECOND", uploaded, processed) / F.lit(1_000_000.0)).alias("delay"))
    return (delays.groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("month", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_companies_monthly(applications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Applications per month and an HyperLogLog++ estimate of distinct applying companies."""
    return (applications.groupBy(month_text(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.approx_count_distinct("company_name", rsd).cast("double").alias("approx_companies")))
