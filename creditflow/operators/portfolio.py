"""Lending reports: who to fund first, whom applicants depend on, and how companies develop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_name(name: Column) -> Column:
    """A company name without outer white space, with single inner spaces, in lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def funding_queue(companies: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Eligible companies by score, then application id, with a running total of the money they request.

    No task sees the whole queue: it is cut into blocks of one score and
    ``block_size`` ids, a running sum over one small row per block gives each
    block's start, and companies are numbered inside their block.
    """
    eligible = companies.where(F.col("grade").isin("A", "B", "C", "D") & (F.col("requested") > 0)).withColumn(
        "_n", F.col("id").cast("bigint")).withColumn("_block", F.floor(F.col("_n") / F.lit(block_size)))
    earlier = Window.orderBy(F.desc("score"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = eligible.groupBy("score", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("requested").alias("_money")).select(
        "score", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_money").over(earlier), F.lit(0)).alias("_money_before"))
    inside = Window.partitionBy("score", "_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    return (eligible.withColumn("_row", F.count(F.lit(1)).over(inside))
            .withColumn("_money", F.sum("requested").over(inside))
            .join(starts, ["score", "_block"])
            .select((F.col("_rows_before") + F.col("_row")).alias("position"), "company_name", "id", "score", "grade",
                    "requested", (F.col("_money_before") + F.col("_money")).cast("decimal(38,0)")
                    .alias("requested_so_far")))


def key_customer_exposure(identity: DataFrame) -> DataFrame:
    """Per party named as key customer or supplier: applications, companies and money that depend on it."""
    parties = F.array_distinct(F.transform(F.split("key_customers", ";"), clean_name))
    named = identity.select(F.nullif(clean_name(F.col("company_name")), F.lit("")).alias("company"),
                            "loan_amount_numeric", F.explode(parties).alias("party")).where("party <> ''")
    applicants = identity.select(clean_name(F.col("company_name")).alias("party")).distinct().withColumn(
        "_applied", F.lit(True))
    exposure = named.groupBy("party").agg(
        F.count(F.lit(1)).alias("applications"), F.countDistinct("company").alias("companies"),
        F.sum("loan_amount_numeric").alias("requested_total"))
    return exposure.join(applicants, "party", "left").select(
        "party", "applications", "companies", "requested_total",
        F.coalesce("_applied", F.lit(False)).alias("is_applicant"))


def fiscal_year(text: Column) -> Column:
    """The year after the first ``FY`` or ``tahun buku `` that four digits follow; NULL when there is none."""
    return F.nullif(F.regexp_extract(text, r"(?:FY|tahun buku )([0-9]{4})", 1), F.lit("")).cast("int")


def company_financial_trend(statements: DataFrame) -> DataFrame:
    """Revenue and net income per company and fiscal year, with the change from the year before.

    When several applications state the same year, the one with the greatest id counts.
    """
    dated = statements.where(F.col("company_name").isNotNull() & F.col("fiscal_year").isNotNull())
    newest = dated.groupBy("company_name", "fiscal_year").agg(
        F.max(F.struct(F.col("id").cast("bigint").alias("n"), "id", "revenue", "net_income")).alias("r")).select(
        "company_name", "fiscal_year", "r.id", "r.revenue", "r.net_income")
    year_before = Window.partitionBy("company_name").orderBy("fiscal_year").rangeBetween(-1, -1)
    old_revenue, old_income = F.first("revenue").over(year_before), F.first("net_income").over(year_before)
    return (newest.withColumn("_revenue", old_revenue).withColumn("_income", old_income).select(
        "company_name", "fiscal_year", "id", "revenue", "net_income",
        F.when(F.col("_revenue") > 0, F.try_subtract("revenue", "_revenue").cast("double")
               / F.col("_revenue").cast("double")).alias("revenue_growth"),
        F.try_subtract("net_income", "_income").cast("decimal(38,0)").alias("net_income_change")))
