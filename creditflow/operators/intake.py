"""Intake of form posts: validation, fingerprinting, staged names, payloads and new application ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from creditflow.functions.text import STAGE_PREFIX, staged_file_name
from creditflow.operators.quality import FORM_FIELDS


def distinct_posts(submissions: DataFrame) -> DataFrame:
    """One row per post id: a redelivered post repeats the whole row, so any copy will do."""
    return submissions.dropDuplicates(["post_id"])


def with_fingerprint(posts: DataFrame) -> DataFrame:
    """Content hash and staged file name of every post (NULL hash when nothing was attached)."""
    file_hash = F.sha2(F.col("content"), 256)
    return (posts.withColumn("file_hash", file_hash)
            .withColumn("file_name", staged_file_name(F.coalesce(F.col("company_name"), F.lit("")), F.col("file_hash"))))


def reject_reason() -> F.Column:
    """The first reason a fingerprinted post would be rejected, NULL when it is accepted.

    A post without a company name stages as ``_<hash>.pdf``, a hidden name that
    file readers skip, so it is rejected with ``hidden_name``.
    """
    return (F.when(~F.coalesce(F.col("business_type").isin("CV", "PT"), F.lit(False)), F.lit("business_type"))
            .when(F.col("num_employees").isNull() | (F.col("num_employees") < 1), F.lit("num_employees"))
            .when(F.col("content").isNull(), F.lit("no_file"))
            .when(F.col("upload_name").isNull() | ~F.lower(F.col("upload_name")).endswith(".pdf"), F.lit("not_pdf"))
            .when(F.length(F.col("content")) == 0, F.lit("empty_file"))
            .when(F.col("file_name").rlike(r"^[_.]"), F.lit("hidden_name")))


def submission_validate(submissions: DataFrame) -> DataFrame:
    """Every distinct post with its first rejection reason (NULL when accepted)."""
    checked = with_fingerprint(distinct_posts(submissions)).withColumn("reject_reason", reject_reason())
    return checked.select("post_id", "reject_reason", F.col("reject_reason").isNull().alias("accepted"))


def form_payload() -> F.Column:
    """The eleven form fields as one JSON object, NULLs kept as ``null`` and dates as YYYY-MM-DD."""
    return F.to_json(F.struct(*[F.col(c) for c in FORM_FIELDS]), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def numbered(rows: DataFrame, base_id: F.Column, order_col: str = "post_id", buckets: int | None = None) -> DataFrame:
    """Give rows distinct, dense ids above ``base_id`` without a global sort.

    Rows are spread over hash buckets of ``order_col``; a tiny aggregate counts
    each bucket, a running sum over the bucket counts gives each bucket's
    offset, and rows are numbered inside their bucket in ``order_col`` order.
    The result depends only on the input rows and ``buckets`` (by default the
    session's shuffle width, so a bigger cluster numbers in more parallel
    buckets); the offsets table has exactly ``buckets`` rows, so broadcasting
    it is bounded by configuration, not by data.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order_col)), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(order_col)
    return (bucketed.withColumn("_rn", F.row_number().over(inside))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn("id", (base_id + F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def checked_posts(submissions: DataFrame) -> DataFrame:
    """Every distinct post with its fingerprint, staged file name and first rejection reason."""
    return with_fingerprint(distinct_posts(submissions)).withColumn("reject_reason", reject_reason())


def rejected_posts(checked: DataFrame) -> DataFrame:
    """The rejected ones of ``checked_posts`` with their reason, without the upload."""
    return checked.where(F.col("reject_reason").isNotNull()).drop("content")


def application_rows(checked: DataFrame, base: F.Column, now) -> DataFrame:
    """Application rows of the accepted ones of ``checked_posts``, keyed by post_id, with ids above ``base``.

    ``now`` is the run time written to ``created_at``.
    """
    return numbered(checked.where(F.col("reject_reason").isNull()), base).select(
        "post_id", "id", "company_name", F.lit(None).cast("string").alias("business_name"), "business_type",
        "industry", "incorporation_date", "business_address", "contact_info", "num_employees", "key_customers",
        "main_products", "loan_amount", "loan_purpose", form_payload().alias("raw_payload"),
        F.concat(F.lit(STAGE_PREFIX), F.col("file_name")).alias("financial_statement_path"),
        "file_hash", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
    )


def accepted_applications(submissions: DataFrame, existing_applications: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Split posts into (accepted application rows keyed by post_id, rejected posts with their reason).

    New ids continue above the greatest existing application id.
    """
    checked = checked_posts(submissions)
    base = F.coalesce(existing_applications.select(F.max("id")).scalar(), F.lit(0))
    return application_rows(checked, base, now), rejected_posts(checked)


def uploads_to_land(checked: DataFrame) -> DataFrame:
    """Uploads of the accepted ones of ``checked_posts``, one per staged file name (the latest post wins)."""
    accepted = checked.where(F.col("reject_reason").isNull())
    best = accepted.groupBy("file_name").agg(F.max(F.struct("post_id", "content")).alias("d"))
    return best.select("file_name", F.col("d.content").alias("content"))


def documents_to_land(submissions: DataFrame) -> DataFrame:
    """Accepted uploads, one per staged file name (the latest post wins when names repeat)."""
    return uploads_to_land(checked_posts(submissions))


def first_acceptances(rows: DataFrame) -> DataFrame:
    """One row per post: runs at the same time may both accept it, and the row with the smallest id counts."""
    rest = [c for c in rows.columns if c not in ("post_id", "id")]
    first = rows.groupBy("post_id").agg(F.min_by(F.struct("id", *rest), "id").alias("row"))
    return first.select("post_id", "row.*").select(*rows.columns)
