"""Statements that repeat the figures of another statement under different bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.scorecard import FIGURES
from creditflow.operators.matching import join_by_key
from creditflow.operators.scoring import statement_line_items


def altered_statement_reuse(files: DataFrame, min_equal: int = 10) -> DataFrame:
    """Contents that share at least ``min_equal`` figures with another content, and their closest match.

    Two statements share k figures exactly when they agree on some choice of k
    labels.  So each content gets one key per choice of ``min_equal`` or more
    labels that it has figures for, and an aggregate finds the least hashes of
    each key.  The work grows with the contents, not with their pairs, however
    many are alike.  Contents that are not valid UTF-8 are left out.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    readable = files.select("name", F.sha2("content", 256).alias("content_hash"), text.alias("extracted_layout"))
    figures = statement_line_items(readable.where("extracted_layout IS NOT NULL"), keep=("name",), key="content_hash")
    contents = figures.groupBy("content_hash").agg(
        F.array_sort(F.collect_list("name")).alias("file_names"),
        F.first(F.array(*[F.col(c).cast("string") for c in FIGURES])).alias("figures"))

    choices = F.array(*[F.lit(m) for m in range(1 << len(FIGURES)) if m.bit_count() >= min_equal])
    chosen = F.transform("figures", lambda figure, i: F.when(F.getbit(F.col("choice"), i) == 1, figure))
    keys = (contents.select("content_hash", "figures", F.explode(choices).alias("choice"))
            .select("content_hash", F.bit_count("choice").alias("equal"), "choice",
                    F.array_compact(chosen).alias("shared"))
            .where(F.size("shared") == F.col("equal"))
            .select("content_hash", "equal", F.md5(F.concat_ws(",", F.col("choice").cast("string"), "shared")).alias("key")))
    repeated = keys.groupBy("key").agg(F.min("content_hash").alias("least"), F.max("content_hash").alias("greatest"))
    others = join_by_key(keys, repeated.where("least < greatest").select("key", "least"), "key", spread="content_hash"
                         ).where("content_hash <> least")
    of_least = others.groupBy("key", "least", "equal").agg(F.min("content_hash").alias("match_hash"))
    matches = others.select("content_hash", "equal", F.col("least").alias("match_hash")).unionByName(
        of_least.select(F.col("least").alias("content_hash"), "equal", "match_hash"))
    best = matches.groupBy("content_hash").agg(F.min(F.struct((-F.col("equal")).alias("e"), "match_hash")).alias("m"))
    return best.join(contents, "content_hash").select(
        "content_hash", "file_names", "m.match_hash", (-F.col("m.e")).cast("int").alias("equal_figures"))
