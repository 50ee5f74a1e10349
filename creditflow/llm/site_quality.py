"""Judge documents by their own text and by the sites and sections they come from.

A document's evidence is a sum of log odds over simple measures of its text.
Sites and their sections get quality rates from all their documents, and each
rate is drawn towards the level above it: a section towards its site, a site
towards the whole corpus.  The fewer documents it has, the further it is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.session import ensure_checkpoint_dir

BINS = 20


def text_measures(text: Column) -> dict[str, Column]:
    """Measures of a text between 0 and 1: symbols, capitals, repeated words and word length."""
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    return {"symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))) * 4 / size,
            "capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))) / size,
            "variety": F.size(F.array_distinct(words)) / F.size(words),
            "word_length": F.length(text) / F.size(words) / 20}


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", strength: float = 20.0) -> DataFrame:
    """(doc_id, site, section, evidence, score, kept) of every document.

    ``labels`` (doc_id, quality 0 or 1) need not cover all documents.
    ``strength`` is how many documents the level above counts for.  ``score``
    is the probability of good quality; ``kept`` is true from one half on.  A
    null text counts as empty, and null sites or sections form groups of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measures = text_measures(F.coalesce("text", F.lit("")))
    binned = docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                         F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"),
                         *[F.least(F.floor(m * BINS), F.lit(BINS - 1)).cast("int").alias(k) for k, m in measures.items()]).checkpoint()

    known = binned.join(labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id")
    pairs = F.array(*[F.struct(F.lit(k).alias("measure"), F.col(k).alias("bin")) for k in measures])
    counts = known.select("quality", F.inline(pairs)).groupBy("measure", "bin").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect()  # BINS rows a measure at most
    good, bad = (sum(r[c] for r in counts if r["measure"] == "symbols") for c in ("good", "bad"))
    evidence = F.lit(0.0)
    for name in measures:
        odds = {r["bin"]: (r["good"] + 0.5) / (good + 1) / ((r["bad"] + 0.5) / (bad + 1)) for r in counts if r["measure"] == name}
        for number, value in odds.items():
            evidence = evidence + F.when(F.col(name) == number, F.log(F.lit(value))).otherwise(0.0)
    overall = (good + 1) / (good + bad + 2)
    prior = F.log(F.lit(overall / (1 - overall)))
    rows = binned.select("doc_id", "site", "section", evidence.alias("evidence")).withColumn(
        "own", 1 / (1 + F.exp(-(F.col("evidence") + prior))))

    sections = rows.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("good"))
    sites = sections.groupBy("site").agg(((F.sum("good") + strength * overall) / (F.sum("n") + strength)).alias("site_rate"))
    rates = sections.join(sites, "site").select(
        "site", "section", ((F.col("good") + strength * F.col("site_rate")) / (F.col("n") + strength)).alias("rate")).checkpoint()
    rates = rates.select(F.concat("site", F.lit("")).alias("site"), F.concat("section", F.lit("")).alias("section"), "rate")
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("rate")))))
    return rows.join(rates, ["site", "section"]).select("doc_id", "site", "section", "evidence", score.alias("score"), (score >= 0.5).alias("kept"))
