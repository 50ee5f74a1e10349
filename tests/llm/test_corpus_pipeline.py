"""The corpus pipeline on made-up documents: each stage's decisions show in the final table."""

from __future__ import annotations

import random

import corpus_pipeline
from creditflow.llm import bpe
from creditflow.llm.queries import tokenizer_path
from tests.llm.samples import documents, sentence


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = {i: sentence(rng, 120, 900) for i in range(400)}
    toxic = {}
    for i in range(1000, 1200):
        words = sentence(rng, 120, 900).split()
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "blargwit", "snivelgrub"]))  # made-up insults
        toxic[i] = " ".join(words)
    item, passage = sentence(rng, 20, 900), sentence(rng, 50, 900)
    rows = [*prose.items(), *toxic.items(), (5000, prose[7]), (5001, f"{prose[8]} {item}"), (5002, f"{sentence(rng, 90, 900)} {passage}"),
            (5003, f"{passage} {sentence(rng, 90, 900)}"), (5004, None), (5005, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in prose] + [(i, 1) for i in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(set(prose) - set(got)) <= 4
    assert not {5000, 5001, 5005} & set(got)
    assert len(set(toxic) & set(got)) <= 2
    assert got[5002] < got[0] and got[5003] < got[0] and got[5004] == 0


def test_rows_with_missing_or_repeated_ids_count_one_by_one(spark, tmp_path):
    rng = random.Random(10)
    new = lambda n=60: sentence(rng, n, 5000)
    insults = ["zorgface", "blargwit", "snivelgrub"]  # made-up insults
    rude = lambda: " ".join(w if i % 8 else rng.choice(insults) for i, w in enumerate(new(120).split()))
    alone, twice, copied, unnamed, item, passage = new(61), new(62), new(63), new(64), new(20), new(50)
    rows = [(None, alone), (1, twice), (1, twice), (2, copied), (None, copied), (None, unnamed), (None, unnamed),
            (3, new(65)), (3, new(66)), (None, f"{new(67)} {item}"), (None, rude()),
            (4, f"{new(40)} {passage}"), (4, f"{new(41)} {passage}"), (None, f"{passage} {new(42)}")]
    clean = [(i, new(120)) for i in range(100, 200)]
    toxic = [(i, rude()) for i in range(200, 300)]
    documents(spark, [*rows, *clean, *toxic]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id is null or doc_id < 100").select("doc_id", "ids")
    got = sorted((r["doc_id"] or 0, len(r["text"].split())) for r in bpe.decode_documents(ids, tokenizer_path()).collect())
    assert got == [(0, 42), (0, 61), (0, 64), (1, 62), (2, 63), (3, 65), (3, 66), (4, 40), (4, 41)]
