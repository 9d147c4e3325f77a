"""The pipeline's stages on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
import pytest
from corpus_rows import sentence


@pytest.fixture()
def folder(spark, scratch):
    rows = [(i, sentence(i, 60), "en", "s", 0) for i in range(300)]
    rows += [(300 + i, sentence(i, 60), "en", "s", 0) for i in range(10)]  # copies
    rows += [(400 + i, sentence(i, 50) + " grumblor grumblor snarkolt", "en", "s", 0) for i in range(60)]  # invented insults
    rows += [(500, "short", None, None, None), (501, None, None, None, None), (502, sentence(900, 60) + " me@mail.example", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "int(doc_id BETWEEN 400 AND 499) AS toxic").where("doc_id < 500")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '_')}")
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(range(300))
    assert len([i for i in left["toxicity"] if 400 <= i < 500]) <= 3
    assert len(clean & left["toxicity"].keys()) >= 290
    assert not {500, 501} & left["quality rules"].keys()
    assert not set(range(300, 310)) & left["near-duplicates"].keys()
    assert "[EMAIL]" in left["personal data"][502]


def test_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 200 and packed.agg({"length": "max"}).first()[0] <= 2048
