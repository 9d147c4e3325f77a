"""From raw documents to packed training sequences.

Documents that are toxic or of poor quality go, one of each group of
near-duplicates stays, personal data is masked, and what is left is packed into
token sequences. Every stage but the last returns the columns of the documents it
was given. Each stage's result is written to the shared folder of the session and
read again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm import packing, pii, quality, queries, simhash, toxicity
from keyfeed.workspace import new_job_dir, sub


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier calls clean."""
    net = queries.toxicity_model(spark, sf_dir, docs)
    return docs.where(toxicity.toxicity(net)("text")["score"] < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = queries.trust_model(spark, sf_dir, docs)
    return docs.where(quality.judged(model)("text")["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked; ``n_chars``, where they have it, is brought up to date."""
    masked = docs.withColumn("text", pii.masked("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the ``documents`` under a folder through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_job_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        written = sub(folder, f"{number}_{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
