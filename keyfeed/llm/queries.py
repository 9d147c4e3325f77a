"""The corpus operators applied to the tables under a folder.

Each function takes the session and the folder that holds ``documents``,
``pages`` and ``labels`` as Parquet, and covers the whole table. Vocabulary files
are those in the folder named by the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm import (
    byte_bpe,
    fill_in_middle,
    html_wrappers,
    language_model,
    lz_fingerprint,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from keyfeed.llm.byte_vocabulary import SPLIT_PATTERN
from keyfeed.sources.tables import read_table
from keyfeed.workspace import new_job_dir


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), 2048)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    return byte_bpe.round_trip(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), 512)


def edited_text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited copy and the next document."""
    return lz_fingerprint.edit_resistance(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, max_distance=2)


def trust_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.TrustModel:
    """What sets the documents labelled as good apart from all of ``docs``."""
    return quality.fit_trust(docs, read_table(spark, root, "labels").where("quality = 1"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = read_table(spark, root, "documents")
    return quality.apply_rules(docs, trust_model(spark, root, docs))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data by kind and place."""
    return pii.find_personal_data(read_table(spark, root, "documents"))


def _held_out(part: int = 0) -> Column:
    """One of five parts of the documents, chosen by id, that a model doesn't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == part


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.TextNet:
    """A toxicity classifier trained on the labels of ``docs``, held-out documents left aside."""
    return toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, and whether it was held out from training."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, root, docs))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.archive_and_verify(read_table(spark, root, "pages"), new_job_dir(spark, "archives"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return html_wrappers.extract_articles(read_table(spark, root, "pages"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood under a language model of the corpus, and whether it was held out from that."""
    docs = read_table(spark, root, "documents")
    unseen = F.coalesce(_held_out(1), F.lit(False))
    model = language_model.fit_language_model(docs.where(~unseen), new_job_dir(spark, "language_model"))
    return language_model.score_texts(docs, model, "doc_id", "text", unseen.alias("held_out"))


def middles_to_fill_in(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored: digests of both."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    texts = {"output_sha256": F.col("output"), "restored_sha256": fill_in_middle.restored("output", "form")}
    return moved.withColumns({name: F.sha2(text, 256) for name, text in texts.items()}).drop("output")
