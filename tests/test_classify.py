"""The text classifier learns a class that the text determines, and never does worse than the prior."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyfeed.operators import classify


def test_learns_class_from_text(spark):
    # Made-up recalls whose reason wording decides the class, plus shared filler words.
    rnd = random.Random(5)
    cues = {"Class I": "listeria outbreak deaths", "Class II": "undeclared milk allergen", "Class III": "label typo font"}
    rows = []
    for i in range(3000):
        cls = rnd.choice(list(cues))
        filler = " ".join(rnd.choice(["product", "lot", "firm", "distributed", "retail"]) for _ in range(5))
        rows.append((f"F-{i}", cls, f"{filler} {cues[cls]}", "frozen pizza"))
    df = spark.createDataFrame(rows, "recall_number string, classification string, reason_for_recall string, product_description string")
    assert classify.holdout_accuracy(df) > 0.95


def test_holdout_accuracy_at_least_majority_share(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/recall_table.parquet")
    rows = classify.labelled(table)
    majority = rows.groupBy("__label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert classify.holdout_accuracy(table) >= majority - 0.02


def test_predicts_only_unclassified_rows(spark, data_dir):
    from keyfeed.plans.reports import classification_from_text

    out = classification_from_text(spark, f"{data_dir}/sf0.01")
    known = out.where(F.upper(F.trim("classification")).isin("CLASS I", "CLASS II", "CLASS III")).count()
    assert known == 0
    assert out.where(F.col("predicted_class").isNull()).count() == 0
