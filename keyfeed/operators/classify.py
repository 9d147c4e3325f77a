"""Hazard class from recall text, with Spark ML.

Training rows are recalls whose class is one of the known classes (compared
after trimming and case folding, so ``' CLASS II'`` teaches class II).
Reason and description are tokenized into words, hashed into a fixed-size
term vector (no vocabulary to collect), weighted by IDF and fed to a
multinomial logistic regression. Fitting is distributed (tree aggregation
of gradients); the model is a fixed-size coefficient matrix, so nothing
grows with the data on the driver. Recalls whose class is missing, blank,
pending or any other text get a predicted class and its probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = ("Class I", "Class II", "Class III")


def _known_class(c) -> "F.Column":
    folded = F.upper(F.trim(F.col(c)))
    out = None
    for i, name in enumerate(CLASSES):
        cond = folded == name.upper()
        out = F.when(cond, F.lit(float(i))) if out is None else out.when(cond, F.lit(float(i)))
    return out


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "__text", F.concat_ws(" ", F.coalesce("reason_for_recall", F.lit("")), F.coalesce("product_description", F.lit("")))
    )


def pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="__text", outputCol="__words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
            StopWordsRemover(inputCol="__words", outputCol="__terms"),
            HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=num_features),
            IDF(inputCol="__tf", outputCol="__features", minDocFreq=2),
            LogisticRegression(featuresCol="__features", labelCol="__label", family="multinomial", maxIter=50, regParam=0.01),
        ]
    )


def labelled(df: DataFrame, col: str = "classification") -> DataFrame:
    return _text(df).withColumn("__label", _known_class(col)).where(F.col("__label").isNotNull())


def unlabelled(df: DataFrame, col: str = "classification") -> DataFrame:
    return _text(df).where(_known_class(col).isNull())


def fit(df: DataFrame, col: str = "classification"):
    return pipeline().fit(labelled(df, col))


def predict(model, df: DataFrame, key: str = "recall_number", col: str = "classification") -> DataFrame:
    """Per row: key, stored class, predicted class and the model's probability for it."""
    scored = model.transform(df)
    names = F.array(*[F.lit(c) for c in CLASSES])
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    return scored.select(
        key,
        col,
        F.element_at(names, idx + 1).alias("predicted_class"),
        F.element_at(probs, idx + 1).alias("probability"),
    )


def classify_missing(df: DataFrame, key: str = "recall_number", col: str = "classification") -> DataFrame:
    """Train on classified rows and predict the class of the others."""
    model = fit(df, col)
    return predict(model, unlabelled(df, col), key, col)


def holdout_accuracy(df: DataFrame, fraction: float = 0.2, seed: int = 7, col: str = "classification") -> float:
    """Accuracy on a random held-out share of the classified rows."""
    rows = labelled(df, col)
    train, test = rows.randomSplit([1 - fraction, fraction], seed)
    model = pipeline().fit(train)
    scored = model.transform(test)
    return scored.agg(F.avg((F.col("prediction") == F.col("__label")).cast("double"))).first()[0]
