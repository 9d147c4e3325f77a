"""The language model against counts made in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, no_documents, odd_documents, sentence
from pyspark.sql import functions as F

from keyfeed.llm import language_model as lm

TEXTS = [sentence(i, 30 + i) for i in range(40)] + [sentence(1), sentence(1), None, "", "The THE the"]


def tokens_of(text: str | None) -> list:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.encode().split(), None]


class PlainModel:
    """Interpolated Kneser-Ney with a discount for counts of one, two and more, on dictionaries."""

    def __init__(self, texts) -> None:
        self.single, self.pairs = Counter(), Counter()
        for text in texts:
            tokens = tokens_of(text)
            self.single.update(tokens)
            self.pairs.update(zip([None, *tokens], tokens))
        self.follows = Counter(word for _, word in self.pairs)
        self.pair_discount, self.word_discount = self.discount(self.pairs), self.discount(self.follows)

    @staticmethod
    def discount(counts) -> list[float]:
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.5, 0.5]
        share = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3))]

    def alone(self, word) -> float:
        left = sum(self.word_discount[min(n, 3)] for n in self.follows.values())
        n = self.follows[word]
        return (n - self.word_discount[min(n, 3)] + left / (len(self.single) + 1)) / len(self.pairs)

    def chance(self, before, word) -> float:
        after = {w: n for (v, w), n in self.pairs.items() if v == before}
        if not after:
            return self.alone(word)
        left, n = sum(self.pair_discount[min(n, 3)] for n in after.values()), after.get(word, 0)
        return (n - self.pair_discount[min(n, 3)] + left * self.alone(word)) / sum(after.values())


@pytest.mark.parametrize("range_bytes", [1 << 20, 700])
def test_scores_equal_a_plain_model(spark, scratch, monkeypatch, range_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    model = lm.fit_language_model(docs, scratch, range_bytes=range_bytes)
    assert model.shards > 1 or range_bytes > 700
    plain = PlainModel(TEXTS)
    total, kinds = sum(plain.single.values()), len(plain.single)
    new = [*TEXTS[:3], "unseen words the river", "the unseen", None, "É é"]
    asked = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    for row in lm.score_texts(asked, model).collect():
        tokens = tokens_of(new[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(t in plain.single for t in tokens)
        single = sum(math.log10((plain.single[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        score = sum(math.log10(plain.chance(v, w)) for v, w in zip([None, *tokens], tokens))
        assert math.isclose(row["base_score"], single, rel_tol=1e-9)
        assert math.isclose(row["score"], score, rel_tol=1e-9)


def test_chances_of_all_words_add_up_to_one(spark, scratch):
    model = lm.fit_language_model(spark.createDataFrame([(t,) for t in TEXTS], "text string"), scratch)
    words = sorted({w for t in TEXTS for w in tokens_of(t) if w})
    for before in ("the", "river", "neverseen"):
        # The last two stand for the end of a text and for all unseen words.
        texts = [f"{before} {w.decode()}" for w in words] + [before, f"{before} unknown"]
        tokens, starts = lm.token_hashes(texts)
        assert abs(model.token_scores(tokens)[1][starts + 1].sum() - 1) < 1e-9


def test_word_hashes_of_long_and_odd_texts(monkeypatch):
    texts = [t or "" for t in ODD_TEXTS] + ["a b a", "x" * 500 + " b " + "x" * 500]
    whole, starts = lm.token_hashes(texts)
    monkeypatch.setattr(lm, "_PIECE", 7)
    lm._powers.cache_clear()
    pieces, same = lm.token_hashes(texts)
    assert np.array_equal(whole, pieces) and np.array_equal(starts, same)
    counts = [len(t.encode().split()) + 1 for t in texts]
    assert np.diff(starts, append=len(whole)).tolist() == counts
    assert len(set(whole.tolist())) == len({w for t in texts for w in tokens_of(t)})


def test_odd_and_missing_documents(spark, scratch):
    docs = odd_documents(spark)
    model = lm.fit_language_model(docs, scratch)
    scored = lm.score_texts(docs, model, "doc_id", "text", F.lit(True).alias("mine"))
    assert scored.count() == docs.count() and scored.where("score > 0 OR isnan(score)").count() == 0
    empty = lm.fit_language_model(no_documents(spark), scratch)
    assert {r["score"] for r in lm.score_texts(docs, empty).collect()} == {0.0}
    assert lm.score_texts(no_documents(spark), model).count() == 0


def test_held_out_texts_are_likelier_than_by_single_counts(spark, scratch):
    texts = [(i, sentence(i % 49, 60)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = lm.fit_language_model(docs.where("doc_id % 5 != 1"), scratch)
    sums = lm.score_texts(docs.where("doc_id % 5 = 1"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.8 * sums[1]
