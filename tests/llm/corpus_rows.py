"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import os

WORDS = "the of and river stone paper window garden morning letter table yellow distant quiet market number".split()


def sentence(seed: int, n: int = 40) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + (str(seed) if i % 9 == 0 else "") for i in range(n))


#: NULL, empty, blank, one word, odd white space, special strings, other scripts, one very long text without spaces.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "word",
    "two  spaces\n\n and\ttabs \x1c end ",
    "an <|endoftext|> inside",
    "日本語 テキスト 😀 naïve",
    "z" * 30_000,
]


def odd_documents(spark):
    """Odd texts, repeated rows, a NULL id, and columns named like results."""
    rows = [(i, text, "x", 1.0, 7) for i, text in enumerate(ODD_TEXTS)]
    rows += [(20 + i, sentence(i), None, None, None) for i in range(6)]
    rows += [rows[3], (None, "no id here", "x", 0.0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double, length int")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
