"""Quality rules for documents: repetition, length, and how much a text is like trusted ones.

Words, marks and their pairs are hashed into buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each bucket a
log-likelihood ratio; a document's score is the mean over its features. Documents
that score lower than almost all trusted ones are rejected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import text_function
from keyfeed.workspace import checkpointed, ship_package

BUCKETS = 1 << 16
#: Features of the corpus that count as trusted beforehand, so that rare ones say little.
SMOOTHING = 10 * BUCKETS
WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"
_TOKENS = re.compile(r"\w+|[^\w\s]+")


class TrustModel(NamedTuple):
    """The log-likelihood ratio of each bucket, and the least score of a document that is kept."""

    ratios: np.ndarray
    least: float


class _Hashes(dict):
    """CRC-32 of tokens; those seen first are remembered, up to a bound."""

    def __missing__(self, token: str) -> int:
        value = zlib.crc32(token.encode())
        if len(self) < 500_000:
            self[token] = value
        return value


_hashes = _Hashes()


def features(text: str) -> np.ndarray:
    """Buckets of the tokens and token pairs of a text."""
    tokens = _TOKENS.findall(text)
    single = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (single[:-1] * np.uint64(0x9E3779B1) + single[1:]) >> np.uint64(7)
    return np.concatenate([single, pairs]).astype(np.int64) & (BUCKETS - 1)


def score(text: str, ratios: np.ndarray) -> float:
    """The mean log-likelihood ratio of a text's features; 0 for a text without any."""
    found = features(text)
    return float(ratios[found].mean()) if len(found) else 0.0


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + each[i : i + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def measure(text: str) -> tuple[int, int, int, int, int, bool]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, and whether these fail the text.

    Words stand between ASCII white space. A line counts as repeated if it has a
    word and equals an earlier line. A text fails with fewer than 20 words, or with
    more than 30 % of them in repeated windows.
    """
    data = text.encode()
    words = data.split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(_SPACE):
            repeated_lines += line in seen
            seen.add(line)
    repeated = _repeated_words(words)
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    chars = len(text) - sum(map(text.count, _SPACE))
    return len(words), chars, symbols, repeated_lines, repeated, len(words) < 20 or 100 * repeated > 30 * len(words)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, use in zip(batch["text"].to_pylist(), batch["use"].to_pylist(), strict=True):
            found = np.bincount(features(text or ""), minlength=BUCKETS)
            counts[0] += found
            if use == "fit":
                counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], names=["bucket", "corpus", "trusted"])


def fit_trust(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tail: float = 0.005,
    broadcast_bytes: int = 200 << 20,
) -> TrustModel:
    """Learns what sets trusted documents apart from the corpus.

    ``trusted`` holds ids of trusted documents. Half of these give the trusted multinomial,
    the other half the least score: half as far again below their median as the
    score that all but the share ``tail`` of them reach, so that good documents stay.
    Their ids are broadcast if they take at most ``broadcast_bytes``; beyond that, ids and
    texts are shuffled, which gives the same model.
    The corpus multinomial covers all documents. Without trusted documents every
    document scores 0 and is kept.
    """
    ship_package(docs.sparkSession)
    half = F.when(F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(2)) == 0, "fit").otherwise("check")
    chosen = checkpointed(trusted.select(id_col).dropna().distinct().withColumn("use", half))
    size = F.sum(F.octet_length(F.col(id_col).cast("string")) + 48)
    if (chosen.agg(size).first()[0] or 0) <= broadcast_bytes:
        chosen = F.broadcast(chosen)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    marked = texts.join(chosen, id_col, "left").select("text", "use")
    counted = marked.mapInArrow(_count_features, "bucket bigint, corpus bigint, trusted bigint")
    totals = counted.groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect()  # at most BUCKETS rows
    corpus, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, m in totals:
        corpus[bucket] += n
        good[bucket] += m
    if good.sum() == BUCKETS:
        return TrustModel(np.zeros(BUCKETS, np.float32), -np.inf)
    share = corpus / corpus.sum()
    good = (good - 1 + SMOOTHING * share) / (good.sum() - BUCKETS + SMOOTHING)
    ratios = np.log(good / share).astype(np.float32)
    scored = text_function(lambda texts: ((score(t, ratios),) for t in texts), "score double")
    check = texts.join(chosen, id_col).where("use = 'check'").select(scored("text")["score"].alias("score"))
    quantiles = check.agg(F.percentile_approx("score", [0.5, tail], 10_000)).first()[0]
    if quantiles is None:
        return TrustModel(ratios, -np.inf)
    middle, low = quantiles
    return TrustModel(ratios, middle - 1.5 * (middle - low))


_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, trust double"
)


def judged(model: TrustModel):
    """A column function from text to its measures, ``kept`` and its ``trust`` score."""

    def rows(texts: Sequence[str]) -> Iterable[tuple]:
        for text in texts:
            *measures, failed = measure(text)
            trust = score(text, model.ratios)
            yield *measures, failed, not failed and trust >= model.least, trust

    return text_function(rows, _COLUMNS)


def apply_rules(docs: DataFrame, model: TrustModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every document, one row per input row; NULL text has no words and fails."""
    return docs.select(F.col(id_col), judged(model)(text_col).alias("_q")).select(id_col, "_q.*")
