"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed, whole and by their beginnings, into a table of vectors. Filters
of several widths slide over the word vectors of the whole text; the highest
response of each filter, wherever it is, decides. So one insult in a long text
counts as much as in a short one. The score at which a text is called toxic is
set by the language that its common words suggest.
"""

from __future__ import annotations

import pickle
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import text_function
from keyfeed.llm.word_pieces import blocks
from keyfeed.workspace import ship_package

ROWS, SIZE = 1 << 16, 16
WIDTHS, FILTERS = (1, 2, 3), 16
#: Lengths of the word beginnings that have vectors of their own.
BEGINNINGS = range(4, 9)
_PARTS = len(BEGINNINGS) + 1
#: A word, or a beginning of words, is learned if so many of the training texts have it. Others say nothing.
LEAST_TEXTS = 6
#: Empty rows between texts, so that no filter spans two of them.
_GAP = max(WIDTHS) - 1

#: Very common words, by which a text's language is guessed.
COMMON_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "that", "for"),
    "de": ("der", "die", "und", "das", "ist", "nicht", "von", "den"),
    "fr": ("le", "les", "et", "des", "est", "une", "pour", "dans"),
    "es": ("el", "los", "y", "que", "en", "una", "con", "por"),
}
LANGUAGES = (*COMMON_WORDS, "other")
_LANGUAGE_OF = {word: i for i, words in enumerate(COMMON_WORDS.values()) for word in words}


def _row(part: str) -> int:
    return zlib.crc32(part.encode()) % (ROWS - 1) + 1  # row 0 stays zero


class _Words(dict):
    """Numbers words as they come and knows the table rows and the language of each."""

    def __init__(self) -> None:
        super().__init__({"": 0})
        self._rows = array("i", bytes(4 * _PARTS))
        self._language = array("b", [-1])

    def __missing__(self, word: str) -> int:
        plain = word.lower().strip("\"'()[]{}.,;:!?#*$%&|<>-_/")
        if plain:
            self._rows.append(_row(plain))
            self._rows.extend([_row(f"{plain[:n]}-") if len(plain) > n else 0 for n in BEGINNINGS])
        else:
            self._rows.extend([0] * _PARTS)
        self._language.append(_LANGUAGE_OF.get(plain, -1))
        self[word] = number = len(self)
        return number

    def rows(self, start: int = 0) -> np.ndarray:
        """The table rows of each word from number ``start`` on."""
        return np.array(self._rows[start * _PARTS :]).reshape(-1, _PARTS)

    def languages(self) -> np.ndarray:
        return np.array(self._language)


class TextNet:
    """The network's weights, and its use on texts."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.02, (ROWS, SIZE)).astype(np.float32)
        self.table[0] = 0
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.level = np.zeros(1, np.float32)
        self.thresholds = np.zeros(len(LANGUAGES))

    def responses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Each filter at each word, by width; ``vectors`` ends with a gap, which has none."""
        n = len(vectors) - _GAP
        return [sum(vectors[k : n + k] @ part for k, part in enumerate(parts)) for parts in self.filters]

    def decide(self, highest: np.ndarray) -> np.ndarray:
        return np.maximum(highest + self.bias, 0) @ self.out + self.level

    def raw_scores(self, texts: Sequence[str], block_chars: int = 400_000) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and the number of its language in LANGUAGES."""
        words, scores, languages = _Words(), [], []
        vectors = np.zeros((0, SIZE), np.float32)
        for block in blocks(texts, block_chars):
            if len(words) > 300_000:
                words, vectors = _Words(), vectors[:0]
            numbers, starts = _numbered(block, words)
            if len(words) > len(vectors):
                vectors = np.concatenate([vectors, self.table[words.rows(len(vectors))].sum(1)])
            found = self.responses(vectors[numbers])
            gaps = (starts[1:, None] - np.arange(1, _GAP + 1)).ravel()
            for response in found:
                response[gaps] = -np.inf  # filters there would see the next text
            scores.append(self.decide(np.concatenate([np.maximum.reduceat(r, starts) for r in found], 1)))
            languages.append(_languages(words.languages()[numbers], starts))
        return np.concatenate(scores or [np.zeros(0)]), np.concatenate(languages or [np.zeros(0, int)])

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Scores from 0 to 1, with 0.5 at the threshold of the text's language."""
        raw, languages = self.raw_scores(texts)
        return 1 / (1 + np.exp(-np.clip(raw - self.thresholds[languages], -30, 30)))


def _numbered(texts: Iterable[str], words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each followed by a gap, and where the texts start."""
    numbers: list[int] = []
    starts = []
    for text in texts:
        starts.append(len(numbers))
        numbers += map(words.__getitem__, text.split() or ("",))
        numbers += (0,) * _GAP
    return np.array(numbers), np.array(starts)


def _languages(common: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = np.stack([np.add.reduceat(common == i, starts, dtype=np.int64) for i in range(len(COMMON_WORDS))], 1)
    return np.where(counts.max(1) > 0, counts.argmax(1), len(COMMON_WORDS))


def _train(net: TextNet, texts: Sequence[str], toxic: np.ndarray, epochs: int, batch: int = 64) -> None:
    """Fits all weights by AdaGrad on the log loss; both classes weigh the same."""
    words = _Words()
    each = [_numbered([text], words)[0] for text in texts]
    rows = words.rows()
    having = np.zeros(ROWS, np.int64)
    for numbers in each:
        having[np.unique(rows[numbers])] += 1
    net.table[having < LEAST_TEXTS] = 0
    rows = np.where(having[rows] < LEAST_TEXTS, 0, rows)
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-6), 0.5 / max(1 - toxic.mean(), 1e-6))
    random = np.random.default_rng(1)
    seen = {name: np.full_like(getattr(net, name), 1e-3) for name in ("table", "bias", "out", "level")}
    seen_filters = [np.full_like(f, 1e-3) for f in net.filters]

    def step(value: np.ndarray, past: np.ndarray, slope: np.ndarray, rate: float) -> None:
        past += slope * slope
        value -= rate * slope / np.sqrt(past)

    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            numbers = np.concatenate([each[i] for i in chosen])
            ends = np.cumsum([len(each[i]) for i in chosen])
            starts = ends - [len(each[i]) for i in chosen]
            vectors = net.table[rows[numbers]].sum(1)
            found = net.responses(vectors)
            peaks = [np.stack([r[a : b - _GAP].argmax(0) + a for a, b in zip(starts, ends, strict=True)]) for r in found]
            highest = np.concatenate([np.take_along_axis(r, p, 0) for r, p in zip(found, peaks, strict=True)], 1)
            error = (1 / (1 + np.exp(-np.clip(net.decide(highest), -30, 30))) - toxic[chosen]) * weight[chosen] / len(chosen)
            error = error.astype(np.float32)
            active = np.maximum(highest + net.bias, 0)
            back = error[:, None] * net.out * (active > 0)
            touched, slopes = [], []
            for i, (width, peak) in enumerate(zip(WIDTHS, peaks, strict=True)):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                slope = np.empty_like(net.filters[i])
                for k in range(width):
                    slope[k] = np.einsum("tf,tfs->sf", part, vectors[peak + k])
                    touched.append(numbers[peak + k].ravel())
                    slopes.append((part[:, :, None] * net.filters[i][k].T).reshape(-1, SIZE))
                step(net.filters[i], seen_filters[i], slope, rate)
            step(net.out, seen["out"], active.T @ error, rate)
            step(net.bias, seen["bias"], back.sum(0), rate)
            step(net.level, seen["level"], error.sum(keepdims=True), rate)
            of_rows = rows[np.concatenate(touched)]
            used, place = np.unique(of_rows, return_inverse=True)
            slope = np.zeros((len(used), SIZE), np.float32)
            np.add.at(slope, place.reshape(of_rows.shape), np.concatenate(slopes)[:, None, :])
            slope[used == 0] = 0
            past = seen["table"][used] + slope * slope
            seen["table"][used] = past
            net.table[used] -= rate * slope / np.sqrt(past)


def _threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score with the fewest errors above and below it, in the middle of its gap."""
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    return float(np.median((edges[best] + edges[best + 1]) / 2))


def _fit(texts: Sequence[str], toxic: np.ndarray, epochs: int) -> TextNet:
    """Trains on three of four texts and sets the thresholds on the fourth."""
    net = TextNet()
    if len(set(toxic)) < 2:
        net.thresholds += 30
        return net
    check = np.arange(len(texts)) % 4 == 0
    _train(net, [t for t, c in zip(texts, check, strict=True) if not c], toxic[~check], epochs)
    scores, languages = net.raw_scores([t for t, c in zip(texts, check, strict=True) if c])
    toxic = toxic[check]
    net.thresholds += _threshold(scores, toxic) if len(toxic) else 0
    for i in range(len(LANGUAGES)):
        own = languages == i
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 20:  # else it keeps the general threshold
            net.thresholds[i] = _threshold(scores[own], toxic[own])
    return net


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = 12_000,
    max_chars: int = 20_000,
    epochs: int = 4,
) -> TextNet:
    """Trains on labelled documents: ``labels`` has ids and 1 for toxic, 0 for clean.

    At most ``max_docs`` of them are used, half toxic where there are enough, in the
    order of their hash, and none longer than ``max_chars``; one task trains on them.
    A quarter of these sets the threshold of each language. Labels other than 0 and
    1 are left out. Without documents of both classes, all texts are called clean.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).withColumn("order", F.xxhash64("id"))
    halves = [known.where(F.col("toxic") == k).orderBy("order", "id").limit(max_docs // 2) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(halves[0].union(halves[1])), "id")  # at most max_docs ids

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        net = _fit(table["text"].to_pylist(), table["toxic"].to_numpy(), epochs)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(net))])], names=["net"])

    ordered = sample.repartition(1).sortWithinPartitions("order", "id", "text").select("text", "toxic")
    found = ordered.mapInArrow(train, "net binary").first()
    if not found:
        return _fit([], np.array([], np.int32), 0)
    net = TextNet()
    vars(net).update(pickle.loads(found["net"]))
    return net


def toxicity(net: TextNet):
    """A column function from text to its toxicity ``score``; NULL counts as empty."""
    return text_function(lambda texts: ((s,) for s in net.scores(texts).tolist()), "score double")


def score_documents(docs: DataFrame, net: TextNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score of every whole text and whether it is called toxic (1) or not (0), one row per input row."""
    scored = docs.select(F.col(id_col), toxicity(net)(text_col)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
