"""A Kneser-Ney language model of word pairs, and the likelihood of texts under it.

The model interpolates the discounted counts of word pairs with how many different
words a word follows, and that with an equal share for every word. Three discounts,
for counts of one, two and more, come from the counts themselves.

Counting is spread over hash ranges of the first word of a pair. Each range ends up
as two files of sorted hashes with their counts, in the folder that all workers share.
Workers map these files into memory and read only the pages that their texts touch,
so memory doesn't grow with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import text_function
from keyfeed.llm.word_pieces import blocks
from keyfeed.workspace import checkpointed, ship_package, sub

#: The token that ends every text, and stands before the first word of the next.
END = np.uint64(0x5DEECE66D1CE4E5B)
#: Tokens whose pairs a task counts together before it passes them on.
COUNTED = 4_000_000
_PIECE = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORDS = np.dtype([("word", "u8"), ("count", "i8"), ("once", "i8"), ("twice", "i8"), ("more", "i8"), ("follows", "i8")])
_PAIRS = np.dtype([("pair", "u8"), ("count", "u4")])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors))
    return both[0], both[1]


def _spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and where each starts."""
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        edges = np.flatnonzero(np.diff(_SPACE[part], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _powers(max(_PIECE, 1 << len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        hashes.append(_spread((sums[ends] - sums[starts]) * inverse[starts]))
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def token_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, END after each, and where each text's tokens start."""
    each = [text.encode().lower() for text in texts]  # lower-cases A to Z only
    hashes, places = word_hashes(b" ".join(each))
    ends = np.cumsum([len(text) + 1 for text in each])
    words = np.searchsorted(places, ends)
    tokens = np.insert(hashes, words, END)
    return tokens, np.concatenate([[0], words[:-1] + np.arange(1, len(each))])


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _spread(before * np.uint64(_BASE) + word)


def _bounds(shards: int) -> np.ndarray:
    """The first hash of every range but the first."""
    return np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)


def _slices(ordered: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted hashes that lie in each range, without empty ones."""
    cuts = [0, *np.searchsorted(ordered, _bounds(shards)).tolist(), len(ordered)]
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)


_COUNTED = "shard int, before binary, word binary, counts binary"


def _count_pairs(shards: int):
    """Counts word pairs in tasks; gives one row per hash range of the first word."""

    def packed(tokens: np.ndarray) -> pa.RecordBatch:
        words, numbers = np.unique(tokens, return_inverse=True)
        before = np.concatenate([numbers[-1:], numbers[:-1]])  # the last token is END, as is the one before the first
        pairs, counts = np.unique(before * len(words) + numbers, return_counts=True)
        before, word, counts = words[pairs // len(words)], words[pairs % len(words)], counts.astype("u4")
        rows = [(i, before[s].tobytes(), word[s].tobytes(), counts[s].tobytes()) for i, s in _slices(before, shards)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            names=["shard", "before", "word", "counts"],
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in blocks([text or "" for text in batch["text"].to_pylist()]):
                held.append(token_hashes(block)[0])
                size += len(held[-1])
                if size >= COUNTED:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    return count


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _write(folder: str, name: str, rows: np.ndarray) -> str:
    """Writes an array to a new file of the shared folder. A repeated task writes another file, and only one is named in the results."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    path = f"{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(sub(FileSystem.from_uri(folder)[1], path)) as out:
        out.write(rows.tobytes())
    return sub(folder, path)


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: np.dtype) -> np.ndarray:
    """A file's array, mapped into memory; a store without files that can be mapped is read."""
    files, place = FileSystem.from_uri(path)
    if isinstance(files, LocalFileSystem):
        return np.memmap(place, kind, "r")
    with files.open_input_file(place) as stored:
        return np.frombuffer(stored.read(), kind)


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are one, two, three and four."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


_MERGED = "shard int, words binary, follows binary, contexts binary, file string, tally array<bigint>"


def _merge_pairs(shards: int, folder: str):
    """Adds up the pairs of a hash range and writes them, sorted. Gives what the range tells about its first words, and about second words."""

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        before, word, counts = (_joined(rows[c], k) for c, k in (("before", "u8"), ("word", "u8"), ("counts", "u4")))
        pairs = _pair_hashes(before, word)
        order = np.argsort(pairs)
        pairs, starts = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order].astype("i8"), starts)
        before, word = before[order[starts]], word[order[starts]]
        stored = np.empty(len(pairs), _PAIRS)
        stored["pair"], stored["count"] = pairs, np.minimum(counts, (1 << 32) - 1)
        contexts, number = np.unique(before, return_inverse=True)
        known = np.zeros(len(contexts), _WORDS)
        known["word"] = contexts
        for name, weights in (("count", counts), ("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            known[name] = np.bincount(number, weights)
        words, follows = np.unique(word, return_counts=True)
        out = [(i, words[s].tobytes(), follows[s].astype("u4").tobytes(), None, None, None) for i, s in _slices(words, shards)]
        out.append((key[0].as_py(), None, None, known.tobytes(), _write(folder, "pairs", stored), _tally(counts)))
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.string(), pa.list_(pa.int64()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["shard", "words", "follows", "contexts", "file", "tally"])

    return merge


_STORED = "shard int, pairs string, words string, pair_tally array<bigint>, word_tally array<bigint>, tokens bigint, types bigint, kinds bigint"


def _merge_words(folder: str):
    """Completes the words of a hash range with the number of different words that each follows."""

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        own = rows.filter(pa.compute.is_valid(rows["file"])).to_pylist()[0]
        stored = np.frombuffer(own["contexts"], _WORDS).copy()
        rest = rows.filter(pa.compute.is_valid(rows["words"]))
        # Every word comes before one and after one, so the second words are the first words.
        places = np.searchsorted(stored["word"], _joined(rest["words"], "u8"))
        stored["follows"] = np.bincount(places, _joined(rest["follows"], "u4"), len(stored))
        values = (
            key[0].as_py(), own["file"], _write(folder, "words", stored), own["tally"], _tally(stored["follows"]),
            int(stored["count"].sum()), len(stored), int(stored["follows"].sum()),
        )
        types = (pa.int32(), pa.string(), pa.string(), *[pa.list_(pa.int64())] * 2, *[pa.int64()] * 3)
        names = ["shard", "pairs", "words", "pair_tally", "word_tally", "tokens", "types", "kinds"]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    return merge


def discounts(tally: Sequence[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Where too few counts tell, a half is taken off each.
    """
    n1, n2, n3, n4 = tally
    if not min(n1, n2, n3, n4):
        return np.array([0, 0.5, 0.5, 0.5])
    share = n1 / (n1 + 2 * n2)
    found = [k - (k + 1) * share * more / less for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


class LanguageModel(NamedTuple):
    """Files of the model by hash range, its discounts and its totals."""

    shards: int
    files: dict[int, tuple[str, str]]
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_tally: tuple[int, int, int]
    tokens: int
    types: int
    kinds: int

    def _find(self, hashes: np.ndarray, ranges: np.ndarray, which: int, kind: np.dtype) -> np.ndarray:
        """The stored rows of hashes, zeros where there is none. ``ranges`` holds the sorted hashes that tell each one's range."""
        found = np.zeros(len(hashes), kind)
        name = kind.names[0]
        for shard, part in _slices(ranges, self.shards):
            if shard in self.files:
                stored = _mapped(self.files[shard][which], kind)
                places = np.minimum(np.searchsorted(stored[name], hashes[part]), len(stored) - 1)
                rows = stored[places]
                rows[rows[name] != hashes[part]] = np.zeros((), kind)
                found[part] = rows
        return found

    def token_scores(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count in training and the probability of each token after the one before it. Tokens start after an END and end with one."""
        words, numbers = np.unique(tokens, return_inverse=True)
        known = self._find(words, words, 1, _WORDS)
        taken = self.word_discounts[np.minimum(known["follows"], 3)]
        left = float(self.word_discounts[1:] @ self.word_tally)
        alone = ((known["follows"] - taken) + left / (self.types + 1)) / max(self.kinds, 1) if self.kinds else np.ones(len(words))
        before = np.concatenate([numbers[-1:], numbers[:-1]])
        order = np.argsort(before, kind="stable")
        pairs = np.zeros(len(tokens), np.int64)
        pairs[order] = self._find(_pair_hashes(words[before], tokens)[order], words[before[order]], 0, _PAIRS)["count"]
        total = known["count"][before]
        spared = (known["once"] * self.pair_discounts[1] + known["twice"] * self.pair_discounts[2] + known["more"] * self.pair_discounts[3])[before]
        seen = (pairs - self.pair_discounts[np.minimum(pairs, 3)] + spared * alone[numbers]) / np.maximum(total, 1)
        return known["count"][numbers], np.where(total > 0, seen, alone[numbers])

    def measures(self, texts: Sequence[str]) -> Iterator[tuple[int, int, float, float]]:
        """Tokens, known tokens, and the log10 likelihood by smoothed single counts and by the model, of each text."""
        for block in blocks(texts, 4_000_000):
            tokens, starts = token_hashes(block)
            counts, chances = self.token_scores(tokens)
            single = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
            sizes = np.diff(starts, append=len(tokens))
            columns = (sizes, *(np.add.reduceat(v, starts) for v in ((counts > 0).astype("i8"), single, np.log10(chances))))
            yield from zip(*(c.tolist() for c in columns), strict=True)


def fit_language_model(docs: DataFrame, folder: str, text_col: str = "text", range_bytes: int = 32 << 20) -> LanguageModel:
    """Counts all texts of ``docs`` into a model whose files go to ``folder``, which all workers can reach.

    A hash range takes the pairs of about ``range_bytes`` of text, and a task holds one at a
    time. Tasks add up equal pairs before they send them, so frequent words and copied texts
    crowd no range. NULL counts as an empty text, which has the end token only. Without texts
    every token has probability 1.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // range_bytes
    counted = texts.mapInArrow(_count_pairs(shards), _COUNTED)
    merged = checkpointed(counted.groupBy("shard").applyInArrow(_merge_pairs(shards, folder), _MERGED))
    stored = merged.groupBy("shard").applyInArrow(_merge_words(folder), _STORED).collect()  # a row per range, names and totals
    pair_tally, word_tally = (np.sum([r[c] for r in stored] or [[0] * 4], 0) for c in ("pair_tally", "word_tally"))
    tokens, types, kinds = (sum(r[c] for r in stored) for c in ("tokens", "types", "kinds"))
    more = int(types - word_tally[0] - word_tally[1])
    return LanguageModel(
        shards, {r["shard"]: (r["pairs"], r["words"]) for r in stored}, discounts(pair_tally), discounts(word_tally),
        (int(word_tally[0]), int(word_tally[1]), more), tokens, types, kinds,
    )


def likelihood(model: LanguageModel):
    """A column function from text to its tokens, likelihoods (log10) and perplexity."""

    def rows(texts: Sequence[str]) -> Iterable[tuple]:
        for tokens, known, single, score in model.measures(texts):
            yield tokens, known, single, score, 10 ** min(-score / tokens, 300)

    return text_function(rows, "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """The likelihood of every whole text, one row per input row, behind its id and the columns ``more``."""
    scored = docs.select(F.col(id_col), *more, likelihood(model)(text_col).alias("_s"))
    return scored.select("*", "_s.*").withColumn("train_tokens", F.lit(model.tokens).cast("bigint")).drop("_s")
