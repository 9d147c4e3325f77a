"""Packing tokenized documents into training sequences of fixed capacity.

Documents above a third of the capacity can share a sequence with at most one
other such document, so they are matched greedily: the longest with the longest
that still fits. All smaller documents then fill the remaining gaps, longest
first, each into the smallest gap that holds it.

Only the number of pieces of each length matters for that plan, and there are at
most as many lengths as the capacity has tokens. So Spark counts the lengths,
the plan is made on those counts, and every piece finds its place from its rank
among the pieces of its length: no group of documents ever meets in one task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfeed.llm.byte_vocabulary import SPLIT_PATTERN, read_json, token_bytes
from keyfeed.llm.text_columns import arrow_function, text_function
from keyfeed.workspace import checkpointed

#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 500_000


@lru_cache(maxsize=2)
def _encoding(tokenizer: str):
    """Gives the ids of the tokenizers library for this vocabulary, special strings included, in less time."""
    import tiktoken

    spec = read_json(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {token_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("json", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: its number, start, length and the CRC-32 of its ids.

    A document is its token ids and a closing 0; NULL text counts as empty. Only
    documents longer than ``capacity`` are cut, all pieces but the first being full.
    """

    def cut(texts: Sequence[str]) -> Iterable[tuple]:
        encoding = _encoding(tokenizer)
        for text in texts:
            ids = memoryview(encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + bytes(4))
            total = len(ids) // 4
            first = (total - 1) % capacity + 1
            starts = [0, *range(first, total, capacity)]
            ends = [*starts[1:], total]
            yield ([
                {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                for k, (a, b) in enumerate(zip(starts, ends, strict=True))
            ],)

    pieces = text_function(cut, "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    return docs.select(F.col(id_col), F.inline(pieces(text_col)["pieces"]))


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows of (length, first rank, first bin, pieces per bin, offset).

    Pieces of one length are ranked from 0. Those from a row's first rank up to
    the next row's fill consecutive bins from its first bin on, so many per bin,
    one behind the other from its offset on.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first bin, bins)
    order: list[int] = []  # the free sizes, ascending
    bins = 0

    def put(length: int, first: int, n_bins: int, each: int, free: int) -> None:
        """``each`` pieces of a length into each of some bins that have ``free`` tokens left."""
        rows.append((length, used[length], first, each, capacity - free))
        used[length] += n_bins * each
        left[length] -= n_bins * each
        rest = free - each * length
        if rest:
            if rest not in gaps:
                insort(order, rest)
            gaps.setdefault(rest, []).append((first, n_bins))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        b = large[at] if at >= 0 else None
        if b is None or b == a and left[a] == 1:
            n = left[a]
            put(a, bins, n, 1, capacity)
        elif b == a:
            n = left[a] // 2
            put(a, bins, n, 2, capacity)
        else:
            n = min(left[a], left[b])
            rows.append((a, used[a], bins, 1, 0))
            used[a] += n
            left[a] -= n
            put(b, bins, n, 1, capacity - a)
        bins += n
        large = [length for length in large if left[length]] if not left[a] or b and not left[b] else large
    for size in sorted((length for length in left if left[length]), reverse=True):
        while left[size]:
            at = bisect_left(order, size)
            if at == len(order):  # no gap holds it: as many new bins as the rest of this size can fill
                each = min(capacity // size, left[size])
                put(size, bins, n := left[size] // each, each, capacity)
                bins += n
                continue
            free = order[at]
            first, n_bins = gaps[free].pop()
            if not gaps[free]:
                del gaps[free], order[at]
            each = min(free // size, left[size])
            n = min(n_bins, left[size] // each)
            if n < n_bins:
                if free not in gaps:
                    insort(order, free)
                gaps.setdefault(free, []).append((first + n, n_bins - n))
            put(size, first, n, each, free)
    return np.array(sorted(rows), "int64").reshape(-1, 5)


def best_fit_pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read several times and has to give the same rows each time, so
    pass a written or checkpointed table. Rows that are equal in all columns are
    separate pieces. An empty table gives no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = plan_bins(counts, capacity)
    shares = max(1, max(counts.values(), default=0) // RANKED_TOGETHER)
    # All columns take part, so that the order among pieces of one length never depends on the run.
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(id_col, "piece"), F.lit(shares)))
    sizes = shared.groupBy("length", "_share").count()
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_share").orderBy(*pieces.columns)
    ranked = shared.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_share"])

    @arrow_function("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        # The plan is sorted by length and rank, which together fit one integer.
        key = (plan[:, 0] << 48) | plan[:, 1]
        row = plan[np.searchsorted(key, (length << 48) | rank, "right") - 1].reshape(-1, 5)
        nth = rank - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
            names=["sequence_id", "offset"],
        )

    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenizes documents and packs their pieces into sequences of at most ``capacity`` tokens."""
    return best_fit_pack(checkpointed(token_pieces(docs, tokenizer, capacity, id_col, text_col)), capacity, id_col)
