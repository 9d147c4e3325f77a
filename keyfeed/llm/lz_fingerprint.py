"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases of a Lempel-Ziv dictionary: each phrase is the
shortest that hasn't occurred yet. Two texts that a compressor would find alike
share many phrases. The share is estimated from minimum hashes of the phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyfeed.llm.text_columns import arrow_function
from keyfeed.workspace import ship_package

#: Minimum hashes in a fingerprint, of 16 bits each.
SLOTS = 128
_NONE = 0xFFFF  # a slot that no phrase has fallen into

# The hash of a phrase is the sum of its characters times powers of an odd number, modulo 2**64.
# Its inverse takes out where in the text the phrase starts.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _parse(text: str, start: int, stop: int, seen: set[str]) -> list[int]:
    """Where the phrases from ``start`` on end; phrases that run past ``stop`` are left out."""
    ends = []
    for end in range(start + 1, stop + 1):
        if (phrase := text[start:end]) not in seen:
            seen.add(phrase)
            ends.append(end)
            start = end
    return ends


def _slots(text: str, ends: list[int]) -> np.ndarray:
    """The fingerprint's numbers for phrases that end there; an unfinished last phrase counts too."""
    slots = np.full(SLOTS, _NONE, np.uint16)
    if not text:
        return slots
    ends = np.array(ends if ends and ends[-1] == len(text) else [*ends, len(text)])
    starts = np.concatenate([[0], ends[:-1]])
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * _powers(_BASE, len(text)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(text))[starts]
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    hashes = np.sort(hashes)
    # Each slot takes the phrases whose hash starts with its number, and keeps the last digits of the least.
    slot, first = np.unique(hashes >> np.uint64(57), return_index=True)
    slots[slot.astype(int)] = np.minimum(hashes[first] & np.uint64(_NONE), _NONE - 1)
    return slots


def write_slots(slots: np.ndarray) -> str:
    return slots.astype(">u2").tobytes().hex()


def fingerprint(text: str) -> str:
    """The fingerprint of a text in hexadecimal; equal texts have equal ones."""
    return write_slots(_slots(text, _parse(text, 0, len(text), set())))


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    used = np.count_nonzero((a != _NONE) | (b != _NONE))
    return np.count_nonzero((a == b) & (a != _NONE)) / used if used else 1.0


def likeness(a: str, b: str) -> float:
    """The estimated share of common phrases, 0 to 1; two empty texts are alike."""
    return _likeness(*(np.frombuffer(bytes.fromhex(x), ">u2") for x in (a, b)))


def compare_edit(text: str, other: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Fingerprint numbers of a text and of its edit, and the edit.

    In the edit, the last quarter of the characters gives way to as many from the
    start of ``other``. The phrases before the edit are parsed once.
    """
    kept = len(text) - len(text) // 4
    edited = text[:kept] + other[: len(text) - kept]
    seen: set[str] = set()
    common = _parse(text, 0, kept, seen)
    start = common[-1] if common else 0
    own = _parse(text, start, len(text), seen)
    last = start
    for end in own:
        seen.remove(text[last:end])
        last = end
    return _slots(text, common + own), _slots(edited, common + _parse(edited, start, len(edited), seen)), edited


def _with_successor(docs: DataFrame, id_col: str, text_col: str, share_rows: int) -> DataFrame:
    """Deals documents into shares of consecutive ids, one per partition and in order.

    A share's first document also follows, as ``guest``, the last of the share before it.
    """
    n = docs.count()
    shares = max(1, min(n // share_rows, 100_000))
    cuts = [k / shares for k in range(shares)]
    found = docs.agg(F.min(id_col), F.percentile_approx(id_col, cuts, max(10_000, 10 * shares))).first()
    heads = np.array(sorted({x for x in [found[0], *(found[1] or [])] if x is not None}) or [0], np.int64)

    @arrow_function("array<int>")
    def shares_of(ids: pa.Array) -> pa.Array:
        values = ids.cast(pa.int64()).fill_null(int(heads[0])).to_numpy()
        share = np.searchsorted(heads, values, "right") - 1
        first = heads[share] == values
        own = zip(share.tolist(), first.tolist(), strict=True)
        return pa.array([[a, (a - 1) % len(heads)] if f else [a] for a, f in own], pa.list_(pa.int32()))

    placed = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.posexplode(shares_of(id_col)).alias("guest", "share")
    )
    return placed.repartitionById(len(heads), "share").sortWithinPartitions("guest", "id", "text")


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share_rows: int = 2_000) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from the next document.

    For every document: its length in characters, the SHA-256 of its edited text
    (see ``compare_edit``; ``other`` is the document with the next larger integer
    id, after the last one the first), both fingerprints, and the likeness of the
    document's fingerprint to the edit's and to the next document's. NULL text
    counts as empty. Rows with equal ids follow each other in the order of their
    texts; NULL ids come first. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([
        (id_col, pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document before this one, if its successor hasn't come yet
        waiting = None  # the row of the document before that, which lacks near_next, and its fingerprint
        for batch in batches:
            rows = []
            for id_, text, guest, _ in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = text or ""
                if last:
                    own, edited, changed = compare_edit(last[1], text)
                    if waiting:
                        rows.append((*waiting[0], _likeness(waiting[1], own)))
                    digest = hashlib.sha256(changed.encode()).hexdigest()
                    row = last[0], len(last[1]), digest, write_slots(own), write_slots(edited), _likeness(own, edited)
                    waiting = row, own
                    if guest:
                        rows.append((*row, _likeness(own, _slots(text, _parse(text, 0, len(text), set())))))
                        waiting = None
                last = None if guest else (id_, text)
            if rows:
                columns = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ordered = _with_successor(docs, id_col, text_col, share_rows)
    return ordered.mapInArrow(compare, from_arrow_schema(schema))
