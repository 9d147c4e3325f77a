"""Rearranges texts so that a model learns to fill in their middle.

A text is cut between words into a prefix, a middle and a suffix. With a mark before
each part, the middle goes last, where a model that reads from left to right writes it.
The parts change places inside one buffer: two neighbours are exchanged by reversing
each of them and then both together. The same steps undo it, so every text can be
restored from what was made of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import arrow_function

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts: as they are, prefix-suffix-middle, or suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Plan(NamedTuple):
    """Four numbers drawn for a document: two for the cuts, one for whether and one for how it is rearranged."""

    first: int
    second: int
    whether: int
    how: int

    @classmethod
    def of(cls, doc_id: object, seed: int) -> Plan:
        digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return cls(*(int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)))


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at the end."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(np.diff(space, append=True) & ~space) + 1
    return ends if not len(space) or not space[-1] else np.append(ends, len(data))


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Lets two neighbouring parts of a buffer change places, by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        part = np.frombuffer(buffer, np.uint8)[a:b]
        part[:] = part[::-1]


def rearrange(data: bytes, prefix: int, middle: int, form: str) -> bytes:
    """The text with its marks: ``prefix`` and ``middle`` are the lengths of these parts."""
    buffer = bytearray().join((PREFIX, data[:prefix], MIDDLE, data[prefix : prefix + middle], SUFFIX, data[prefix + middle :]))
    at_middle = len(PREFIX) + prefix
    at_suffix = at_middle + len(MIDDLE) + middle
    exchange(buffer, at_middle if form == PSM else 0, at_suffix, len(buffer))
    return bytes(buffer)


def restore(data: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return data
    buffer = bytearray(data)
    start = buffer.find(SUFFIX)
    exchange(buffer, start, buffer.find(MIDDLE if form == PSM else PREFIX, start), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _characters(data: bytes) -> int:
    return len(data) - int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80))


def transform(text: str, plan: Plan, rate: int, spm_share: int) -> tuple[int, str, int | None, int | None, str]:
    """Units of a text, its form, the characters of prefix and middle, and the result."""
    data = text.encode()
    ends = unit_ends(data)
    n = len(ends)
    if not data or plan.whether % 100 >= rate or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    form = SPM if plan.how % 100 < spm_share else PSM
    start, end = (int(ends[k - 1]) if k else 0 for k in sorted((plan.first % (n + 1), plan.second % (n + 1))))
    output = rearrange(data, start, end - start, form).decode()
    return n, form, _characters(data[:start]), _characters(data[start:end]), output


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 50, spm_share: int = 80, seed: int = 42
) -> DataFrame:
    """Every document's ``output``, one row per input row, with its units ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the documents are rearranged, ``spm_share`` percent of these with
    the suffix first; ``seed`` and the id decide which, and where they are cut, so rows with
    one id (or none) are treated alike. Empty and NULL texts and those that hold a mark stay
    as they are, without lengths of parts.
    """

    @arrow_function("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def apply(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [transform(t or "", Plan.of(i, seed), rate, spm_share) for i, t in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types, strict=True)], names)

    return docs.select(F.col(id_col), apply(F.col(id_col), F.col(text_col)).alias("_f")).select(id_col, "_f.*")


def restored(output: str | Column, form: str | Column) -> Column:
    """The original texts, from the columns ``output`` and ``form`` of ``fill_in_middle``."""

    @arrow_function("string")
    def apply(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        def texts(rows: Sequence[tuple[str, str]]) -> Iterable[str]:
            return (restore(text.encode(), kind).decode() for text, kind in rows)

        return pa.array(texts(list(zip(outputs.to_pylist(), forms.to_pylist(), strict=True))), pa.string())

    return apply(output, form)
