"""Finds what is broken in conversations and repairs it with the cheapest edits.

A sound conversation is empty, or has user and assistant in turns, perhaps after one
system message. This grammar has a symbol for every way to get from one point of a
conversation to another, and one rule form: a way from A to C is a way from A to B and
one from B to C. A table cell holds, for a span of turns and such a symbol, the least
cost and the edits that have it. Cells of neighbouring spans are combined into those
of spans twice as long, from single turns up to whole conversations. As the rule holds
wherever a span is split, one split of each span is enough. Inserted turns fit between
any two others: they are part of the cells of single turns.

Long conversations are cut into blocks, which any task can parse; only the cells of
the blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keyfeed.llm.text_columns import arrow_function
from keyfeed.workspace import checkpointed, ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What keeping a turn costs whose text breaks off.
BROKEN_OFF = 5
#: Points of a conversation: at its start, after a system, a user and an assistant message.
START, SYSTEM, USER, DONE = range(4)
#: Where a message of each role leads from each point.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, DONE: USER}, "a": {USER: DONE}}
_SPACE = " \t\n\r\x0b\x0c"
#: A turn that can only be deleted.
_GONE = "x"

Cell = dict[tuple[int, int], tuple[int, str]]
SYMBOLS = [(a, b) for a in range(4) for b in range(4)]


def _least(options: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, option in options:
        if symbol not in cell or option < cell[symbol]:
            cell[symbol] = option
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together. Of equal costs, the edits that come first in order win.

    Edits of one span and cost are never the beginning of others, so the first of a
    whole are made of the first of its parts.
    """
    return _least(
        ((a, c), (cost + more, edits + others))
        for (a, b), (cost, edits) in left.items()
        for (b_, c), (more, others) in right.items()
        if b == b_
    )


@lru_cache(maxsize=1)
def insertions() -> Cell:
    """What inserted turns alone can do: all ways of no, one, two turns and so on, until more are of no use."""
    found: Cell = {(a, a): (0, "") for a in range(4)}
    one = _least(((a, b), (COSTS[INSERT], INSERT)) for role in "ua" for a, b in STEPS[role].items())
    while (longer := _least([*found.items(), *joined(found, one).items()])) != found:
        found = longer
    return found


@lru_cache(maxsize=None)
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: the first letter of its role, as a capital if its text breaks off, or ``x`` if it must go."""
    options = [((a, a), (COSTS[DELETE], DELETE)) for a in range(4)]
    if kind != _GONE:
        extra = BROKEN_OFF if kind.isupper() else 0
        options += (((a, b), (extra + COSTS[KEEP], KEEP)) for a, b in STEPS.get(kind.lower(), {}).items())
        options += (((a, b), (extra + COSTS[REROLE], REROLE)) for role in "ua" for a, b in STEPS[role].items())
    return joined(joined(insertions(), _least(options)), insertions())


def combined(cells: Sequence[Cell]) -> Cell:
    """The cell of all spans together, built up by span length."""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + list(cells[len(pairs) * 2 :])
    return cells[0]


@lru_cache(maxsize=20_000)
def block_cell(kinds: str) -> Cell:
    return combined([turn_cell(kind) for kind in kinds])


def cheapest(cell: Cell) -> tuple[int, str]:
    """The cost and the edits that make a sound conversation of a span."""
    return min(cell[START, end] for end in (START, DONE) if (START, end) in cell)


def _kind(role: str, text: str) -> str:
    said = text.rstrip(_SPACE)
    if not said:
        return _GONE
    letter = role[:1] if role[:1] in STEPS else "o"
    return letter if said[-1] in ".!?" else letter.upper()


def _illegal(initials: Sequence[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _blocks(id_type: pa.DataType, most: int):
    """Cuts sorted turns into blocks of one conversation each, of at most so many turns."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = (id_type, pa.list_(turn), pa.string(), pa.list_(pa.binary()), pa.int64(), pa.list_(pa.string()))
    names = ["id", "turns", "kinds", "keys", "illegal", "edges"]

    def block(conversation: object, rows: list[tuple[str, str]]) -> tuple:
        initials = [role[:1] for role, _ in rows]
        keys = [blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest() for role, text in rows]
        turns = [{"role": role, "text": text} for role, text in rows]
        return conversation, turns, "".join(_kind(*row) for row in rows), keys, _illegal(initials), [initials[0], initials[-1]]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("id", "role", "text")), strict=True):
                if rows and (conversation != current or len(rows) == most):
                    found.append(block(current, rows))
                    rows = []
                current = conversation
                rows.append((role, text))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)], names)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(block(current, rows), types, strict=True)], names)

    return cut


_CELL = "array<struct<cost:bigint,edits:string>>"
_PARSED = f"blank bigint, duplicate bigint, truncated bigint, cell {_CELL}, size int"
_REPORT = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _parse_blocks():
    """A column function from a block's kinds and the places of turns that repeat nothing to its faults and its cell."""
    result = to_arrow_type(StructType.fromDDL(_PARSED))

    @arrow_function(_PARSED)
    def parse(kinds: pa.Array, fresh: pa.Array) -> pa.Array:
        out = []
        for found, places in zip(kinds.to_pylist(), fresh.to_pylist(), strict=True):
            first = set(places or ())
            left = "".join(kind if i in first else _GONE for i, kind in enumerate(found))
            blank, cell = found.count(_GONE), block_cell(left)
            out.append({
                "blank": blank, "duplicate": left.count(_GONE) - blank,
                "truncated": sum(map(str.isupper, left)), "size": len(found),
                "cell": [{"cost": cell[s][0], "edits": cell[s][1]} if s in cell else None for s in SYMBOLS],
            })
        return pa.array(out, result)

    return parse


_PIECES = "pieces array<struct<block:bigint,edits:string,at:bigint>>"


def _parse_conversations():
    """A column function from a conversation's parsed blocks to its report and each block's share of the edits."""
    result = to_arrow_type(StructType.fromDDL(f"{_REPORT}, {_PIECES}"))

    def whole(blocks: list[dict]) -> dict:
        cells = [{s: (c["cost"], c["edits"]) for s, c in zip(SYMBOLS, b["cell"], strict=True) if c} for b in blocks]
        cost, audit = cheapest(combined(cells))
        letters = np.frombuffer(audit.encode(), np.uint8)
        turns = np.flatnonzero(letters != ord(INSERT)) + 1
        ends = [*turns[np.cumsum([b["size"] for b in blocks]) - 1].tolist()[:-1], len(audit)]
        said = np.concatenate([[0], np.cumsum(letters != ord(DELETE))])
        starts = [0, *ends[:-1]]
        # An odd number of messages begins with that of the system; it has the place -1.
        pieces = [{"block": b["block"], "edits": audit[i:j], "at": int(said[i] - said[-1] % 2)} for b, i, j in zip(blocks, starts, ends, strict=True)]
        edges = [initial for b in blocks for initial in b["edges"]]
        between = sum(_illegal(edges[i : i + 2]) for i in range(1, len(edges) - 1, 2))
        sums = {name: sum(b[name] for b in blocks) for name in ("blank", "duplicate", "truncated", "illegal")}
        return {**sums, "illegal": sums["illegal"] + between, "cost": cost, "audit": audit, "pieces": pieces}

    @arrow_function(f"{_REPORT}, {_PIECES}")
    def parse(conversations: pa.Array) -> pa.Array:
        return pa.array([whole(blocks) for blocks in conversations.to_pylist()], result)

    return parse


def edited(turns: Sequence[dict], edits: str, at: int = 0) -> list[dict]:
    """Turns after their edits; ``at`` is the place of the first among the messages after the system's."""
    left, out = iter(turns), []
    for edit in edits:
        turn = None if edit == INSERT else next(left)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else ("user", "assistant")[at % 2]
            out.append({"role": role, "text": turn["text"] if turn else ""})
            at += 1
    return out


class Repaired(NamedTuple):
    """A report with one row per conversation, and the repaired turns, in blocks that are in order of ``block``."""

    report: DataFrame
    turns: DataFrame


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block_turns: int = 256
) -> Repaired:
    """Finds faults and repairs the conversations that ``turns`` holds, one row per turn.

    The report counts turns without text (``blank``), with the role and text of an earlier
    one (``duplicate``) and with a text that breaks off (``truncated``), each turn by its
    first fault; neighbours whose roles don't follow each other (``illegal``); and missing
    turn numbers (``gaps``). ``cost`` and ``audit`` tell the cheapest edits: K keep, R change
    the role, D delete, I insert. Blank and repeated turns are always deleted.

    Turns go by number, those without one first; equal numbers by role. A NULL role or text
    is a space. Turns without a conversation's id are one.
    Tasks parse ``block_turns`` turns at a time; the result doesn't depend on it.
    """
    ship_package(turns.sparkSession)
    given = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))
    )
    order = ("id", "turn", "role", F.xxhash64("text"))
    id_field = given.schema["id"]
    schema = f"id {id_field.dataType.simpleString()}, turns array<struct<role:string,text:string>>, kinds string, keys array<binary>, illegal bigint, edges array<string>"
    cut = given.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(to_arrow_type(id_field.dataType), block_turns), schema)
    blocks = checkpointed(cut.withColumn("block", F.monotonically_increasing_id()))

    keys = blocks.select("id", "block", F.posexplode("keys").alias("place", "key"))
    first = keys.groupBy("id", "key").agg(F.min(F.struct("block", "place")).alias("first"))
    fresh = first.groupBy(F.col("first.block").alias("block")).agg(F.collect_list("first.place").alias("fresh"))  # at most a block's turns
    parsed = blocks.select("id", "block", "kinds", "illegal", "edges").join(fresh, "block", "left")
    parsed = parsed.select("id", "block", "illegal", "edges", _parse_blocks()("kinds", "fresh").alias("p")).select("id", F.struct("block", "illegal", "edges", "p.*").alias("b"))
    whole = parsed.groupBy("id").agg(F.sort_array(F.collect_list("b")).alias("blocks"))
    whole = checkpointed(whole.select("id", _parse_conversations()("blocks").alias("r")).select("id", "r.*"))

    numbers = given.groupBy("id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    both = whole.drop("pieces").unionByName(numbers, allowMissingColumns=True)
    columns = ("gaps", *(c for c in whole.columns if c not in ("id", "pieces")))
    report = both.groupBy(F.col("id").alias(id_col)).agg(*(F.max(c).alias(c) for c in columns)).fillna(0, ["gaps"])

    @arrow_function("array<struct<role:string,text:string>>")
    def apply(said: pa.Array, edits: pa.Array, at: pa.Array) -> pa.Array:
        rows = zip(said.to_pylist(), edits.to_pylist(), at.to_pylist(), strict=True)
        return pa.array([edited(*row) for row in rows], said.type)

    pieces = whole.select(F.explode("pieces").alias("p")).select("p.*")
    mended = blocks.select("id", "block", "turns").join(pieces, "block").select(F.col("id").alias(id_col), "block", apply("turns", "edits", "at").alias("turns"))
    return Repaired(report, mended)


def digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation, written as lines of ``role:text``: its id and ``sha256``.

    A digest can only be made in order, so the blocks of a conversation go to one task,
    which reads them one after the other.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, empty, kind = None, None, True, None
        for batch in batches:
            done, kind = [], batch[id_col].type
            for conversation, said in zip(batch[id_col].to_pylist(), batch["turns"].to_pylist(), strict=True):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest, empty = conversation, sha256(), True
                for turn in said:
                    digest.update(f"{'' if empty else chr(10)}{turn['role']}:{turn['text']}".encode())
                    empty = False
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (kind, pa.string()))], [id_col, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], [id_col, "sha256"])

    ordered = turns.repartition(id_col).sortWithinPartitions(id_col, "block")
    return ordered.mapInArrow(hashed, f"{id_col} {turns.schema[id_col].dataType.simpleString()}, sha256 string")
