"""Repairs of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from keyfeed.llm import conversations as conv

#: What may follow what, by the first letters of roles.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\r\x0b\x0c")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_repair(turns):
    """The cheapest edits, then the first in order, by search from the start of the conversation."""
    found, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (at, last, edits.endswith("I")) in done:
            continue
        done.add((at, last, edits.endswith("I")))
        for letter, role in (("u", "user"), ("a", "assistant")):
            if letter in NEXT[last]:
                heappush(queue, (cost + 5, edits + "I", at, letter, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heappush(queue, (cost + 2, edits + "D", at + 1, last, out))
            if found[at] in ("", "truncated"):
                extra = 5 if found[at] else 0
                if role[:1] and role[:1] in NEXT[last]:
                    heappush(queue, (cost + extra, edits + "K", at + 1, role[0], (*out, (role, text))))
                for letter, other in (("u", "user"), ("a", "assistant")):
                    if letter in NEXT[last]:
                        heappush(queue, (cost + extra + 1, edits + "R", at + 1, letter, (*out, (other, text))))
    raise AssertionError("every conversation can be emptied")


def random_turns(pick: random.Random, n: int):
    roles, texts = ("system", "user", "assistant", "tool", " "), ("Yes.", "No!", "Why?", "Well", "", " \n", "One. ", "two", "ünï.")
    return [(pick.choices(roles, (1, 5, 5, 1, 1))[0], pick.choice(texts) if pick.random() < 0.4 else f"{pick.random()}.") for _ in range(n)]


def as_table(spark, talks):
    rows = [(i, at, *turn, "x") for i, turns in talks.items() for at, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kinds string").repartition(4)


@pytest.mark.parametrize("block", [1, 3, 256])
def test_cheapest_repairs(spark, block):
    pick = random.Random(block)
    talks = {i: random_turns(pick, pick.randint(1, 9)) for i in range(120)} | {1000: random_turns(pick, 150)}
    report, mended = conv.repair(as_table(spark, talks), block_turns=block)
    digests = {r["conv_id"]: r["sha256"] for r in conv.digests(mended).collect()}
    rows = {r["conv_id"]: r for r in report.collect()}
    assert rows.keys() == digests.keys() == talks.keys()
    for i, turns in talks.items():
        cost, edits, out = best_repair(turns)
        found, r = faults(turns), rows[i]
        assert (r["cost"], r["audit"]) == (cost, edits)
        assert [r[c] for c in ("blank", "duplicate", "truncated")] == [found.count(c) for c in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert digests[i] == sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, None, "Who?"), (1, 7, "assistant", None), (1, 7, "assistant", "Me."), (None, 1, "user", "No id."), (2, None, None, None)]
    report, mended = conv.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["cost"], "".join(sorted(r["audit"]))) for r in report.collect()}
    assert found == {1: (3, 1, 4, "DDKK"), None: (0, 0, 2, "D"), 2: (0, 1, 2, "D")}
    assert mended.count() == 3
    report, mended = conv.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == mended.count() == conv.digests(mended).count() == 0
