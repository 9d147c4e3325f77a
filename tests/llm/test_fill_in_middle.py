"""Rearranged texts against string slices, and back."""

from __future__ import annotations

import re
from hashlib import sha256

from corpus_rows import no_documents, odd_documents, sentence
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfeed.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_slices(doc_id, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, whether, how = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= 50 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if how % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 50), st.text(st.sampled_from("ab é\n\t\x0b\x1c<>PSM😀"), max_size=40))
def test_one_text(doc_id, text):
    found = fim.transform(text, fim.Plan.of(doc_id, 42), 50, 80)
    assert found == by_slices(doc_id, text)
    assert fim.restore(found[-1].encode(), found[1]).decode() == text


def test_documents_come_back(spark):
    docs = odd_documents(spark).union(spark.createDataFrame([(100 + i, sentence(i), None, None, None) for i in range(60)], odd_documents(spark).schema))
    moved = fim.fill_in_middle(docs).withColumn("back", fim.restored("output", "form")).collect()
    texts = sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    assert sorted((str(r["doc_id"]), r["back"]) for r in moved) == texts
    assert {r["form"] for r in moved} == {"plain", "psm", "spm"}
    for row in moved:
        if row["doc_id"] is not None:
            assert tuple(row)[1:6] == by_slices(row["doc_id"], row["back"])
    assert fim.fill_in_middle(no_documents(spark)).count() == 0


def test_a_very_long_text():
    text = "word " * 400_000 + " " * 1_000_000
    found = fim.transform(text, fim.Plan(100_000, 300_000, 0, 99), 50, 80)
    assert found[:4] == (400_001, "psm", 499_999, 1_000_000)
    assert fim.restore(found[-1].encode(), "psm").decode() == text
