"""Text and profile jobs against plain-Python versions over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keyfeed.plans import reports

WORD = re.compile(r"[^\W_]+")
SYNC = ("_synced_at", "_deleted")


def _table(root):
    return pq.read_table(f"{root}/recall_table.parquet").to_pylist()


def _string_columns(root):
    schema = pq.read_schema(f"{root}/recall_table.parquet")
    return [f.name for f in schema if str(f.type) == "string"]


def _blank(v):
    return v != "" and all(ch.isspace() and ch not in "\x1c\x1d\x1e\x1f" for ch in v)


def _words(v):
    return [w.lower() for w in WORD.findall(v)] if v is not None else []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_null_blank_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _table(root)
    want = {}
    for c in _string_columns(root):
        n = Counter()
        for r in rows:
            v = r[c]
            kind = "nulls" if v is None else "empty" if v == "" else "blank" if _blank(v) else "na" if v == "N/A" else "filled"
            n[kind] += 1
        want[c] = tuple(n[k] for k in ("nulls", "empty", "blank", "na", "filled"))
    got = {r[0]: tuple(r[1:]) for r in reports.null_blank_profile(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nonblank_cells(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = set()
    for r in _table(root):
        for c in _string_columns(root):
            v = r[c]
            if c in SYNC or v is None or v == "" or _blank(v):
                continue
            want.add((r["recall_number"], c, v if len(v) <= 100 else v[:100] + "..."))
    got = {tuple(r) for r in reports.nonblank_cells(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_residual_json_scan(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _table(root)
    want = {}
    for c in _string_columns(root):
        hits = [r[c] for r in rows if r[c] is not None and r[c][:1] in ("[", "{")]
        if hits:
            want[c] = (len(hits), min(hits, key=lambda s: s.encode("utf-8"))[:100] + "...")
    got = {r[0]: (r[1], r[2]) for r in reports.residual_json_scan(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrase_search(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    phrase = ["class", "iii"]
    want = set()
    for r in _table(root):
        w = _words(r["classification"])
        if any(w[i : i + 2] == phrase for i in range(len(w))):
            want.add((r["recall_number"], r["classification"]))
    got = {tuple(r) for r in reports.phrase_search(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = Counter()
    for r in _table(root):
        counts.update(set(_words(r["voluntary_mandated"])))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    got = [tuple(r) for r in reports.token_counts(spark, root).collect()]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_hazard_terms_are_exact_top_twenty(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = Counter()
    for r in _table(root):
        counts.update(set(_words(r["reason_for_recall"])))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [tuple(r) for r in reports.approx_top_hazard_terms(spark, root).collect()]
    assert got == want
