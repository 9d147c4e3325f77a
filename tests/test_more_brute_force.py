"""Remaining jobs against plain-Python versions, laws or error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from keyfeed.plans import pages as page_plans
from keyfeed.plans import reports

FOLDERS = ["sf0.01", "odd"]
ORDER = ("fetched_at", "run_id", "page_skip", "position")


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _good(root):
    for p in _rows(root, "recall_pages"):
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("results"), list):
            yield p, body["results"]


def _accepted(root):
    """(page, element) for accepted records, re-deriving the reject rules."""
    for p, results in _good(root):
        for pos, e in enumerate(results):
            if not isinstance(e, dict) or not isinstance(e.get("recall_number"), str) or e["recall_number"] == "":
                continue
            names = defaultdict(int)
            for name in _names(e):
                names[name] += 1
            if any(v > 1 for v in names.values()):
                continue
            yield p, pos, e


def _names(d, prefix=()):
    for k, v in d.items():
        if isinstance(v, dict):
            yield from _names(v, prefix + (k,))
        else:
            yield "_".join(prefix + (k,))


@pytest.mark.parametrize("folder", FOLDERS)
def test_unnest_pages(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = {}
    for p, results in _good(root):
        for pos, e in enumerate(results):
            want[(p["page_id"], pos)] = (p["run_id"], p["skip"], e)
    got = {}
    for r in page_plans.unnest_pages(spark, root).collect():
        got[(r["page_id"], r["position"])] = (r["run_id"], r["skip"], None if r["record"] is None else json.loads(r["record"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_flat_schema(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    schema = pq.read_schema(f"{root}/recall_table.parquet")
    table_cols = [f.name for f in schema]
    new = sorted({n for _, _, e in _accepted(root) for n in _names(e)} - set(table_cols))
    got = [(r[0], r[1]) for r in page_plans.infer_flat_schema(spark, root).orderBy("position").collect()]
    assert got == [(i + 1, n) for i, n in enumerate(table_cols + new)]
    types = {r[1]: r[2] for r in page_plans.infer_flat_schema(spark, root).collect()}
    assert types["_synced_at"] == "timestamp_ntz" and types["_deleted"] == "boolean"
    assert all(types[n] == "string" for n in new)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_by_run(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table_cols = set(pq.read_schema(f"{root}/recall_table.parquet").names)
    first, runs, records = {}, defaultdict(set), defaultdict(int)
    for p, _, e in _accepted(root):
        for n in set(_names(e)):
            key = (p["fetched_at"], p["run_id"])
            first[n] = min(first.get(n, key), key)
            runs[n].add(p["run_id"])
            records[n] += 1
    want = {n: (first[n][0], first[n][1], len(runs[n]), records[n], n in table_cols) for n in first}
    got = {r[0]: tuple(r[1:]) for r in page_plans.schema_drift_by_run(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redaction_law(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    keys = {r["api_key"] for r in _rows(root, "sync_runs") if r["api_key"]}
    got = page_plans.redact_api_keys(spark, root).collect()
    assert len(got) == len(_rows(root, "recall_pages"))
    for r in got:
        assert not any(k in r["request_url"] for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_firms_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    firms = defaultdict(set)
    for r in _rows(root, "recall_table"):
        if r["report_date"] is not None and r["recalling_firm"] is not None:
            firms[r["report_date"][:4]].add(r["recalling_firm"])
    got = {r[0]: r[1] for r in reports.approx_distinct_firms_by_year(spark, root).collect()}
    assert set(got) == set(firms)
    for year, s in firms.items():
        assert abs(got[year] - len(s)) <= 0.05 * len(s)


def test_sample_fraction_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    n = len(_rows(root, "recall_table"))
    sample = reports.sample_fraction_records(spark, root).collect()
    keys = [r["recall_number"] for r in sample]
    assert len(keys) == len(set(keys))
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    table = {r["recall_number"] for r in _rows(root, "recall_table")}
    assert set(keys) <= table


@pytest.mark.parametrize("folder", FOLDERS)
def test_describe_and_prefix(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    names = pq.read_schema(f"{root}/recall_table.parquet").names
    desc = reports.describe_table(spark, root).orderBy("position").collect()
    assert [r["column_name"] for r in desc] == names and {r["columns"] for r in desc} == {len(names)}
    prefixed = [(i + 1, n) for i, n in enumerate(names) if n.startswith("product_refs_")]
    got = reports.prefix_columns(spark, root).orderBy("position").collect()
    assert [(r[0], r[1]) for r in got] == prefixed[:10]
    assert {r[2] for r in got} == {len(prefixed)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_report_date(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    best = {}
    for p, _, e in _accepted(root):
        d = e.get("report_date")
        day = None
        if isinstance(d, str) and len(d) == 8 and d.isascii() and d.isdigit():
            try:
                day = dt.datetime.strptime(d, "%Y%m%d").date()
            except ValueError:
                day = None
        cur = best.get(p["run_id"])
        best[p["run_id"]] = max([x for x in (cur, day) if x is not None], default=None)
    want = {run: (d.isoformat() + "T00:00:00Z" if d else None) for run, d in best.items()}
    got = {r[0]: r[1] for r in page_plans.latest_report_date(spark, root).collect()}
    assert got == want


def test_composite_reports_hold_their_parts_in_order(spark, data_dir):
    """Each section lists the rows of the report it stands for, numbered in its order."""
    root = f"{data_dir}/sf0.01"
    parts = {
        reports.overview_report: {
            "columns": reports.describe_table, "record_count": reports.record_count, "by_status": reports.count_by_status,
            "by_classification": reports.count_by_classification, "recent_records": reports.recent_records,
            "prefixed_columns": reports.prefix_columns, "sample": reports.sample_records,
        },
        reports.breakdown_report: {
            "top_states": reports.top_states, "by_year": reports.count_by_year, "by_product_type": reports.count_by_product_type,
            "by_initiator": reports.count_by_initiator, "recent_descriptions": reports.recent_descriptions,
        },
    }
    for report, sections in parts.items():
        found = {}
        for r in report(spark, root).orderBy("section_order", "item").collect():
            found.setdefault(r["section"], []).append((r["item"], r["content"]))
        assert sections.keys() <= found.keys()
        for name, job in sections.items():
            want = job(spark, root).select(F.to_json(F.struct("*"))).collect()
            assert found[name] == [(i + 1, r[0]) for i, r in enumerate(want)], name
