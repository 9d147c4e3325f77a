"""Feed, settings, state and rule jobs against plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from keyfeed.plans import pages as page_plans
from keyfeed.plans import reports

ORDER = ("fetched_at", "run_id", "page_skip", "position")
FOLDERS = ["sf0.01", "odd"]


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _valid(d):
    if not isinstance(d, str) or len(d) != 8 or not d.isascii() or not d.isdigit():
        return None
    try:
        return dt.datetime.strptime(d, "%Y%m%d").date()
    except ValueError:
        return None


def _arrivals(root):
    seen = {}
    for r in _rows(root, "recall_feed"):
        seen.setdefault(r["arrival_id"], r)
    return list(seen.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_sync_settings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"

    def parse(v):
        return int(v.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) else None

    want = {}
    for r in _rows(root, "sync_runs"):
        limit = r["page_limit"] if r["page_limit"] is not None else "1000"
        cap = r["max_records"] if r["max_records"] is not None else "10000"
        if not r["api_key"]:
            reason = "missing api_key"
        elif parse(limit) is None:
            reason = "bad page_limit"
        elif parse(cap) is None:
            reason = "bad max_records"
        else:
            reason = None
        mode = "incremental" if r["sync_mode"] in (None, "incremental") else "full"
        ok = reason is None
        want[r["run_id"]] = (ok, reason, mode, min(parse(limit), 1000) if ok else None, parse(cap) if ok else None)
    got = {r[0]: tuple(r[1:]) for r in page_plans.validate_sync_settings(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_conformance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table = _rows(root, "recall_table")
    columns = set(table[0]) if table else set()

    def bad(rule, v):
        if rule["rule"] == "one_of":
            return v not in rule["allowed"]
        if rule["rule"] == "date":
            return _valid(v) is None
        if rule["rule"] == "int64":
            return not (re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63)
        return rule["pattern"] is None or re.fullmatch(rule["pattern"], v) is None

    want = {}
    for rule in _rows(root, "field_rules"):
        checked = violations = 0
        if rule["field"] in columns:
            for row in table:
                v = row[rule["field"]]
                if v is None:
                    continue
                if rule["per_element"]:
                    try:
                        items = json.loads(v)
                    except ValueError:
                        items = None
                    if not isinstance(items, list) or not all(x is None or isinstance(x, str) for x in items):
                        checked, violations = checked + 1, violations + 1
                        continue
                    items = [x for x in items if x is not None]
                    checked += len(items)
                    violations += sum(bad(rule, x) for x in items)
                else:
                    checked += 1
                    violations += bad(rule, v)
        want[rule["rule_id"]] = (rule["field"], checked, violations)
    got = {r[0]: (r[1], r[2], r[3]) for r in reports.field_conformance(spark, root).collect()}
    assert got == want


def _cmp(col, v):
    if v is not None and col.startswith("product_refs_") and col != "product_refs_is_original_packager":
        return json.dumps(json.loads(v))
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_termination_lag_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lags = defaultdict(list)
    for r in _rows(root, "recall_table"):
        a, b = _valid(r["report_date"]), _valid(r["termination_date"])
        if r["classification"] is not None and a and b:
            lags[r["classification"]].append((b - a).days)
    got = {r[0]: r[1:] for r in reports.approx_termination_lag_quantiles(spark, root).collect()}
    assert set(got) == set(lags)
    for cls, values in lags.items():
        n, p50, p90 = got[cls]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            assert v in values
            assert abs(sum(x <= v for x in values) / n - q) <= 0.01 + 1 / n
