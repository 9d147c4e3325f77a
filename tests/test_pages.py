"""Page parsing, rejects and flattening on small hand-written pages.

All page bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from keyfeed.operators import flatten as flat_ops
from keyfeed.operators import pages as page_ops

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)
SCHEMA = (
    "page_id bigint, run_id bigint, request_url string, skip bigint, page_limit bigint, "
    "attempt int, fetched_at timestamp_ntz, http_status int, body string"
)


def page(page_id, results=None, status=200, body=None, run_id=1, skip=0, attempt=1, limit=10, total=None):
    if body is None and results is not None:
        meta = {"results": {"skip": skip, "limit": limit, "total": total if total is not None else len(results)}}
        body = json.dumps({"meta": meta, "results": results})
    # The key in this URL is made up for the test.
    url = f"https://api.example/recalls.json?api_key=SECRET{page_id}&limit={limit}&skip={skip}"
    return (page_id, run_id, url, skip, limit, attempt, T0 + dt.timedelta(seconds=page_id), status, body)


@pytest.fixture()
def pages(spark):
    rows = [
        page(1, [
            {"recall_number": "F-1", "a": {"b": {"c": 1}}, "status": "Pending", "report_date": "20240229"},
            {"recall_number": "F-2", "o": {}, "l": [], "k": "x", "report_date": "20241340"},
            7,
            "n/a",
            None,
            {"status": "Pending"},
            {"recall_number": ""},
            {"recall_number": 5},
            {"recall_number": "F-3", "a_b": 1, "a": {"b": 2}},
            {"recall_number": "F-4", "arr": ["p, q", 'r"s', None, "é"], "n": 48213, "t": True, "z": None},
        ]),
        page(2, status=200, body='{"meta": {}, "results": [{"recall_number": "F-9"}'),
        page(3, status=429, body='{"error": "slow down"}'),
        page(4, status=None, body=None),
        page(5, [], skip=10),
        page(6, status=200, body='{"meta": {}}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_unnest_keeps_every_element_with_its_position(pages):
    rows = page_ops.unnest_pages(pages).orderBy("page_id", "position").collect()
    assert [r["position"] for r in rows] == list(range(10))
    assert rows[2]["record"] == "7"
    assert rows[3]["record"] == '"n/a"'
    assert rows[4]["record"] is None
    assert json.loads(rows[0]["record"]) == {"recall_number": "F-1", "a": {"b": {"c": 1}}, "status": "Pending", "report_date": "20240229"}


def test_rejects_carry_reasons(pages):
    _, rejected, _ = flat_ops.split_records(pages)
    got = sorted((r["page_id"], r["position"] if r["position"] is not None else -1, r["recall_number"], r["reason"]) for r in rejected.collect())
    assert got == [
        (1, 2, None, "not_object"),
        (1, 3, None, "not_object"),
        (1, 4, None, "not_object"),
        (1, 5, None, "missing_key"),
        (1, 6, "", "missing_key"),
        (1, 7, None, "missing_key"),
        (1, 8, "F-3", "name_collision"),
        (2, -1, None, "bad_body"),
        (6, -1, None, "bad_body"),
    ]


def test_accepted_plus_rejected_is_every_element(pages):
    accepted, rejected, _ = flat_ops.split_records(pages)
    elements = page_ops.elements(pages).count()
    assert accepted.count() + rejected.where("reason != 'bad_body'").count() == elements


def test_flatten_edge_cases(pages):
    flat = {r["recall_number"]: r.asDict() for r in flat_ops.flatten_pages(pages).collect()}
    assert set(flat) == {"F-1", "F-2", "F-4"}
    assert flat["F-1"]["a_b_c"] == "1"
    assert "o" not in flat["F-2"]
    assert flat["F-2"]["l"] is None and flat["F-2"]["k"] == "x"
    assert json.loads(flat["F-4"]["arr"]) == ["p, q", 'r"s', None, "é"]
    assert flat["F-4"]["n"] == "48213" and flat["F-4"]["t"] == "true" and flat["F-4"]["z"] is None


def test_ascii_array_text_is_byte_exact(spark):
    from keyfeed.functions import json_array_text

    df = spark.createDataFrame([(["Value, \"Family\" Pack", "x"],), ([],), (None,), (["a", None],)], "a array<string>")
    got = [r[0] for r in df.select(json_array_text("a")).collect()]
    assert got == ['["Value, \\"Family\\" Pack", "x"]', None, None, '["a", null]']


def test_array_text_is_byte_exact_for_any_text(spark):
    import json as _json

    from keyfeed.functions import json_array_text

    # Made-up values covering non-ASCII, astral characters, controls and escapes.
    values = [["Crème Fraîche", "😀 ok", "tab\tnew\nline", "bell\x07", "del\x7f", 'q"\\', "日本"], ["plain"], ["", None]]
    df = spark.createDataFrame([(v,) for v in values], "a array<string>")
    got = [r[0] for r in df.select(json_array_text("a")).collect()]
    assert got == ["[" + ", ".join(_json.dumps(x) for x in v) + "]" for v in values]


def test_collisions_list_both_paths(pages):
    rows = flat_ops.name_collisions(pages).collect()
    assert [(r["page_id"], r["position"], r["column_name"], r["paths"]) for r in rows] == [(1, 8, "a_b", ["a.b", "a_b"])]


def test_fetch_outcomes(spark):
    rows = [
        page(1, [], run_id=1, skip=0, attempt=1, status=503),
        page(2, [], run_id=1, skip=0, attempt=2, status=503),
        page(3, [{"recall_number": "F-1"}], run_id=1, skip=0, attempt=3),
        page(4, [], run_id=1, skip=10, attempt=1, status=503),
        page(5, [], run_id=1, skip=10, attempt=2, status=503),
        page(6, [], run_id=1, skip=10, attempt=3, status=None),
        page(7, [], run_id=1, skip=20, attempt=1, status=403),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["skip"]): (r["attempts"], r["last_status"], r["outcome"]) for r in page_ops.fetch_outcomes(df).collect()}
    assert got == {0: (3, 200, "ok"), 10: (3, None, "gave_up"), 20: (1, 403, "fatal")}


def test_sequence_gaps(spark):
    rows = [
        page(1, [{"recall_number": "a"}] * 10, skip=0, total=45),
        page(2, [{"recall_number": "b"}] * 10, skip=20, total=45),
        page(3, status=503, body="x", skip=10),
    ]
    got = page_ops.sequence_gaps(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["total"], got["page_limit"], got["pages_good"], got["records"]) == (45, 10, 2, 20)
    assert got["missing_skips"] == [10, 30, 40]
    assert got["complete"] is False


def test_redaction_masks_every_key(pages):
    for r in page_ops.redact_api_keys(pages).collect():
        assert "SECRET" not in r["request_url"] and "api_key=***" in r["request_url"]


def test_one_odd_record_spoils_nothing(spark):
    """Repeated names, other spellings of a name, and objects that are null elsewhere."""
    twice = '{"meta": {}, "results": [{"recall_number": "F-1", "k": "a", "k": "b"}, {"recall_number": "F-2", "Status": "x", "status": "y"}]}'
    rows = [
        page(1, body=twice),
        page(2, [{"recall_number": "F-3", "r": None, "STATUS": "z"}, {"recall_number": "F-4", "r": {"x": 1}}]),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    _, rejected, _ = flat_ops.split_records(pages)
    assert rejected.count() == 0
    flat = flat_ops.flatten_pages(pages, ["recall_number", "status"])
    # The preferred spelling keeps its name; the others are numbered.
    assert flat.columns == ["page_id", "position", "recall_number", "status", "STATUS_2", "Status_3", "k", "r", "r_x"]
    got = {r["recall_number"]: r for r in flat.collect()}
    assert got["F-1"]["k"] == "b"
    assert (got["F-2"]["status"], got["F-2"]["Status_3"], got["F-3"]["STATUS_2"]) == ("y", "x", "z")
    assert (got["F-3"]["r"], got["F-4"]["r"], got["F-4"]["r_x"]) == (None, None, "1")


def test_a_field_that_cannot_be_named_rejects_its_record_only(spark):
    rows = [page(1, [{"recall_number": "F-1", "x": 1}, {"recall_number": "F-2", "it's \"odd\"": 1}, {"recall_number": "F-3", "in": {"a'\"": {"b": 1}}}, {"recall_number": "F-4", "it's": 2}])]
    pages = spark.createDataFrame(rows, SCHEMA)
    accepted, rejected, leaves = flat_ops.split_records(pages)
    assert {r["recall_number"]: r["reason"] for r in rejected.collect()} == {"F-2": "bad_name", "F-3": "bad_name"}
    flat = flat_ops.flatten(accepted, [], leaves=leaves)
    assert sorted(flat.columns) == ["it's", "recall_number", "x"] and flat.count() == 2
    assert flat_ops.name_collisions(pages).count() == 0


def test_the_widened_schema_names_the_columns_that_a_sync_writes(spark):
    pages = spark.createDataFrame([page(1, [{"recall_number": "F-1", "Status": "x", "status": "y", "New": 1}, {"recall_number": "F-2", "STATE": "z"}])], SCHEMA)
    table = spark.createDataFrame([], "recall_number string, status string, state string, _synced_at timestamp_ntz, _deleted boolean")
    names = [r["column_name"] for r in flat_ops.widened_schema(spark, table, pages).orderBy("position").collect()]
    assert names == [*table.columns, "New", "STATE_2", "Status_2"]
    flat = flat_ops.flatten_pages(pages, table.columns, declared=("status", "state"))
    assert set(flat.columns) - {"page_id", "position"} == set(names) - {"_synced_at", "_deleted"}
