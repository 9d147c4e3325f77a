"""The paged API data source: planning, retries, caps and key masking, against a made-up service."""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle

from keyfeed.sources import paged_api

TOTAL = 25


def made_up_service(url, timeout, run_id=None, skip=None, attempt=1, **_):
    """A made-up recall service: 25 records; page 10 fails twice with 503; the probe works."""
    query = dict(p.split("=", 1) for p in url.split("?", 1)[1].split("&"))
    limit = int(query["limit"])
    if "api_key" in query and query["api_key"] == "BAD":
        return 403, '{"error": "forbidden"}'
    if query.get("search") == "always-busy" and skip == 10:
        return 503, "busy"
    if skip == 10 and attempt <= 2:
        return 503, "busy"
    results = [{"recall_number": f"F-{i}"} for i in range(skip, min(skip + limit, TOTAL))]
    meta = {"results": {"skip": skip, "limit": limit, "total": TOTAL}}
    if query.get("search") == "no-total":
        meta = {}
    return 200, json.dumps({"meta": meta, "results": results})


@pytest.fixture(scope="module")
def fmt(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return paged_api.register(spark, made_up_service)


def _read(spark, fmt, **options):
    # The key below is made up for the test.
    reader = spark.read.format(fmt).option("url", "https://api.example/recalls.json").option("api_key", "k3y")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.option("backoff", 0).option("min_interval", 0).load()


def test_pages_retries_and_masking(spark, fmt):
    rows = _read(spark, fmt, limit=10, parallel=3).collect()
    got = sorted((r["skip"], r["attempt"], r["http_status"]) for r in rows)
    assert got == [(0, 1, 200), (10, 1, 503), (10, 2, 503), (10, 3, 200), (20, 1, 200)]
    assert all("k3y" not in r["request_url"] and "api_key=***" in r["request_url"] for r in rows)
    last = [r for r in rows if r["skip"] == 20][0]
    assert len(json.loads(last["body"])["results"]) == 5


def test_record_cap_limits_the_pages(spark, fmt):
    rows = _read(spark, fmt, limit=10, max_records=15).collect()
    assert sorted((r["skip"], r["page_limit"]) for r in rows if r["http_status"] == 200) == [(0, 10), (10, 5)]


def test_gives_up_after_three_attempts(spark, fmt):
    rows = _read(spark, fmt, limit=10, search="always-busy", on_failure="land").collect()
    assert sorted(r["attempt"] for r in rows if r["skip"] == 10) == [1, 2, 3]


def test_fails_at_once_on_forbidden(spark, fmt):
    rows = _read(spark, fmt, limit=10, total=25).where("skip = 0").collect()
    assert len(rows) == 1
    rows = (
        spark.read.format(fmt).option("url", "https://api.example/recalls.json").option("api_key", "BAD")
        .option("limit", 10).option("total", 25).option("on_failure", "land").option("backoff", 0).option("min_interval", 0).load().collect()
    )
    assert {(r["attempt"], r["http_status"]) for r in rows} == {(1, 403)}
    assert all("BAD" not in r["request_url"] for r in rows)


def test_pages_until_a_short_page_without_total(spark, fmt):
    rows = _read(spark, fmt, limit=10, search="no-total").collect()
    assert sorted(r["skip"] for r in rows if r["http_status"] == 200) == [0, 10, 20]


def test_landed_pages_feed_the_page_operators(spark, fmt, scratch):
    from keyfeed.operators.pages import unnest_pages

    landed = paged_api.land(_read(spark, fmt, limit=10), f"{scratch}/landing")
    assert unnest_pages(landed).count() == TOTAL


def test_a_page_given_up_fails_the_read(spark, fmt):
    with pytest.raises(Exception, match="the page at offset 10 was given up with status 503"):
        _read(spark, fmt, limit=10, search="always-busy").collect()


def test_page_ids_never_repeat_across_landings(spark, fmt, scratch):
    for _ in range(2):
        paged_api.land(_read(spark, fmt, limit=10), f"{scratch}/twice")
    every = spark.read.parquet(f"{scratch}/twice")
    assert every.select("page_id").distinct().count() == every.count()


def test_service_sync_carries_on_from_its_cursor(spark, scratch):
    """A made-up service of two endpoints: one grows between syncs, one fails on its second page."""
    from keyfeed.plans.api_sync import sync_service

    def service(grown):
        def answer(url, timeout, run_id=None, skip=None, attempt=1, **_):
            query = dict(p.split("=", 1) for p in url.split("?", 1)[1].split("&"))
            if run_id == 2 and skip == 10:
                return 503, "busy"
            records = [{"recall_number": f"F-{i}", "report_date": f"202501{i + 1:02d}"} for i in range(12)]
            if grown:
                records.append({"recall_number": "F-3", "report_date": "20250301", "status": "new"})
            since = query.get("search", "")[len("report_date:["):][:8]
            found = [r for r in records if r["report_date"] >= since]
            return 200, json.dumps({"meta": {}, "results": found[skip : skip + 10]})

        return answer

    endpoints = spark.createDataFrame([(1,), (2,)], "endpoint_id long")
    urls = {1: "https://one.example/recalls", 2: "https://two.example/recalls"}
    for grown in (False, True):
        fetch = paged_api.service_fetch(urls, service(grown), limit=10, backoff=0, min_interval=0)
        table = sync_service(spark, endpoints, fetch, f"{scratch}/service", ("status",))
    got = {(r["endpoint_id"], r["recall_number"]): (r["report_date"], r["status"]) for r in table.collect()}
    assert len(got) == 12 + 10
    assert got[1, "F-3"] == ("20250301", "new") and got[1, "F-4"] == ("20250105", None)
    asked = spark.read.parquet(f"{scratch}/service/landed").select("endpoint_id", "request_url").distinct().collect()
    dated = {r["endpoint_id"] for r in asked if "report_date" in r["request_url"]}
    assert dated == {1}  # the endpoint with a failed page kept having no cursor
    assert {r["endpoint_id"] for r in spark.read.parquet(f"{scratch}/service/failed").collect()} == {2}


def newest_first(records: int, stop_at: int | None = None):
    """A made-up service that lists its records newest first; it fails at one offset if asked to."""

    def answer(url, timeout, run_id=None, skip=None, attempt=1, **_):
        query = dict(p.split("=", 1) for p in url.split("?", 1)[1].split("&"))
        if skip == stop_at:
            return 503, "busy"
        since = query.get("search", "")[len("report_date:["):][:8]
        found = [{"recall_number": f"F-{i}", "report_date": f"2025{i // 28 + 1:02d}{i % 28 + 1:02d}"} for i in range(records)]
        found = [r for r in reversed(found) if r["report_date"] >= since]
        limit = int(query["limit"])
        return 200, json.dumps({"meta": {}, "results": found[skip : skip + limit]})

    return answer


def test_capped_runs_go_on_at_the_next_page(spark, scratch):
    """What lies behind the cap is read by the next runs; the date moves when all of it has been read."""
    from keyfeed.plans import api_sync

    urls, endpoints = {1: "https://one.example/recalls"}, spark.createDataFrame([(1,)], "endpoint_id long")
    counts, cursors = [], []
    for records in (30, 30, 30, 30, 33):
        fetch = paged_api.service_fetch(urls, newest_first(records), limit=5, max_records=10, backoff=0, min_interval=0)
        counts.append(api_sync.sync_service(spark, endpoints, fetch, f"{scratch}/capped").count())
        state = api_sync.service_state(spark, f"{scratch}/capped").first()
        cursors.append((str(state["cursor"]), state["skip"]))
    assert counts == [10, 20, 30, 30, 33]
    assert cursors == [("None", 10), ("None", 20), ("None", 30), ("2025-02-02", None), ("2025-02-05", None)]


def test_a_long_search_is_saved_as_it_goes(spark, scratch):
    from keyfeed.plans import api_sync

    urls, endpoints = {1: "https://one.example/recalls"}, spark.createDataFrame([(1,)], "endpoint_id long")

    def sync(service):
        fetch = paged_api.service_fetch(urls, service, limit=5, max_records=10, backoff=0, min_interval=0)
        return api_sync.sync_service_to_end(spark, endpoints, fetch, f"{scratch}/long").count()

    assert sync(newest_first(34, stop_at=25)) == 25  # the page fails after three attempts; what came before is kept
    landed = spark.read.parquet(f"{scratch}/long/landed").count()
    assert sync(newest_first(34)) == 34
    assert spark.read.parquet(f"{scratch}/long/landed").count() == landed + 2  # only the pages not read yet


def test_one_endpoint_is_asked_at_the_full_rate(spark, monkeypatch):
    waits = []
    monkeypatch.setattr(paged_api.time, "sleep", waits.append)
    settings = paged_api._Settings({"url": "https://one.example/recalls", "limit": 5, "parallel": 4})
    assert settings.min_interval == 0.25
    reader = paged_api.PagedApiReader(settings, newest_first(12))
    list(reader.read(paged_api.InputPartition((None, settings.min_interval * min(4, 1)))))
    assert waits == [0.25, 0.25]


def searchable(records: list[tuple[str, str]]):
    """A made-up service that knows totals, date ranges and newest-first order."""

    def answer(url, timeout, **_):
        query = dict(p.split("=", 1) for p in url.split("?", 1)[1].split("&"))
        since, until = query["search"][len("report_date:["):-1].split("+TO+") if "search" in query else ("", "9")
        found = [r for r in records if since <= r[1] <= until]
        if "sort" in query:
            found = sorted(found, key=lambda r: r[1], reverse=True)
        if not found:
            return 404, '{"error": "no matches"}'
        page = found[int(query["skip"]) :][: int(query["limit"])]
        meta = {"results": {"total": len(found)}}
        return 200, json.dumps({"meta": meta, "results": [{"recall_number": n, "report_date": d} for n, d in page]})

    return answer


def test_a_stream_goes_on_at_the_next_page(spark, scratch):
    records = [(f"F-{i}", f"202501{i % 20 + 1:02d}") for i in range(37)]

    def run(service):
        """One call of a stream that stops after a batch, and how many records each batch so far has landed."""
        reader = spark.readStream.format(paged_api.register(spark, service)).option("url", "https://api.example/recalls.json")
        pages = reader.option("limit", 5).option("max_records", 15).option("min_interval", 0).option("backoff", 0).load()
        query = pages.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).format("parquet").start(f"{scratch}/pages")
        query.awaitTermination()
        bodies = [r["body"] for r in spark.read.parquet(f"{scratch}/pages").collect()]
        return [r["recall_number"] for body in bodies for r in json.loads(body)["results"]]

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sizes = [len(run(searchable(records))) for _ in range(4)]
    assert sizes == [15, 30, 37, 37]
    assert sorted(run(searchable(records))) == sorted(n for n, _ in records)
    # New records come first in the list, so that the old ones move on by two places.
    records = [("F-late", "20250120"), ("F-new", "20250201"), *records]
    landed = [run(searchable(records)) for _ in range(3)]
    assert set(landed[1]) == {n for n, _ in records}
    assert landed[2] == landed[1]
