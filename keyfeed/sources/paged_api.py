"""A Python data source for a JSON API paged by ``skip`` and ``limit``.

``spark.read.format("paged_api")`` lands one row per request attempt, with the
same columns as the landed-pages table, so the page operators (parse, unnest,
reject, flatten, sync) run on its output unchanged.

Planning: one probe request reads ``meta.results.total``; the offsets
0, L, 2L, ... below it, or those of ``max_records`` records from the offset ``skip``, are split
into ``parallel`` partitions, fetched side by side on executors. Each waits
``parallel`` times ``min_interval`` seconds between pages, so that all together
stay under one request per ``min_interval``. Without a total (the probe failed
or ``meta`` is missing) a single partition pages until a short or empty page.

Requests time out after ``timeout`` seconds. A timeout, 429 or 5xx is
retried up to ``retries`` attempts in all, waiting ``backoff * 2**(n-1)``
seconds; any other status ends the page at once. Every attempt is a row. A page
that is given up fails the read, so that no sync passes over unread records; with
``on_failure`` set to ``land`` its attempts are rows like any other.
The API key is sent but never landed: URLs are stored with it masked.

``spark.readStream.format("paged_api")`` lands pages as a stream. Its offset is the date
that the search asks for and the number of records read of it, so a stream that is
stopped, or reads ``max_records`` a batch, goes on at the next page. When a search has been
read to its end, the next asks for what was reported since the newest date of that one.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

LANDED_SCHEMA = (
    "run_id bigint, request_url string, skip bigint, page_limit bigint, attempt int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
MAX_PAGE = 1000
_KEY = re.compile(r"([?&]api_key=)[^&]*")


def redact(url: str) -> str:
    return _KEY.sub(r"\1***", url)


def http_fetch(url: str, timeout: float, **_context) -> tuple[int | None, str | None]:
    """GET ``url``; (status, body), or (None, None) on a timeout or connection failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def retryable(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


class _Settings:
    def __init__(self, options: dict):
        o = {k.lower(): v for k, v in options.items()}
        if not o.get("url"):
            raise ValueError("option 'url' is required")
        self.url = o["url"]
        self.api_key = o.get("api_key") or None
        self.search = o.get("search") or None
        self.limit = max(1, min(int(o.get("limit", MAX_PAGE)), MAX_PAGE))
        self.skip = int(o.get("skip", 0))
        self.end = self.skip + int(o["max_records"]) if o.get("max_records") else None
        self.total = int(o["total"]) if o.get("total") else None
        self.parallel = max(1, int(o.get("parallel", 4)))
        self.on_failure = o.get("on_failure", "fail")
        if self.on_failure not in ("fail", "land"):
            raise ValueError("option 'on_failure' is 'fail' or 'land'")
        self.timeout = float(o.get("timeout", 30))
        self.retries = max(1, int(o.get("retries", 3)))
        self.backoff = float(o.get("backoff", 1.0))
        self.min_interval = float(o.get("min_interval", 0.25))
        self.date_field = o.get("date_field", "report_date")
        self.run_id = int(o.get("run_id", 0))

    def page_url(self, skip: int, limit: int, **more: str) -> str:
        params = []
        if self.api_key:
            params.append(("api_key", self.api_key))
        if self.search:
            params.append(("search", self.search))
        params += [*more.items(), ("limit", str(limit)), ("skip", str(skip))]
        query = urllib.parse.urlencode(params, safe=":[]*+")
        sep = "&" if "?" in self.url else "?"
        return f"{self.url}{sep}{query}"


class PagedApiReader(DataSourceReader):
    transport = staticmethod(http_fetch)

    def __init__(self, settings: _Settings, transport=None):
        self.s = settings
        if transport is not None:
            self.transport = transport

    def _attempts(self, skip: int, limit: int, **more: str):
        """Yield (row, status, body) for each attempt at one page."""
        url = self.s.page_url(skip, limit, **more)
        for attempt in range(1, self.s.retries + 1):
            status, body = self.transport(url, self.s.timeout, run_id=self.s.run_id, skip=skip, attempt=attempt)
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield (self.s.run_id, redact(url), skip, limit, attempt, now, status, body), status, body
            if not retryable(status) or attempt == self.s.retries:
                return
            time.sleep(self.s.backoff * 2 ** (attempt - 1))

    def _probe_total(self) -> int | None:
        for _, status, body in self._attempts(0, 1):
            if status == 200 and body:
                try:
                    return int(json.loads(body)["meta"]["results"]["total"])
                except (ValueError, KeyError, TypeError):
                    return None
        return None

    def partitions(self):
        total = self.s.total if self.s.total is not None else self._probe_total()
        if total is None:
            return [InputPartition((None, self.s.min_interval))]
        n = total if self.s.end is None else min(total, self.s.end)
        skips = list(range(self.s.skip, n, self.s.limit))
        groups = [skips[i :: self.s.parallel] for i in range(min(self.s.parallel, len(skips)))] or [[]]
        # Partitions run side by side; each waits longer so the sum stays within the rate.
        interval = self.s.min_interval * len(groups)
        return [InputPartition((g, interval)) for g in groups]

    def _page_limit(self, skip: int) -> int:
        return self.s.limit if self.s.end is None else max(0, min(self.s.limit, self.s.end - skip))

    def read(self, partition):
        skips, interval = partition.value
        sequential = skips is None
        skip = self.s.skip
        queue = [] if sequential else list(skips)
        while True:
            if sequential:
                if self.s.end is not None and skip >= self.s.end:
                    return
            elif not queue:
                return
            else:
                skip = queue.pop(0)
            limit = self._page_limit(skip)
            if limit == 0:
                return
            results = None
            for row, status, body in self._attempts(skip, limit):
                yield row
                last = status
                if status == 200 and body:
                    try:
                        results = json.loads(body).get("results")
                    except (ValueError, AttributeError):
                        results = None
            if last not in (200, 404) and self.s.on_failure == "fail":
                raise RuntimeError(f"the page at offset {skip} was given up with status {last}")
            if sequential:
                if last != 200 or isinstance(results, list) and len(results) < limit:
                    return
                skip += limit
            time.sleep(interval)


class PagedApiStreamReader(DataSourceStreamReader):
    """Pages as micro-batches. The driver only asks for totals and the newest date; tasks fetch the pages.

    An offset holds the first date of a search (``""`` for all records), the records read of
    it, and the newest date known when it began with the number of records on that date.
    """

    def __init__(self, options: dict, transport=None):
        self.options = {k.lower(): v for k, v in options.items()}
        self.transport = transport
        self.at: dict | None = None

    def _reader(self, since: str, until: str = "99991231", **more) -> PagedApiReader:
        s = _Settings({**self.options, **more, "max_records": None, "skip": 0})
        dated = f"{s.date_field}:[{since} TO {until}]" if since else None
        s.search = " AND ".join(filter(None, (s.search, dated))) or None
        return PagedApiReader(s, self.transport)

    def _first_page(self, reader: PagedApiReader, **more: str) -> dict:
        """The answer to a request for one record; a search without any counts none."""
        for _, status, body in reader._attempts(0, 1, **more):
            if status == 200 and body:
                return json.loads(body)
        if status == 404:
            return {"meta": {"results": {"total": 0}}, "results": []}
        raise RuntimeError(f"the service gave no total: status {status}")

    def _total(self, since: str, until: str = "99991231") -> int:
        return int(self._first_page(self._reader(since, until))["meta"]["results"]["total"])

    def _search(self, since: str) -> dict:
        """The offset at which a new search begins."""
        reader = self._reader(since)
        newest = self._first_page(reader, sort=f"{reader.s.date_field}:desc")["results"]
        until = newest[0].get(reader.s.date_field) or since if newest else since
        return {"since": since, "read": 0, "until": until, "last_day": self._total(until, until) if until else 0}

    def initialOffset(self) -> dict:
        return {"since": "", "read": 0, "until": "", "last_day": 0}

    def latestOffset(self) -> dict:
        at = self.at or self.initialOffset()
        total = self._total(at["since"])
        if not at["until"]:
            at = self._search("")
        elif at["read"] >= total:
            following = self._search(at["until"])
            if (following["until"], following["last_day"]) == (at["until"], at["last_day"]):
                return at  # nothing new
            at, total = following, self._total(following["since"])
        most = self.options.get("max_records")
        self.at = {**at, "read": min(total, at["read"] + int(most)) if most else total}
        return self.at

    def partitions(self, start: dict, end: dict):
        self.at = end  # after a restart, Spark tells the last offset by an empty range
        same = all(start[k] == end[k] for k in ("since", "until")) or not start["until"]
        first = start["read"] if same else 0
        s = self._reader("").s
        skips = list(range(first, end["read"], s.limit))
        groups = [skips[i :: s.parallel] for i in range(min(s.parallel, len(skips)))]
        return [InputPartition((end["since"], end["read"], g, s.min_interval * len(groups))) for g in groups]

    def read(self, partition):
        since, end, skips, interval = partition.value
        reader = self._reader(since)
        reader.s.end = end
        return reader.read(InputPartition((skips, interval)))


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", ...).load()``."""

    transport = None

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return LANDED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(_Settings(self.options), self.transport)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PagedApiStreamReader(dict(self.options), self.transport)


def register(spark, transport=None) -> str:
    """Register the source (optionally with another transport, e.g. a recorded-response replay)."""
    from keyfeed.workspace import ship_package_by_value

    ship_package_by_value()
    if transport is None:
        spark.dataSource.register(PagedApiDataSource)
    else:
        bound = type("PagedApiDataSource", (PagedApiDataSource,), {"transport": staticmethod(transport)})
        spark.dataSource.register(bound)
    return PagedApiDataSource.name()


def service_fetch(urls: dict[int, str], transport=http_fetch, date_field: str = "report_date", **options):
    """A fetch function for ``sync_service``: asks each endpoint, page after page, for records since a date.

    ``urls`` gives the address of each endpoint id; ``options`` are those of the data
    source; with ``max_records``, one call reads so many of each endpoint. Endpoints are
    asked side by side by up to ``parallel`` tasks, which share the request rate.
    """
    tasks = min(_Settings({**options, "url": "-"}).parallel, max(1, len(urls)))

    def settings(endpoint: int, from_date: str | None, skip: int) -> _Settings:
        search = f"{date_field}:[{from_date} TO 99991231]" if from_date else ""
        return _Settings({**options, "url": urls[endpoint], "search": search, "run_id": endpoint, "on_failure": "land", "skip": skip})

    def pages(batches):
        import pandas as pd

        columns = ["endpoint_id", "request_url", "skip", "page_limit", "attempt", "fetched_at", "http_status", "body"]
        for batch in batches:
            for endpoint, from_date, skip in batch[["endpoint_id", "from_date", "skip"]].itertuples(index=False):
                s = settings(endpoint, from_date, skip)
                one_by_one = InputPartition((None, s.min_interval * tasks))
                for row in PagedApiReader(s, transport).read(one_by_one):
                    yield pd.DataFrame([row], columns=columns).astype({"http_status": "Int32"})

    def fetch(requests):
        from keyfeed.workspace import ship_package

        ship_package(requests.sparkSession)
        schema = LANDED_SCHEMA.replace("run_id", "endpoint_id")
        return requests.repartition(tasks, "endpoint_id").mapInPandas(pages, schema)

    return fetch


def land(fetched, base: str):
    """Write fetched pages once as a new Parquet version under ``base`` and return the landed table.

    Every action on an API read would fetch again; downstream jobs read the
    landed copy instead, which also gives each page row a ``page_id``. Ids go on
    from those of earlier landings under ``base``.
    """
    from pyspark.sql import functions as F

    from keyfeed.workspace import latest_version, new_version

    spark = fetched.sparkSession
    last = None
    if latest_version(spark, base) is not None:
        last = spark.read.parquet(base).agg(F.max("page_id")).first()[0]
    path = new_version(base)
    page_id = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    fetched.withColumn("page_id", page_id).write.parquet(path)
    return spark.read.parquet(path)
