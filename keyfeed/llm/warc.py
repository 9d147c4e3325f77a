"""Writing web pages to WARC archives, and reading captures back.

Each page becomes a request, a response and a metadata record, tied together by
the response's record id in WARC-Concurrent-To. A payload that occurs again is
stored once: later captures are ``revisit`` records that name its digest.

Archives are text files whose lines are records, with the two line breaks that
end a WARC record as the line separator, so Spark's own writer and any file
system it knows serve. Each file is one gzip stream.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyfeed.workspace import checkpointed, ship_package

_BREAK = "\r\n"
#: Payloads smaller than this many bytes are always stored again.
LEAST_SHARED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, record_id: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """A WARC record without the line breaks after it; fields that are NULL are left out."""
    head = [F.lit(f"WARC/1.1{_BREAK}WARC-Type: {kind}{_BREAK}WARC-Record-ID: "), record_id]
    for name, value in fields.items():
        head.append(F.coalesce(F.concat(F.lit(f"{_BREAK}{name}: "), value), F.lit("")))
    head.append(F.lit(f"{_BREAK}Content-Type: {content_type}{_BREAK}Content-Length: "))
    return F.concat(*head, F.octet_length(block).cast("string"), F.lit(_BREAK * 2), block)


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")


def _repeats(pages: DataFrame) -> DataFrame:
    """The pages whose payload another page stores: id, digest and the URL of the page that does."""
    large = pages.where((F.col("bytes") >= LEAST_SHARED) & F.col("id").isNotNull())
    stored = large.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "url")).alias("stored")).where("n > 1")
    again = large.select("id", "digest").join(stored.select("digest", "stored"), "digest").where("id > stored.id")
    return again.groupBy("id", "digest").agg(F.first("stored.url").alias("stored_url"), F.lit(True).alias("again"))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", file_bytes: int = 32 << 20
) -> None:
    """Writes every page to new archives in ``folder``, each of about ``file_bytes`` before compression.

    NULL pages have an empty payload. Of equal payloads of at least LEAST_SHARED
    bytes, the one with the smallest id is stored; rows that repeat that id store it
    too. Pages with a NULL id are stored and never referred to.
    """
    page = pages.select(
        F.col(id_col).alias("id"),
        _one_line(F.col(url_col)).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload"),
    )
    page = page.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    known = checkpointed(page.select("id", "url", "digest", F.octet_length("payload").alias("bytes")))
    count, size = known.agg(F.count("*"), F.sum(F.col("bytes") + 1000)).first()
    page = page.join(_repeats(known), ["id", "digest"], "left").withColumn("key", F.expr("uuid()"))

    def record_id(digit: int) -> Column:
        """An id of the page's own; the last digit tells its records apart."""
        return F.concat(F.lit("<urn:uuid:"), F.substring("key", 1, 35), F.lit(f"{digit}>"))

    def unless_empty(value: Column) -> Column:
        return F.when(value != "", value)

    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    fields = {"WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": unless_empty(F.col("url"))}
    beside = fields | {"WARC-Concurrent-To": record_id(2)}
    stored = fields | {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest"))}
    revisit = stored | {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": unless_empty(F.col("stored_url")),
    }
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))
    path = F.coalesce(unless_empty(F.regexp_extract("url", r"^\w+://[^/?#]+([^#]*)", 1)), F.lit("/"))
    asked = F.concat(F.lit("GET "), path, F.lit(f" HTTP/1.1{_BREAK}Host: "), host, F.lit(_BREAK * 2))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_BREAK * 2),
    )
    answer = "application/http;msgtype=response"
    page_id = F.coalesce(F.concat(F.lit("page-id: "), _one_line(F.col("id")), F.lit(_BREAK)), F.lit(""))
    records = F.concat_ws(
        _BREAK * 2,
        _record("request", record_id(1), beside, "application/http;msgtype=request", asked),
        F.when(F.col("again"), _record("revisit", record_id(2), revisit, answer, head)).otherwise(
            _record("response", record_id(2), stored, answer, F.concat(head, F.col("payload")))
        ),
        _record("metadata", record_id(3), beside, "application/warc-fields", page_id),
    )
    per_file = max(1, file_bytes * count // max(1, size or 1))
    page.select(records.alias("value")).write.options(
        lineSep=_BREAK * 2, compression="gzip", maxRecordsPerFile=per_file
    ).text(folder)


_SCHEMA = pa.schema([
    ("type", pa.string()),
    ("record_id", pa.string()),
    ("concurrent_to", pa.string()),
    ("target_uri", pa.string()),
    ("payload_digest", pa.string()),
    ("refers_to_uri", pa.string()),
    ("http_head", pa.string()),
    ("payload", pa.binary()),
])
#: The header fields that fill the first columns.
_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-concurrent-to",
    "warc-target-uri",
    "warc-payload-digest",
    "warc-refers-to-target-uri",
)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an archive, gzipped (in any number of parts) or not, as rows of ``_SCHEMA``."""
    if data[:2] == b"\x1f\x8b":
        plain = []
        while data:
            unzip = zlib.decompressobj(31)
            plain.append(unzip.decompress(data))
            if not unzip.eof:
                raise ValueError("a gzipped WARC archive is cut short")
            data = unzip.unused_data
        data = b"".join(plain)
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or data[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        lines = (line.partition(b":") for line in data[at:end].split(b"\r\n")[1:])
        fields = {name.strip().lower().decode(): value.strip().decode() for name, _, value in lines}
        start = end + 4
        at = start + int(fields["content-length"])
        if at > len(data):
            raise ValueError("the last WARC record is cut short")
        head = None
        if fields.get("content-type", "").startswith("application/http"):
            body = data.find(b"\r\n\r\n", start, at) + 4
            if body >= 4:
                head, start = data[start : body - 4].decode("latin-1"), body
        yield (*map(fields.get, _FIELDS), head, data[start:at])
        at += 4


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), _SCHEMA, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=_SCHEMA)

    for files in batches:
        for archive in files["content"]:
            rows, size = [], 0
            for row in parse_archive(archive.as_py()):
                rows.append(row)
                size += len(row[-1])
                if size > 8 << 20:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, one row each; a damaged archive fails the read.

    ``payload`` is the body of an HTTP message, and the whole block of other records.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read, from_arrow_schema(_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its ``request``, ``response`` and ``metadata`` records nested side by side.

    Request and metadata records belong to the response or revisit that they name
    in ``concurrent_to``. What a capture lacks is NULL; of several records of one
    kind, one is kept. Each nested record has the other columns of ``records``.
    """
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    parts = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    kinds = [kind for kinds in parts.values() for kind in kinds]
    together = records.where(F.col("type").isin(kinds)).groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
    return together.agg(*(F.first(F.when(F.col("type").isin(k), record), ignorenulls=True).alias(name) for name, k in parts.items()))


def archive_and_verify(pages: DataFrame, folder: str, id_col: str = "page_id", **columns: str) -> DataFrame:
    """Writes pages to archives, reads these back and says for each page what they hold.

    The bytes and SHA-256 are those of the payload as read, for a revisit those of
    the payload that it refers to; ``refers_to`` is the id of the page that stores it.
    """
    write_archives(pages, folder, id_col, **columns)
    records = read_records(pages.sparkSession, folder)
    about = F.when(F.col("type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page-id: ([^\r\n]*)", 1))
    short = records.select(
        "type", "record_id", "concurrent_to", "payload_digest", about.alias("about"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("sha256"),
    )
    kind = pages.schema[id_col].dataType
    captures = assemble_captures(short).select(
        F.nullif("metadata.about", F.lit("")).cast(kind).alias("id"),
        "response.type", "response.payload_digest", "response.bytes", "response.sha256",
    )
    captures = checkpointed(captures)
    stored = captures.where("type = 'response' AND id IS NOT NULL").groupBy("payload_digest")
    stored = stored.agg(F.min(F.struct("id", "bytes", "sha256")).alias("stored"))
    first = captures.where("type = 'response'").withColumn("stored", F.lit(None).cast(stored.schema["stored"].dataType))
    every = first.unionByName(captures.where("type = 'revisit'").join(stored, "payload_digest", "left"))
    return every.select(
        F.col("id").alias(id_col),
        F.coalesce("stored.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("stored.sha256", "sha256").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("stored.id").alias("refers_to"),
    )
