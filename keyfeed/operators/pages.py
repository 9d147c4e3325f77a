"""Landed API responses: one row per request attempt.

A page body is parsed ONCE into a VARIANT (``try_parse_json``), which both
validates it (truncated text gives NULL) and gives direct access to the
``results`` array and ``meta.results.total``. A *good* page has status 200 and
a body that is a JSON object holding a ``results`` array. Its elements are
exploded with their 0-based position; each element stays a VARIANT, so later
steps read fields without parsing text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfeed.operators.ordered import previous_value
from keyfeed.workspace import checkpointed

PAGE_COLUMNS = ("page_id", "run_id", "skip", "page_limit", "attempt", "fetched_at")
RETRYABLE = (429,)
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def page_slice():
    """Cuts a run's pages, in the order of ``skip``, into slices of a million records."""
    return F.floor(F.col("skip") / 1_000_000)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``__body`` (VARIANT), ``__results`` (ARRAY<VARIANT>) and ``good`` to pages with status 200.

    Of a name that a JSON object repeats, the last value counts.
    """
    conf = pages.sparkSession.conf
    before = conf.get(_REPEATED_NAMES, "false")
    conf.set(_REPEATED_NAMES, "true")  # read when the plan is analysed, which is now
    try:
        parsed = pages.where(F.col("http_status") == 200).withColumn("__body", F.try_parse_json("body"))
    finally:
        conf.set(_REPEATED_NAMES, before)
    results = F.try_variant_get("__body", "$.results", "array<variant>")
    return parsed.withColumn("__results", results).withColumn("good", F.col("__results").isNotNull())


def good_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).where("good")


def parsed_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each page with status 200: page columns, ``good``, ``position`` and ``element`` (VARIANT).

    A page that isn't good, or whose results are empty, gives one row without
    position. Written once, this serves accepted records, rejects and bad pages.
    """
    keep = [c for c in PAGE_COLUMNS if c in pages.columns]
    rows = parse_pages(pages).select(*keep, "good", F.posexplode_outer("__results").alias("position", "element"))
    return rows.withColumn("position", F.col("position").cast("int"))


def elements(pages: DataFrame) -> DataFrame:
    """One row per element of each good page's results: page columns, ``position`` and ``element`` (VARIANT)."""
    return parsed_elements(pages).where("position IS NOT NULL").drop("good")


def element_json(element: str = "element"):
    """The element as JSON text; a JSON null element gives NULL."""
    return F.when(~F.is_variant_null(F.col(element)), F.to_json(F.col(element)))


def unnest_pages(pages: DataFrame) -> DataFrame:
    return elements(pages).select("page_id", "run_id", "skip", "position", element_json().alias("record"))


def is_retryable(status) -> "F.Column":
    s = F.col(status) if isinstance(status, str) else status
    return s.isNull() | s.isin(*RETRYABLE) | s.between(500, 599)


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per requested page (run, skip): attempts, the last attempt's status, and ok / gave_up / fatal.

    One aggregation: ``max_by`` picks the status of the highest attempt and a
    conditional count finds non-retryable failures.
    """
    fatal = ~F.col("http_status").isin(200, 404) & ~is_retryable("http_status")
    agg = pages.groupBy("run_id", "skip").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", "attempt").alias("last_status"),
        F.count_if(F.coalesce(fatal, F.lit(False))).alias("__fatal"),
    )
    outcome = (
        F.when(F.col("last_status").isin(200, 404), "ok")
        .when(F.col("__fatal") > 0, "fatal")
        .otherwise("gave_up")
    )
    return agg.select("run_id", "skip", "attempts", F.col("last_status").cast("int").alias("last_status"), outcome.alias("outcome"))


def latest_attempts(good: DataFrame) -> DataFrame:
    """For each (run, skip), only the attempt with the highest number."""
    w = Window.partitionBy("run_id", "skip").orderBy(F.desc("attempt"), F.desc("page_id"))
    return good.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def sequence_gaps(pages: DataFrame) -> DataFrame:
    """Per run with a good page: announced total, page size, good pages, records and missing offsets.

    Missing offsets come from the gaps between consecutive good offsets (found
    with ``previous_value``, which splits a run with many pages across tasks),
    and only the missing ones are generated, so the work grows with the pages
    that exist and the pages that are missing, never with an enumeration of
    every expected offset in one row.
    """
    # Only numbers go on from here; they are kept, as several branches below read them.
    numbers = good_pages(pages).select(
        "page_id",
        "run_id",
        "skip",
        "page_limit",
        "attempt",
        F.try_variant_get("__body", "$.meta.results.total", "bigint").alias("__total"),
        F.size("__results").alias("__n"),
    )
    good = latest_attempts(checkpointed(numbers))
    first = F.min_by(F.struct("__total", "page_limit"), "skip")
    per_run = (
        good.groupBy("run_id")
        .agg(
            first.alias("__first"),
            F.count(F.lit(1)).alias("pages_good"),
            F.sum("__n").cast("bigint").alias("records"),
        )
        .select("run_id", F.col("__first.__total").alias("total"), F.col("__first.page_limit").alias("page_limit"), "pages_good", "records")
    )
    # Good offsets that lie on the expected grid 0, L, 2L, ... below total.
    on_grid = good.select("run_id", "skip").join(per_run.select("run_id", "total", "page_limit"), "run_id").where(
        (F.col("page_limit") > 0) & (F.col("skip") >= 0) & (F.col("skip") < F.col("total")) & (F.col("skip") % F.col("page_limit") == 0)
    )
    inner = previous_value(on_grid, "run_id", ["skip"], "skip", "__prev", page_slice()).select(
        "run_id",
        F.coalesce(F.col("__prev") + F.col("page_limit"), F.lit(0).cast("bigint")).alias("__from"),
        (F.col("skip") - F.col("page_limit")).alias("__to"),
        "page_limit",
    )
    last_on_grid = on_grid.groupBy("run_id").agg(F.max("skip").alias("__last"))
    tail = per_run.where((F.col("page_limit") > 0) & (F.col("total") > 0)).join(last_on_grid, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("__last") + F.col("page_limit"), F.lit(0).cast("bigint")).alias("__from"),
        # The largest grid offset below total.
        (((F.col("total") - 1) / F.col("page_limit")).cast("bigint") * F.col("page_limit")).alias("__to"),
        "page_limit",
    )
    gaps = inner.unionByName(tail).where(F.col("__from") <= F.col("__to"))
    missing = gaps.select(
        "run_id", F.explode(F.sequence("__from", "__to", "page_limit")).alias("skip")
    ).groupBy("run_id").agg(F.array_sort(F.collect_list("skip")).alias("missing_skips"))
    out = per_run.join(missing, "run_id", "left").withColumn(
        "missing_skips", F.coalesce(F.col("missing_skips"), F.array().cast("array<bigint>"))
    )
    complete = (F.size("missing_skips") == 0) & F.col("total").isNotNull()
    return out.select(
        "run_id", "total", "page_limit", "pages_good", "records", "missing_skips", complete.alias("complete")
    )


def redact_api_keys(pages: DataFrame, param: str = "api_key", mask: str = "***") -> DataFrame:
    """Replace the value of every ``api_key`` query parameter (up to the next ``&``) with ``***``."""
    pattern = rf"([?&]{param}=)[^&]*"
    return pages.select("page_id", F.regexp_replace("request_url", pattern, rf"$1{mask}").alias("request_url"))
