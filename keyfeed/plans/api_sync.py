"""From a paged service to a synced table: fetch, land, check, upsert, save where to go on.

A service has endpoints with records of their own. A search asks an endpoint for what it
reported since its saved date, or for everything the first time, page after page. A run
may read only part of a search: because of a cap, a failed page or a stop. The saved state
then holds the date that the search asks for and the offset of the first unread page, and
the next run goes on there. The date moves only when a search has been read to its end.

A fetch may read many runs of a search at once. They are written together, each as a step
of its own in the table and with a saved state of its own, so a long search in small runs costs a few
jobs instead of a few for every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed.operators.feed import KEY, stamp
from keyfeed.operators.flatten import flatten, split_elements
from keyfeed.operators.pages import fetch_outcomes, parsed_elements
from keyfeed.operators.sync import accepted_report_days
from keyfeed.plans.sync import save_state, saved_state, write_version
from keyfeed.table_versions import STEP, add_changes, folded, from_text, read_version, whole_table
from keyfeed.workspace import checkpointed, new_version, sub

#: Takes requests (endpoint_id, from_date as YYYYMMDD or NULL, skip, run) and returns one row per attempt at a page:
#: endpoint_id, skip, page_limit, attempt, fetched_at, http_status, body. It starts at ``skip``; after a page that
#: fails, an endpoint is asked no further in this run. A fetch that reads several runs of a search also returns
#: ``run``, which counts on from the request's; each run begins at the first page that the one before left unread.
Fetch = Callable[[DataFrame], DataFrame]

#: ``skip`` is NULL between searches; else ``from_date`` belongs to the search and ``newest`` is its newest date so far.
#: ``run`` is the endpoint's last run; ``read_version`` with ``step`` gives its rows as they were after that run.
STATE = (
    "endpoint_id bigint, cursor date, from_date date, skip bigint, newest date, searches bigint, failed boolean, "
    "run bigint, table_version string, step bigint"
)
KEYS = ("endpoint_id", KEY)


def service_state(spark: SparkSession, job_dir: str) -> DataFrame:
    """Where each endpoint of the job stands: no rows before its first run."""
    state = saved_state(spark, sub(job_dir, "state"), STATE)
    if state is None:
        return spark.createDataFrame([], STATE)
    return state.groupBy("endpoint_id").agg(F.max_by(F.struct(*state.columns), "run").alias("last")).select("last.*")


def next_requests(endpoints: DataFrame, state: DataFrame) -> DataFrame:
    """What to ask each endpoint next: (endpoint_id, from_date as DATE, skip, run)."""
    asked = F.when(F.col("skip").isNull(), F.col("cursor")).otherwise(F.col("from_date"))
    known = state.select("endpoint_id", asked.alias("from_date"), "skip", "run")
    joined = endpoints.select("endpoint_id").distinct().join(known, "endpoint_id", "left")
    skip, run = F.coalesce("skip", F.lit(0)).cast("bigint"), (F.coalesce("run", F.lit(0)) + 1).cast("bigint")
    return joined.select("endpoint_id", "from_date", skip.alias("skip"), run.alias("run"))


def _ends(pages: DataFrame) -> DataFrame:
    """For each endpoint and run, the first unread offset, or NULL where the search has ended, and whether a page failed."""
    records = F.coalesce(F.json_array_length(F.get_json_object("body", "$.results")), F.col("page_limit"))
    sizes = pages.groupBy("run_id", "skip").agg(F.max_by(F.struct("page_limit", records.alias("records")), "attempt").alias("size"))
    last = fetch_outcomes(pages).join(sizes, ["run_id", "skip"]).groupBy("run_id").agg(
        F.max(F.struct("skip", "outcome", "last_status", "size.page_limit", "size.records")).alias("last")
    )
    ended = (F.col("last.last_status") == 404) | (F.col("last.records") < F.col("last.page_limit"))
    failed = F.col("last.outcome") != "ok"
    after = F.when(failed, F.col("last.skip")).when(~ended, F.col("last.skip") + F.col("last.page_limit"))
    return last.select("run_id", after.alias("unread"), failed.alias("failed_now"))


def sync_service(
    spark: SparkSession,
    endpoints: DataFrame,
    fetch: Fetch,
    job_dir: str,
    columns: tuple[str, ...] = (),
    synced_at: str | None = None,
) -> DataFrame:
    """One run of all ``endpoints`` (a column ``endpoint_id``) into the job's table, one row per endpoint and key.

    ``columns`` are record columns that the table has even if no record does. Every
    answer is landed, rejected records go to ``quarantine`` with a reason, and
    endpoints with a failed page are listed under ``failed``. The last record of a
    key in the order of runs and pages replaces its whole row; ``_run`` tells its run. The
    state is saved after the table, so a run that is cut short is done again.

    If ``fetch`` reads several runs at once, each run's changes are a step of the table and
    each run's state is saved.
    """
    before = checkpointed(service_state(spark, job_dir))
    last = before.agg(F.max("run").alias("run"), F.max_by("table_version", "run").alias("table_version")).first()
    requests = checkpointed(next_requests(endpoints, before))
    landed = fetch(requests.withColumn("from_date", F.date_format("from_date", "yyyyMMdd"))).withColumn("page_id", F.monotonically_increasing_id())
    several = "run" in landed.columns
    pages = write_version(landed, sub(job_dir, "landed"))
    # The page operators tell runs apart by run_id; here each endpoint has runs of its own.
    run = F.col("run") if several else F.lit(1 + (last["run"] or 0))
    pages = pages.withColumn("run_id", F.struct("endpoint_id", run.cast("bigint").alias("run"))).drop("endpoint_id", "run")
    failed = fetch_outcomes(pages).where("outcome != 'ok'").select("run_id.endpoint_id", "skip", "last_status", "outcome")
    failed.write.parquet(new_version(sub(job_dir, "failed")))

    accepted, rejected, leaves = split_elements(checkpointed(parsed_elements(pages)))
    rejected = rejected.withColumn("run_id", F.col("run_id.endpoint_id")).withColumnRenamed("run_id", "endpoint_id")
    rejected.write.parquet(new_version(sub(job_dir, "quarantine")))
    flat = flatten(accepted, ["run_id", "skip", "position"], list(columns), leaves=leaves, declared=(KEY, *columns))
    order = Window.partitionBy("run_id", KEY).orderBy(F.desc("skip"), F.desc("position"))
    newest = flat.withColumn("__rn", F.row_number().over(order)).where("__rn = 1").drop("__rn", "skip", "position")
    newest = newest.select(F.col("run_id.endpoint_id").alias("endpoint_id"), *newest.drop("run_id").columns, F.col("run_id.run").alias("_run"))
    batch = stamp(newest, synced_at)
    version = from_text(last["table_version"]) if last["table_version"] else None
    if several:
        if version is None:
            path = new_version(sub(job_dir, "table"))
            batch.limit(0).write.parquet(path)
            version = whole_table(spark, path)
        # Folded before, not after: a whole copy no longer tells what each run changed.
        version = folded(spark, version, job_dir, KEYS)
        steps = version.steps
        version = add_changes(version, batch.withColumn(STEP, F.col("_run")).hint("rebalance", STEP), job_dir, KEYS)
        step = F.col("run") + steps
    else:
        if version is None:
            path = new_version(sub(job_dir, "table"))
            batch.write.parquet(path)
            version = whole_table(spark, path)
        else:
            version = folded(spark, add_changes(version, batch, job_dir, KEYS), job_dir, KEYS)
        step = F.lit(version.steps)

    days = accepted_report_days(accepted).groupBy("run_id").agg(F.max("report_day").alias("day"))
    known = before.select("endpoint_id", "cursor", "newest", "searches")
    ended = _ends(pages).join(days, "run_id", "left").select("run_id.*", "unread", "failed_now", "day")
    asked = requests.drop("run").join(ended, "endpoint_id").join(known, "endpoint_id", "left")
    so_far = Window.partitionBy("endpoint_id").orderBy("run")  # a few columns of each run
    found, going_on = F.greatest("newest", F.max("day").over(so_far)), F.col("unread").isNotNull()
    after = asked.withColumn("found", found).select(
        "endpoint_id",
        F.when(going_on, F.col("cursor")).otherwise(F.greatest("cursor", "found")).alias("cursor"),
        F.when(going_on, F.col("from_date")).alias("from_date"),
        F.col("unread").alias("skip"),
        F.when(going_on, F.col("found")).alias("newest"),
        (F.coalesce("searches", F.lit(0)) + F.when(going_on, 0).otherwise(1)).cast("bigint").alias("searches"),
        F.col("failed_now").alias("failed"),
        "run",
        step.cast("bigint").alias("step"),
    )
    others = before.join(requests.select("endpoint_id"), "endpoint_id", "left_anti").withColumn("step", F.lit(version.steps).cast("bigint"))
    state = after.unionByName(others.select(after.columns)).withColumn("table_version", F.lit(version.text()))
    save_state(spark, state, sub(job_dir, "state"))
    return read_version(spark, version, KEYS)


def sync_service_to_end(
    spark: SparkSession, endpoints: DataFrame, fetch: Fetch, job_dir: str, columns: tuple[str, ...] = (), synced_at: str | None = None
) -> DataFrame:
    """Runs ``sync_service`` until every endpoint's search has ended or has met a page that fails.

    With a fetch function that reads a bounded number of records at a time, a long search is
    saved as it goes, and a call after a stop goes on where the last finished run ended.
    """
    table = sync_service(spark, endpoints, fetch, job_dir, columns, synced_at)
    while True:
        left = service_state(spark, job_dir).where("skip IS NOT NULL AND NOT failed").join(endpoints, "endpoint_id", "left_semi")
        if left.isEmpty():
            return table
        table = sync_service(spark, left, fetch, job_dir, columns, synced_at)
