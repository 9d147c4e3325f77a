"""Streaming over landed API pages: checkpointed sync, quarantine, progress and cursor.

One ``foreachBatch`` step runs the batch operators on each micro-batch of
pages and writes what the job asks for, each under ``<out>/batch=<id>``:

* ``changes``    accepted records flattened with the batch's own discovered
                 schema, newest per key within the batch, with their arrival
                 order; later batches may add columns (schema widening).
* ``quarantine`` rejected elements and bad pages with a reason.
* ``progress``   accepted records per good page attempt.
* ``cursor``     per connection, the greatest of the previous cursor and the
                 batch's newest valid report date, written after the other
                 outputs so it never runs ahead of the data.

Readers merge the batch folders: the newest version per key by arrival order
(so the order in which pages were read does not matter), the highest good
attempt per page, the greatest cursor per connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed.functions import iso_midnight
from keyfeed.operators import flatten as flat_ops
from keyfeed.operators import pages as page_ops
from keyfeed.operators.feed import KEY, latest_per_key, stamp
from keyfeed.operators.merge import upsert_newest
from keyfeed.operators.ordered import running_sum
from keyfeed.operators.sync import PAGE_ORDER, accepted_report_days
from keyfeed.plans.pages import DECLARED_NAMES
from keyfeed.plans.sync import write_version
from keyfeed.sources.tables import RECALL_PAGES, RECALL_TABLE, SYNC_RUNS, read_table
from keyfeed.streaming.common import batch_dir, compact, read_batches, read_changes, run_until_caught_up, stream_table, write_batch
from keyfeed.workspace import checkpointed, new_job_dir, sub

OUTPUTS = ("changes", "quarantine", "progress", "cursor")
QUARANTINE_SCHEMA = "page_id bigint, run_id bigint, position int, recall_number string, reason string, batch bigint"
PROGRESS_SCHEMA = "page_id bigint, run_id bigint, skip bigint, attempt int, records bigint, batch bigint"
CURSOR_SCHEMA = "connection_id string, cursor date, batch bigint"


def _apply_batch(
    spark: SparkSession,
    pages: DataFrame,
    batch_id: int,
    job_dir: str,
    outputs: tuple[str, ...],
    preferred: list[str],
    runs: DataFrame,
    compact_every: int = 10,
    declared: tuple[str, ...] = (),
) -> None:
    parsed = checkpointed(page_ops.parsed_elements(pages))
    accepted, rejected, leaves = flat_ops.split_elements(parsed)
    if "quarantine" in outputs:
        write_batch(rejected, sub(job_dir, "quarantine"), batch_id)
    if "changes" in outputs:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, sub(job_dir, "changes"), KEY, list(PAGE_ORDER), batch_id - 1)
        flat = flat_ops.flatten(accepted, list(PAGE_ORDER), preferred, leaves=leaves, declared=declared)
        newest = latest_per_key(flat, KEY, PAGE_ORDER)
        write_batch(newest, sub(job_dir, "changes"), batch_id)
    if "progress" in outputs:
        counted = parsed.where("good").select("page_id", "run_id", "skip", "attempt").distinct()
        per_page = accepted.groupBy("page_id").agg(F.count(F.lit(1)).alias("records"))
        progress = counted.join(per_page, "page_id", "left").select(
            "page_id", "run_id", "skip", "attempt", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
        )
        write_batch(progress, sub(job_dir, "progress"), batch_id)
    if "cursor" in outputs:
        newest_day = accepted_report_days(accepted).join(runs, "run_id").groupBy("connection_id").agg(
            F.max("report_day").alias("cursor"), F.count(F.lit(1)).alias("__n")
        )
        # Every batch writes all cursors so far, so the one before holds what is needed.
        before = read_batches(spark, sub(job_dir, "cursor"), CURSOR_SCHEMA, batch_id - 2).where(F.col("batch") < batch_id)
        merged = (
            before.select("connection_id", "cursor")
            .unionByName(newest_day.select("connection_id", "cursor"))
            .groupBy("connection_id")
            .agg(F.max("cursor").alias("cursor"))
        )
        write_batch(merged, sub(job_dir, "cursor"), batch_id)


def run_page_stream(
    spark: SparkSession,
    root: str,
    job_dir: str,
    outputs: tuple[str, ...] = OUTPUTS,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
) -> None:
    """Run (or resume from its checkpoint) the page stream until every available file is read."""
    preferred = read_table(spark, root, RECALL_TABLE).columns
    runs = read_table(spark, root, SYNC_RUNS).select("run_id", "connection_id")
    stream = stream_table(spark, root, RECALL_PAGES, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(spark, batch, batch_id, job_dir, outputs, preferred, runs, compact_every, DECLARED_NAMES)

    q = (
        stream.writeStream.option("checkpointLocation", sub(job_dir, "checkpoint"))
        .foreachBatch(step)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def synced_table(spark: SparkSession, root: str, job_dir: str, synced_at: str | None = None) -> DataFrame:
    """Base table upserted with the newest version per key over all written batches."""
    base = read_table(spark, root, RECALL_TABLE)
    try:
        changes = read_changes(spark, sub(job_dir, "changes"))
    except LookupError:  # no page has come yet
        return base
    return upsert_newest(base, stamp(changes, synced_at), PAGE_ORDER)


def sync_stream_checkpointed(
    spark,
    root,
    job_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    synced_at: str | None = None,
    compact_every: int = 10,
):
    """Streaming sync of landed pages into the recall table, resumable from its checkpoint."""
    job_dir = job_dir or new_job_dir(spark, "sync_stream_checkpointed")
    run_page_stream(spark, root, job_dir, ("changes", "quarantine", "cursor"), max_files_per_trigger, compact_every)
    return write_version(synced_table(spark, root, job_dir, synced_at), sub(job_dir, "table"))


def stream_rejects_quarantine(spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None):
    """The quarantine of rejected records and bad pages, filled batch by batch."""
    job_dir = job_dir or new_job_dir(spark, "stream_rejects_quarantine")
    run_page_stream(spark, root, job_dir, ("quarantine",), max_files_per_trigger)
    return read_batches(spark, sub(job_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch")


def stream_sync_progress(spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Records per counted page and the running total per run, from the streamed pages."""
    job_dir = job_dir or new_job_dir(spark, "stream_sync_progress")
    run_page_stream(spark, root, job_dir, ("progress",), max_files_per_trigger)
    rows = read_batches(spark, sub(job_dir, "progress"), PROGRESS_SCHEMA)
    w = Window.partitionBy("run_id", "skip").orderBy(F.desc("attempt"), F.desc("page_id"))
    counted = rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    rows = counted.select("run_id", "skip", "records")
    return running_sum(rows, "run_id", ["skip"], "records", "running_total", page_ops.page_slice())


def stream_cursor_advance(spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Each connection's date cursor, advanced batch by batch and never moved backwards."""
    job_dir = job_dir or new_job_dir(spark, "stream_cursor_advance")
    run_page_stream(spark, root, job_dir, ("cursor",), max_files_per_trigger)
    cursors = read_batches(spark, sub(job_dir, "cursor"), CURSOR_SCHEMA)
    return cursors.groupBy("connection_id").agg(iso_midnight(F.max("cursor")).alias("cursor"))


__all__ = ["batch_dir", "run_page_stream"]
