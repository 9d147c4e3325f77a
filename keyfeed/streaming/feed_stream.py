"""Streaming over the decoded feed: latest version per key, upsert, and class counts.

The latest version of a key is the newest by arrival order over all batches, so
a late-read older arrival never wins and no correction is ever dropped. Batches
write only the keys they hold; readers merge them, and every few batches the
changes are folded into a snapshot. The class counts come from joins of each batch with
these versions, and alerts from joins with the alerts so far, so no state is kept
outside the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed.operators.feed import ARRIVAL_ORDER, KEY, flatten_struct_column, latest_per_key, stamp
from keyfeed.operators.merge import upsert_newest
from keyfeed.plans.sync import write_version
from keyfeed.sources.tables import RECALL_FEED, RECALL_TABLE, read_table
from keyfeed.streaming.common import compact, read_batches, read_changes, run_until_caught_up, stream_table, write_batch
from keyfeed.workspace import checkpointed, new_job_dir, sub


def run_latest_per_key(
    spark: SparkSession,
    root: str,
    job_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
) -> None:
    """Run (or resume) the stream until it has read every available file.

    Each batch writes the newest arrival of each of its keys. No state is kept
    between batches: readers pick the newest over all of them.

    Every ``compact_every`` batches the committed change batches are folded
    into a snapshot, so readers never scan more than that many batch folders.
    """
    changes = sub(job_dir, "changes")
    stream = stream_table(spark, root, RECALL_FEED, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, changes, KEY, list(ARRIVAL_ORDER), batch_id - 1)
        write_batch(latest_per_key(batch), changes, batch_id)

    q = (
        stream.writeStream.option("checkpointLocation", sub(job_dir, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def current_versions(spark: SparkSession, job_dir: str, feed_columns: list[str]) -> DataFrame:
    """The newest emitted version of each key over all batches, in feed column order."""
    changes = read_changes(spark, sub(job_dir, "changes"))
    latest = latest_per_key(changes, KEY, ARRIVAL_ORDER)
    return latest.select(*feed_columns)


def stream_latest_per_key(
    spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None, compact_every: int = 10
):
    """Latest arrival of each recall number, maintained by a checkpointed stream."""
    job_dir = job_dir or new_job_dir(spark, "stream_latest_per_key")
    run_latest_per_key(spark, root, job_dir, max_files_per_trigger, compact_every)
    feed_columns = read_table(spark, root, RECALL_FEED).columns
    return flatten_struct_column(current_versions(spark, job_dir, feed_columns))


def stream_feed_upsert(
    spark,
    root,
    job_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    synced_at: str | None = None,
    compact_every: int = 10,
):
    """The recall table kept current from the streamed feed: base table plus the newest version per key."""
    job_dir = job_dir or new_job_dir(spark, "stream_feed_upsert")
    run_latest_per_key(spark, root, job_dir, max_files_per_trigger, compact_every)
    feed_columns = read_table(spark, root, RECALL_FEED).columns
    # Each batch wrote its keys' newest version so far; one window picks the newest per key
    # across batches and against the base table.
    changes = read_changes(spark, sub(job_dir, "changes")).select(*feed_columns)
    candidates = stamp(flatten_struct_column(changes), synced_at).drop("arrival_id")
    table = upsert_newest(read_table(spark, root, RECALL_TABLE), candidates, ARRIVAL_ORDER)
    return write_version(table, sub(job_dir, "table"))


# ---- maintained class counts ------------------------------------------------------

_VERSIONS = "recall_number string, fetched_at timestamp_ntz, run_id bigint, page_skip bigint, position int, classification string"
_COUNTS = "classification string, count bigint, batch bigint"


def class_changes(new: DataFrame, seen: DataFrame, table: DataFrame) -> DataFrame:
    """What new versions change in the count of each class, as (classification, count).

    ``new`` holds one row per key. A key's class so far is that of its newest version in
    ``seen``, or else that of its row in ``table``; a version older than that changes nothing.
    """
    order = F.struct(*ARRIVAL_ORDER)
    latest = latest_per_key(seen.join(new.select(KEY), KEY, "left_semi")).select(KEY, order.alias("at"), F.col("classification").alias("seen"))
    both = new.join(latest, KEY, "left").join(table.select(KEY, F.col("classification").alias("stored")), KEY, "left")
    newer = both.where(F.col("at").isNull() | (order > F.col("at")))
    before = F.when(F.col("at").isNull(), F.col("stored")).otherwise(F.col("seen"))
    steps = [F.struct(before.alias("classification"), F.lit(-1).alias("count")), F.struct("classification", F.lit(1).alias("count"))]
    return newer.select(F.inline(F.array(*steps))).where("classification IS NOT NULL").groupBy("classification").agg(F.sum("count").alias("count"))


def stream_count_by_classification(
    spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None, compact_every: int = 10
):
    """Hazard-class counts of the synced table, kept current while the feed streams in.

    Each batch compares its keys' newest versions with those before, adds what changes to
    the counts of the previous batch and writes both under its batch id. A batch that is
    done again reads only what earlier batches wrote, so it gives the same counts.
    """
    job_dir = job_dir or new_job_dir(spark, "stream_count_by_classification")
    versions, counts = sub(job_dir, "versions"), sub(job_dir, "counts")
    table = read_table(spark, root, RECALL_TABLE).select(KEY, "classification")
    at_first = table.where("classification IS NOT NULL").groupBy("classification").count()
    columns = [KEY, *ARRIVAL_ORDER, "classification"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, versions, KEY, list(ARRIVAL_ORDER), batch_id - 1)
        new = checkpointed(latest_per_key(batch.select(columns)))
        changes = class_changes(new, read_changes(spark, versions, _VERSIONS, before=batch_id), table)
        before = read_batches(spark, counts, _COUNTS, batch_id - 2).where(F.col("batch") == batch_id - 1).drop("batch") if batch_id else at_first
        total = before.unionByName(changes).groupBy("classification").agg(F.sum("count").alias("count"))
        write_batch(new, versions, batch_id)
        write_batch(total, counts, batch_id)

    q = (
        stream_table(spark, root, RECALL_FEED, max_files_per_trigger)
        .writeStream.option("checkpointLocation", sub(job_dir, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    written = read_batches(spark, counts, _COUNTS)
    last = written.agg(F.max("batch")).first()[0]
    final = at_first if last is None else written.where((F.col("batch") == last) & (F.col("count") > 0)).drop("batch")
    return final.select("classification", "count").orderBy(F.desc("count"), F.asc("classification"))


# ---- alerts ---------------------------------------------------------------------

ALERT_CLASS = "Class I"
ALERT_COLUMNS = (KEY, "arrival_id", "fetched_at", "recalling_firm", "product_description", "reason_for_recall", "distribution_pattern")
_ALERT_ORDER = (*ARRIVAL_ORDER, "arrival_id")


def new_alerts(batch: DataFrame, raised: DataFrame, table: DataFrame, batch_id: int) -> DataFrame:
    """What a batch of arrivals adds to the alerts: new ones, and corrections of those in ``raised``.

    A recall is alerted on when an arrival gives it the most serious class and ``table`` doesn't
    hold it with that class. The alert tells of the first such arrival. Where an
    earlier one is read later, a row with ``corrects`` set takes the place of the
    alert, so of a recall's rows the one with the highest ``revision`` counts.
    """
    known = table.where(F.col("classification") == ALERT_CLASS).select(KEY)
    serious = batch.where((F.col("classification") == ALERT_CLASS) & F.col(KEY).isNotNull())
    in_order = Window.partitionBy(KEY).orderBy(*_ALERT_ORDER)
    first = serious.withColumn("__rn", F.row_number().over(in_order)).where("__rn = 1").drop("__rn")
    first = first.join(known, KEY, "left_anti")
    at = F.struct(*_ALERT_ORDER)
    before = latest_per_key(raised, KEY, ("revision",)).select(KEY, at.alias("at"))
    return (
        first.join(before, KEY, "left")
        .where(F.col("at").isNull() | (at < F.col("at")))
        .select(*dict.fromkeys((*ALERT_COLUMNS, *_ALERT_ORDER)), F.col("at").isNotNull().alias("corrects"), F.lit(batch_id).cast("bigint").alias("revision"))
    )


def stream_class_i_alerts(
    spark, root, job_dir: str | None = None, max_files_per_trigger: int | None = None, compact_every: int = 10
):
    """One alert for each recall that newly becomes Class I while the feed streams in.

    Each batch writes its new alerts and corrections under its batch id. A batch that is
    done again reads only what earlier batches wrote, so it raises the same alerts, and
    readers count its newest attempt only.
    """
    job_dir = job_dir or new_job_dir(spark, "stream_class_i_alerts")
    alerts = sub(job_dir, "alerts")
    table = read_table(spark, root, RECALL_TABLE).select(KEY, "classification")
    feed = read_table(spark, root, RECALL_FEED)
    schema = new_alerts(feed, feed.withColumn("revision", F.lit(0)), table, 0).schema
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, alerts, KEY, ["revision"], batch_id - 1)
        write_batch(new_alerts(batch, read_changes(spark, alerts, fields, before=batch_id), table, batch_id), alerts, batch_id)

    q = (
        stream_table(spark, root, RECALL_FEED, max_files_per_trigger)
        .writeStream.option("checkpointLocation", sub(job_dir, "checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return latest_per_key(read_changes(spark, alerts, fields), KEY, ("revision",)).select(*ALERT_COLUMNS)
