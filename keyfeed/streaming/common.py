"""Shared pieces of the streaming jobs.

Every job reads a Parquet table as a file stream and writes, per micro-batch,
into ``<out>/batch=<id>/batch_try=<new id>``; nothing is overwritten or deleted.
Structured Streaming commits a batch's offsets only after ``foreachBatch``
returns, so a batch that fails is replayed under the same batch id; readers
keep only the newest attempt of each batch, so each item counts once. Readers
combine all batch folders (merge on read), which also lets a later batch add
columns: Parquet schema merging widens older batches with NULLs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfeed.sources.tables import read_table, table_path
from keyfeed.workspace import complete_folders, latest_version, new_version, sub, version_id


TRY = "batch_try"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its Parquet files (schema taken from the files' footers)."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        # A table stored as one file: stream its folder, admitting only that file.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def batch_dir(out: str, batch_id: int) -> str:
    return sub(out, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.parquet(new_version(batch_dir(out, batch_id), TRY))


def read_batches(spark: SparkSession, out: str, schema: str | None = None, after: int = -1) -> DataFrame:
    """The newest attempt of every batch later than ``after`` as one frame, with a ``batch`` column.

    Attempts that were cut short don't count, and files of other batches stay
    closed. Without any such batch the frame is empty, with ``schema``.
    """
    newest: dict[int, str] = {}
    for folder in complete_folders(spark, sub(out, "batch=*", f"{TRY}=*")):  # in order, so later attempts win
        batch = int(re.search(rf"/batch=(\d+)/{TRY}=[^/]+$", folder)[1])
        if batch > after:
            newest[batch] = folder
    if newest:
        base = next(iter(newest.values())).rsplit("/", 2)[0]
        reader = spark.read.option("mergeSchema", "true").option("basePath", base)
        return reader.parquet(*newest.values()).drop(TRY)
    if schema is None:
        raise LookupError(f"no batch after {after} in {out}")
    return spark.createDataFrame([], schema)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _compacted(out: str) -> str:
    return out.rstrip("/") + "_compacted"


def _snapshot(spark: SparkSession, out: str) -> tuple[str | None, int]:
    """The newest finished snapshot and the last batch in it."""
    found = latest_version(spark, _compacted(out), "upto")
    return found, int(found.rsplit("=", 1)[1][1:13]) if found else -1


def read_changes(spark: SparkSession, out: str, schema: str | None = None, before: int | None = None) -> DataFrame:
    """Current change rows: the newest compacted snapshot plus every batch written after it.

    Columns a later batch added are NULL in older rows. With ``before``, batches from that one on are left out.
    """
    snapshot_dir, done = _snapshot(spark, out)
    wanted = F.lit(True) if before is None else F.col("batch") < before
    if snapshot_dir is None:
        return read_batches(spark, out, schema and f"{schema}, batch bigint").where(wanted).drop("batch")
    snapshot = spark.read.parquet(snapshot_dir)
    try:
        later = read_batches(spark, out, after=done)
    except LookupError:
        return snapshot
    return snapshot.unionByName(later.where(wanted).drop("batch"), allowMissingColumns=True)


def compact(spark: SparkSession, out: str, key: str, order: list[str], upto: int) -> None:
    """Write the newest row per key over the snapshot and batches up to ``upto`` as a new snapshot.

    Only committed batches (ids below the running one) are compacted; snapshots
    are new folders, so a repeated compaction adds a version and removes nothing.
    """
    from keyfeed.operators.feed import latest_per_key

    snapshot_dir, done = _snapshot(spark, out)
    if upto <= done:
        return
    batches = read_batches(spark, out, after=done).where(F.col("batch") <= upto).drop("batch")
    rows = batches
    if snapshot_dir is not None:
        rows = spark.read.parquet(snapshot_dir).unionByName(batches, allowMissingColumns=True)
    newest = latest_per_key(rows, key, tuple(order))
    newest.write.parquet(sub(_compacted(out), f"upto=b{upto:012d}{version_id()}"))
