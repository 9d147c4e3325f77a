"""Streaming jobs end where the batch jobs end, and resume from their checkpoints."""

from __future__ import annotations

import pytest

import shutil

from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from keyfeed.plans import pages as page_plans
from keyfeed.streaming import page_stream


def _rows(df, drop=("_synced_at",)):
    return sorted(rows_of(df.drop(*drop)), key=sort_key)


def _copy_tables(spark, src, dst, names):
    for n in names:
        shutil.copy(f"{src}/{n}.parquet", f"{dst}/{n}.parquet")


def test_cursor_stream_equals_newest_valid_date_per_connection(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    streamed = {r[0]: r[1] for r in page_stream.stream_cursor_advance(spark, root, job_dir=f"{scratch}/c").collect()}
    per_run = page_plans.latest_report_date(spark, root)
    runs = spark.read.parquet(f"{root}/sync_runs.parquet").select("run_id", "connection_id")
    want = {
        r[0]: r[1]
        for r in per_run.join(runs, "run_id").groupBy("connection_id").agg(F.max("latest_report_date")).collect()
    }
    assert streamed == want


def test_a_batch_or_snapshot_that_was_cut_short_does_not_count(spark, scratch):
    import os

    from keyfeed.streaming import common

    def rows(n):
        return spark.createDataFrame([(k, n) for k in "ab"], "k string, n int")

    for batch in range(3):
        common.write_batch(rows(batch), f"{scratch}/out", batch)
    common.compact(spark, f"{scratch}/out", "k", ["n"], 1)
    common.write_batch(rows(99), f"{scratch}/out", 2)
    newest = max((e.path for e in os.scandir(f"{scratch}/out/batch={2:012d}") if "batch_try" in e.name))
    os.remove(f"{newest}/_SUCCESS")
    rows(77).write.parquet(f"{scratch}/out_compacted/upto=b{5:012d}v9")
    os.remove(f"{scratch}/out_compacted/upto=b{5:012d}v9/_SUCCESS")
    assert sorted(r["n"] for r in common.read_changes(spark, f"{scratch}/out").collect()) == [1, 1, 2, 2]
