"""The job runner finds every job and runs one end to end."""

from __future__ import annotations

import os

from keyfeed import jobs


def test_every_job_is_found():
    found = jobs.all_jobs()
    assert len(found) == 82
    assert "sync_stream_checkpointed" in found and "count_by_status" in found


def test_runner_writes_a_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "status")
    jobs.main(["count_by_status", f"{data_dir}/sf0.01", "--output", out])
    assert spark.read.parquet(out).count() > 0
