"""All named jobs, by name, and a command-line runner for them.

    spark-submit --py-files keyfeed.zip keyfeed/jobs.py count_by_status /data/recalls --show 20
    python -m keyfeed.jobs sync_pages_full /data/recalls --output /data/out/table

A job is a function of ``(spark, root)`` returning a DataFrame. ``--output``
writes the result as Parquet to a new folder (the run fails if it exists);
``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyfeed.plans import feed, pages, reports, sync
from keyfeed.streaming import feed_stream, page_stream

_MODULES = (reports, feed, pages, sync, feed_stream, page_stream)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules taking ``spark, root`` (other parameters defaulted)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="keyfeed.jobs", description="Run one named keyfeed job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyfeed {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
