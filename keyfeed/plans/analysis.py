"""Copies of the recall table made for analysis, written under the shared folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyfeed.grid_table import read_grid, write_grid
from keyfeed.operators.feed import KEY
from keyfeed.operators.typed import FAILED, RECALL_FORMS, typed
from keyfeed.plans.sync import write_version
from keyfeed.sources.tables import RECALL_TABLE, read_table
from keyfeed.workspace import new_job_dir, new_version, sub


def typed_recall_table(spark, root, job_dir: str | None = None):
    """The recall table with real dates, numbers and arrays; ``failed`` names the columns whose text doesn't fit.

    Texts that don't fit are written to a table of their own, with recall number and column.
    Values are converted once: that table is read from the typed one.
    """
    job_dir = job_dir or new_job_dir(spark, "typed_recall_table")
    table = write_version(typed(read_table(spark, root, RECALL_TABLE), RECALL_FORMS), sub(job_dir, "typed"))
    table.select(KEY, F.inline(FAILED)).write.parquet(new_version(sub(job_dir, "misfits")))
    return table.withColumn(FAILED, F.col(FAILED)["column"])


def narrow_range_search(
    spark,
    root,
    days: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    events: tuple[int, int] = (1_000_000, 1_000_099),
    job_dir: str | None = None,
    rows_per_folder: int = 1_000_000,
):
    """Recalls reported within ``days``, and those of the events numbered within ``events``.

    The typed table is laid out by both columns, so each search opens few of its files.
    ``field`` names the column whose range a recall lies in; one in both ranges has two rows.
    """
    job_dir = job_dir or new_job_dir(spark, "narrow_range_search")
    table = write_grid(typed_recall_table(spark, root, job_dir), ("report_date", "event_id"), sub(job_dir, "grid"), rows_per_folder)
    found = [read_grid(spark, table, **{field: ends}).select(F.lit(field).alias("field"), KEY, "report_date", "event_id") for field, ends in (("report_date", days), ("event_id", events))]
    return found[0].unionByName(found[1])
