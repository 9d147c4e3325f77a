"""Tables laid out by several columns give the rows of plain range filters from few folders."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from keyfeed.grid_table import read_grid, write_grid
from keyfeed.plans import analysis


def test_ranges_equal_plain_filters(spark, scratch):
    rng = random.Random(5)
    day = dt.date(2020, 1, 1)
    # A third of the rows share one day, and some have no day or number.
    rows = [
        (i, day if i % 3 == 0 else None if i % 50 == 1 else day + dt.timedelta(rng.randrange(900)), None if i % 70 == 1 else rng.randrange(-500, 500))
        for i in range(3000)
    ]
    table = write_grid(spark.createDataFrame(rows, "id int, day date, number bigint"), ("day", "number"), scratch, rows_per_folder=50)
    assert sorted(rows_of(read_grid(spark, table)), key=sort_key) == sorted(rows, key=sort_key)
    edges = [*table.starts["number"], -501, 499, 500]
    for _ in range(12):
        low, high = sorted(rng.choices(edges, k=2))
        first = day + dt.timedelta(rng.randrange(-1, 900))
        last = first + dt.timedelta(rng.choice([0, 1, 40, 900]))
        for ranges in ({"number": (low, high)}, {"day": (first, last)}, {"day": (first, last), "number": (low, high)}):
            want = [
                r for r in rows
                if all(v is not None and a <= v <= b for v, (a, b) in ((r[("id", "day", "number").index(c)], ends) for c, ends in ranges.items()))
            ]
            assert sorted(rows_of(read_grid(spark, table, **ranges))) == sorted(want)


def test_a_narrow_range_of_either_column_leaves_out_most_folders(spark, scratch):
    df = spark.range(4000).select((F.col("id") % 1000).alias("a"), F.hash("id").cast("bigint").alias("b"))
    table = write_grid(df, ("a", "b"), scratch, rows_per_folder=60)
    folders = [folder for folder, _, names in os.walk(table.path) if any(n.endswith(".parquet") for n in names)]
    assert len(folders) >= 49
    for column, low in (("a", 500), ("b", 0)):
        found = read_grid(spark, table, **{column: (low, low)})
        plan = found._jdf.queryExecution().executedPlan()
        found.collect()
        scans = plan.collectLeaves().apply(0)
        assert 0 < scans.metrics().apply("numFiles").value() <= len(folders) / 4


def test_an_empty_table_and_one_without_values(spark, scratch):
    df = spark.createDataFrame([(None, 1)], "day date, id int")
    for rows in (df, df.limit(0)):
        table = write_grid(rows, ("day",), scratch)
        assert read_grid(spark, table).count() == rows.count()
        assert read_grid(spark, table, day=(dt.date(1900, 1, 1), dt.date(9999, 1, 1))).count() == 0


def test_narrow_range_search(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    typed = analysis.typed_recall_table(spark, root, job_dir=f"{scratch}/typed")
    days, events = (dt.date(2024, 1, 1), dt.date(2024, 3, 31)), (1_000_000, 1_000_099)
    got = analysis.narrow_range_search(spark, root, days, events, job_dir=f"{scratch}/job", rows_per_folder=20)
    want = [
        (field, r["recall_number"], r["report_date"], r["event_id"])
        for r in typed.collect()
        for field, (low, high) in (("report_date", days), ("event_id", events))
        if r[field] is not None and low <= r[field] <= high
    ]
    assert {w[0] for w in want} == {"report_date", "event_id"}
    assert sorted(rows_of(got), key=sort_key) == sorted(want, key=sort_key)
