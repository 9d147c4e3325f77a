"""Typed copies, distribution by state and alerts, each against a plain version over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
import regex
from pyspark.sql import functions as F

from conftest import rows_of, sort_key
from keyfeed.operators.reach import STATES, recalls_by_state
from keyfeed.operators.typed import RECALL_FORMS, text_array, true_or_false, typed, whole_number
from keyfeed.plans import analysis, reports
from keyfeed.streaming import feed_stream


def plain_value(column, text):
    if text is None:
        return None
    if column == "event_id":
        return int(text) if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63 else None
    if column == "product_refs_is_original_packager":
        return {"true": True, "false": False}.get(text)
    if column.startswith("product_refs_"):
        try:
            items = json.loads(text)
        except ValueError:
            return None
        return items if isinstance(items, list) and all(i is None or isinstance(i, str) for i in items) else None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if re.fullmatch("[0-9]{8}", text) else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_table_holds_every_value_or_names_its_column(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    stored = spark.read.parquet(f"{root}/recall_table.parquet")
    got = analysis.typed_recall_table(spark, root, job_dir=scratch)
    assert got.columns == [*stored.columns, "failed"]
    want, misfits = [], []
    for row in stored.collect():
        values = {c: plain_value(c, v) if c in RECALL_FORMS else v for c, v in row.asDict().items()}
        failed = [c for c in stored.columns if row[c] is not None and values[c] is None]
        want.append(repr([*values.values(), failed]))
        misfits += [(row["recall_number"], c, row[c]) for c in failed]
    assert sorted(repr(list(r)) for r in got.collect()) == sorted(want)
    written = spark.read.parquet(f"{scratch}/misfits").select("recall_number", "column", "text")
    assert sorted(rows_of(written), key=sort_key) == sorted(misfits, key=sort_key)


def test_odd_values_fit_their_type_exactly_or_fail(spark):
    numbers = ["0", "-0", "007", "-9223372036854775808", "9223372036854775807", "9223372036854775808", " 1", "1\n", "+1", "1.0", "", "-", "١", None]
    arrays = ["[]", " [ ] ", '["a", null,"b"]', '["a",]', '["a"] x', '[1]', '["a", ["b"]]', "[null]", "null", '{"a": "b"}', '"a"', "", '["\\"]"]', '["\\u00e9\\n"]', '["a\nb"]', "['a']", '["a"', json.dumps(["x" * 300_000, "\\" * 50_000]), json.dumps(["y"] * 50_000)]
    flags = ["true", "false", "True", " true", "", None]
    for form, column, values in ((whole_number, "event_id", numbers), (text_array, "product_refs_upc", arrays), (true_or_false, "product_refs_is_original_packager", flags)):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {column} string")
        for row in typed(df, {column: form}).collect():
            want = plain_value(column, values[row["i"]])
            assert row[column] == want, values[row["i"]]
            assert [tuple(f) for f in row["failed"]] == ([(column, values[row["i"]])] if want is None and values[row["i"]] is not None else [])


def plain_states(text):
    """States by one search per state."""
    found = set()
    for code, name in STATES.items():
        before = r"(?<![\p{L}\p{Nd}])"
        if name == "Virginia":
            before += "(?<!(?i:west ))"
        after = r"(?![\p{L}\p{Nd}])" + ("(?! DC|, DC)" if name == "Washington" else "")
        if regex.search(rf"(?<![\p{{L}}\p{{Nd}}]){code}(?![\p{{L}}\p{{Nd}}])", text) or regex.search(f"{before}(?i:{name}){after}", text):
            found.add(code)
    return found


def plain_counts(rows):
    out = {code: [0, 0, 0] for code in STATES}
    for text, status in rows:
        named = plain_states(text or "")
        for code, counts in out.items():
            reached = code in named or "nationwide" in (text or "").lower()
            counts[0] += code in named
            counts[1] += reached
            counts[2] += reached and status == "On-Going"
    return sorted((code, *counts) for code, counts in out.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recalls_by_reached_state(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = rows_of(spark.read.parquet(f"{root}/recall_table.parquet").select("distribution_pattern", "status"))
    assert sorted(rows_of(reports.recalls_by_reached_state(spark, root))) == plain_counts(rows)


def test_states_in_odd_texts(spark):
    texts = [
        "West Virginia only", "WEST VIRGINIA and virginia", "Washington DC", "Washington, DC and WA", "washington state",
        "Washington  DC", "WASHINGTON, dc", "District of Columbia", "CA,CA;California", "caNYon", "NY2", "éNY", "NY.", "in or me",
        "IN OR ME", "Arkansas", "Kansas", "Supernationwidesale", "Nationwide, incl. TX", "new york NJ", "", None, "New  York", "PR/VI",
    ]
    rows = [(t, s) for t in texts for s in ("On-Going", "Ongoing", None)]
    df = spark.createDataFrame(rows, "distribution_pattern string, status string")
    assert sorted(rows_of(recalls_by_state(df))) == plain_counts(rows)
    assert sorted(rows_of(recalls_by_state(df.limit(0)))) == plain_counts([])


def plain_alerts(feed, table):
    known = {r["recall_number"] for r in table if r["classification"] == "Class I"}
    first = {}
    order = ("fetched_at", "run_id", "page_skip", "position", "arrival_id")
    for r in sorted(feed, key=lambda r: tuple(r[c] for c in order)):
        if r["classification"] == "Class I" and r["recall_number"] is not None and r["recall_number"] not in known:
            first.setdefault(r["recall_number"], tuple(r[c] for c in feed_stream.ALERT_COLUMNS))
    return sorted(first.values())


def test_each_recall_raises_one_alert_whatever_the_batches(spark, data_dir, scratch):
    """Small batches in no order of time, a batch that fails after its write, and new files after a restart."""
    src, root, job = f"{data_dir}/odd", f"{scratch}/root", f"{scratch}/job"
    feed, table = (spark.read.parquet(f"{src}/{name}.parquet") for name in ("recall_feed", "recall_table"))
    table.write.parquet(f"{root}/recall_table.parquet")
    feed.where("arrival_id % 3 != 0").repartition(5).write.parquet(f"{root}/recall_feed.parquet")
    real, failed = feed_stream.write_batch, []

    def fail_once(df, out, batch_id):
        real(df, out, batch_id)
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise OSError("made up for the test")

    feed_stream.write_batch = fail_once
    options = {"job_dir": job, "max_files_per_trigger": 1, "compact_every": 3}
    try:
        with pytest.raises(Exception, match="made up for the test"):
            feed_stream.stream_class_i_alerts(spark, root, **options)
    finally:
        feed_stream.write_batch = real
    feed_stream.stream_class_i_alerts(spark, root, **options)
    feed.where("arrival_id % 3 = 0").repartition(2).write.mode("append").parquet(f"{root}/recall_feed.parquet")
    got = feed_stream.stream_class_i_alerts(spark, root, **options)
    want = plain_alerts(feed.collect(), table.collect())
    assert want and sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want
    batches = feed_stream.read_batches(spark, f"{job}/alerts")
    raised = batches.where(~F.col("corrects"))
    assert raised.count() == raised.select("recall_number").distinct().count() == len(want)
    assert batches.where("corrects").count() > 0
    assert os.path.isdir(f"{job}/alerts_compacted")


def test_classes_of_notices_are_learned_from_their_text(spark, data_dir):
    from keyfeed.operators import classify

    notices = spark.read.parquet(f"{data_dir}/sf0.1/recall_notices.parquet")
    assert classify.holdout_accuracy(notices) > 0.8
    predicted = reports.classification_of_notices(spark, f"{data_dir}/sf0.01")
    without = spark.read.parquet(f"{data_dir}/sf0.01/recall_notices.parquet").where(
        "classification IS NULL OR classification NOT IN ('Class I', 'Class II', 'Class III')"
    )
    assert sorted(r["notice_id"] for r in predicted.collect()) == sorted(r["notice_id"] for r in without.collect())
