"""Operators on the decoded feed: one row per record arrival.

Arrival order is ``(fetched_at, run_id, page_skip, position)``; the last
arrival of a key is its current version. Exact replays repeat an
``arrival_id`` with identical values, so they never change a result that
picks one row per key, and they are dropped where arrivals are counted.

"Last arrival per key" uses ``row_number() = 1`` over the key. Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most one row per key: a key that holds a third of all arrivals costs
one row per map task in the shuffle, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed.functions import json_array_text
from keyfeed.operators.ordered import changes_only, running_sum

KEY = "recall_number"
ARRIVAL_ORDER = ("fetched_at", "run_id", "page_skip", "position")
ARRIVAL_COLUMNS = ("arrival_id", "run_id", "page_skip", "position", "fetched_at")
SYNC_COLUMNS = ("_synced_at", "_deleted")
DEFAULT_SYNC_TIME = "2027-01-01 00:00:00"


def flatten_struct_column(df: DataFrame, col: str = "product_refs", sep: str = "_") -> DataFrame:
    """Replace a struct column by one string column per child, ``<col><sep><child>``.

    Arrays become JSON array text (NULL when empty); other children are cast to
    string. A NULL struct gives NULL children. The new columns take the
    struct's place in the column order.
    """
    field = df.schema[col]
    if not isinstance(field.dataType, T.StructType):
        return df
    children = []
    for child in field.dataType.fields:
        v = F.col(col).getField(child.name)
        if isinstance(child.dataType, T.ArrayType):
            v = json_array_text(v) if isinstance(child.dataType.elementType, T.StringType) else F.to_json(v)
        elif not isinstance(child.dataType, T.StringType):
            v = v.cast("string")
        children.append(v.alias(f"{col}{sep}{child.name}"))
    out = []
    for name in df.columns:
        if name == col:
            out.extend(children)
        else:
            out.append(F.col(f"`{name}`"))
    return df.select(*out)


def arrival_order(desc: bool = False) -> list[Column]:
    return [F.desc(c) if desc else F.asc(c) for c in ARRIVAL_ORDER]


def dedupe_arrivals(feed: DataFrame) -> DataFrame:
    """One row per ``arrival_id``; replays are identical, so any copy is the row."""
    return feed.dropDuplicates(["arrival_id"])


def latest_per_key(df: DataFrame, key: str = KEY, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The last row of each non-NULL key by ``order``; rows tied on it are identical replays."""
    w = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def stamp(df: DataFrame, synced_at: str | None = DEFAULT_SYNC_TIME) -> DataFrame:
    """Add ``_synced_at`` (a TIMESTAMP_NTZ; ``None`` takes the current UTC time) and ``_deleted = false``."""
    if synced_at is None:
        import datetime as _dt

        synced_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.withColumns(
        {
            "_synced_at": F.to_timestamp_ntz(F.lit(synced_at)),
            "_deleted": F.lit(False),
        }
    )


def record_columns(df: DataFrame) -> list[str]:
    """Columns of a feed frame that belong to the record, not to its arrival."""
    return [c for c in df.columns if c not in ARRIVAL_COLUMNS and c not in SYNC_COLUMNS]


def duplicate_keys(feed: DataFrame, key: str = KEY) -> DataFrame:
    """(run, key) pairs delivered by two or more distinct arrivals, with their distinct contents.

    First one row per (run, key, content) with its distinct arrival count, then
    one row per (run, key). Replays share content, so an arrival id never spans
    two versions and the per-version counts add up. Contents compare by a hash of
    their JSON text, which leaves out what is NULL.
    """
    content = F.to_json(F.struct(*[c for c in record_columns(feed) if c != key]))
    per_version = (
        feed.where(F.col(key).isNotNull())
        .groupBy("run_id", key, F.sha2(content, 256).alias("__content"))
        .agg(F.count_distinct("arrival_id").alias("__ids"))
    )
    per_key = per_version.groupBy("run_id", key).agg(
        F.sum("__ids").cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.where(F.col("arrivals") >= 2)


def status_history(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: distinct arrivals, statuses in arrival order with repeats collapsed, and the final status.

    Repeats are dropped with ``changes_only``, which cuts a hot key's arrivals
    into ordered slices across tasks, so no task sorts all arrivals of one
    key; only the status changes are gathered per key. Replays need no
    separate pass: a replay repeats its arrival's order and status, so it is a
    repeat like any other, and arrivals are counted as distinct ids.
    """
    arrivals = feed.where(F.col(key).isNotNull())
    counts = arrivals.groupBy(key).agg(F.count_distinct("arrival_id").alias("arrivals"))
    with_status = arrivals.where(F.col("status").isNotNull()).select(key, *ARRIVAL_ORDER, "status")
    changes = changes_only(with_status, key, list(ARRIVAL_ORDER), "status", F.date_trunc("month", "fetched_at"))
    lists = changes.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("status")))).alias("__changes")
    )
    statuses = F.coalesce(F.transform("__changes", lambda e: e["status"]), F.array().cast("array<string>"))
    return counts.join(lists, key, "left").select(
        key,
        "arrivals",
        statuses.alias("statuses"),
        F.try_element_at(statuses, F.lit(-1)).alias("final_status"),
    )


def version_history(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Every version of each key with the time span it was current.

    A version is a stretch of arrivals with equal flattened content, so content
    that comes back after a change is a new version. The order of a key's arrivals
    is worked out in monthly slices; only its changes meet in one task.
    """
    order = [*ARRIVAL_ORDER, "arrival_id"]
    arrivals = flatten_struct_column(dedupe_arrivals(feed.where(F.col(key).isNotNull())))
    content = [c for c in record_columns(arrivals) if c != key]
    month = F.date_trunc("month", "fetched_at")
    # NULL and '' differ in the JSON text: it leaves out what is NULL.
    arrivals = arrivals.withColumns({"__one": F.lit(1), "__content": F.sha2(F.to_json(F.struct(*content)), 256)})
    placed = running_sum(arrivals, key, order, "__one", "__place", month)
    changes = changes_only(placed, key, order, "__content", month)
    totals = arrivals.groupBy(key).agg(F.count(F.lit(1)).alias("__total"))
    w = Window.partitionBy(key).orderBy(*order)
    following = F.coalesce(F.lead("__place").over(w), F.col("__total") + 1)
    return changes.join(totals, key).select(
        key,
        F.row_number().over(w).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        (following - F.col("__place")).alias("arrivals"),
        *content,
    )
