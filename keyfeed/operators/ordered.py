"""Order-dependent per-group computations that stay parallel inside a hot group.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to one
task. When one group holds a large share of the data (one recall number, one
run), that task does all the work. Here a group is cut into consecutive
*slices*: ``slice_by`` is a value that never falls as the order rises, such as
the month of a time or an offset divided by a width. Each slice is processed by
itself; then one small row per group and slice carries what crosses slice
boundaries, and a window over those summaries (bounded by the number of slices,
not by the group's rows) fixes up the first rows of each slice.

A row's slice depends on the row alone, so all parts of a plan agree on it,
however Spark partitions them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "__slice"


def _groups(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def running_sum(
    df: DataFrame, group: str | list[str], order: list[str], value: str, out: str, slice_by: Column
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and including this one, in ``order``."""
    groups = _groups(group)
    s = df.withColumn(SLICE, slice_by)
    local_w = Window.partitionBy(*groups, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = s.withColumn("__local", F.sum(value).over(local_w))
    per_slice = s.groupBy(*groups, SLICE).agg(F.sum(value).alias("__part"))
    before_w = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*groups, SLICE, F.coalesce(F.sum("__part").over(before_w), F.lit(0)).alias("__offset"))
    return (
        local.join(offsets, [*groups, SLICE])
        .withColumn(out, (F.col("__local") + F.col("__offset")).cast("bigint"))
        .drop("__local", "__offset", SLICE)
    )


def previous_value(
    df: DataFrame, group: str | list[str], order: list[str], value: str, out: str, slice_by: Column
) -> DataFrame:
    """Add ``out``: ``value`` of the group's previous row in ``order`` (NULL for the first row)."""
    groups = _groups(group)
    s = df.withColumn(SLICE, slice_by)
    local_w = Window.partitionBy(*groups, SLICE).orderBy(*order)
    local = s.withColumn("__lag", F.lag(value).over(local_w)).withColumn("__first", F.row_number().over(local_w) == 1)
    last_of_slice = s.groupBy(*groups, SLICE).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("__last")
    )
    prev_w = Window.partitionBy(*groups).orderBy(SLICE)
    carry = last_of_slice.select(*groups, SLICE, F.lag("__last").over(prev_w).alias("__carry"))
    joined = local.join(carry, [*groups, SLICE])
    return joined.withColumn(out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))).drop(
        "__lag", "__first", "__carry", SLICE
    )


def changes_only(df: DataFrame, group: str | list[str], order: list[str], value: str, slice_by: Column) -> DataFrame:
    """Rows whose ``value`` differs from the group's previous row (the first row always counts).

    Equal neighbours are dropped inside each slice first; the survivors (the
    changes plus at most one row per slice) are few, so the final pass over
    them per group is cheap even for a hot group. ``value`` is never NULL.
    """
    groups = _groups(group)
    prev = F.lag(value).over(Window.partitionBy(*groups, SLICE).orderBy(*order))
    s = df.withColumn(SLICE, slice_by).withColumn("__prev", prev)
    kept = s.where(F.col("__prev").isNull() | (F.col("__prev") != F.col(value))).drop("__prev", SLICE)
    prev2 = F.lag(value).over(Window.partitionBy(*groups).orderBy(*order))
    return kept.withColumn("__prev", prev2).where(F.col("__prev").isNull() | (F.col("__prev") != F.col(value))).drop("__prev")
