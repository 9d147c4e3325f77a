"""Data-quality profiling of a synced table.

Per-column profiles scan the table once: each row is unpivoted into (column,
value) cells inside the scan's stage and folded into a partial aggregate per
column, so the shuffle carries one small row per column per task whatever
the table size. Date validity and rule checks, which differ per column, are
one aggregation with a few counters per column, turned into rows by ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed.functions import compact_date, has_visible_char, is_blank, preview
from keyfeed.functions.util import quote_name

SYNC_COLUMNS = ("_synced_at", "_deleted")
DATE_COLUMNS = ("report_date", "recall_initiation_date", "center_classification_date", "termination_date")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _rows_per_column(wide: DataFrame, names: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Turn ``<i>__<metric>`` columns of a one-row frame into one row per column name."""
    if not names:
        schema = ", ".join(["column_name string"] + [f"{m} {t}" for m, t in fields])
        return wide.sparkSession.createDataFrame([], schema)
    parts = []
    for i, name in enumerate(names):
        lit_name = "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
        parts.append(", ".join([lit_name] + [f"`c{i}__{m}`" for m, _ in fields]))
    expr = f"stack({len(names)}, {', '.join(parts)}) as (column_name, {', '.join(m for m, _ in fields)})"
    return wide.selectExpr(expr)


def describe(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (1-based), name and lower-case Spark type of each column, and the column count."""
    fields = df.schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), len(fields)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, columns bigint")


def prefix_columns(spark: SparkSession, df: DataFrame, prefix: str, first: int = 10) -> DataFrame:
    """Columns whose name starts with ``prefix``: the first ``first`` of them, with the total."""
    matches = [(i + 1, name) for i, name in enumerate(df.columns) if name.startswith(prefix)]
    rows = [(pos, name, len(matches)) for pos, name in matches[:first]]
    return spark.createDataFrame(rows, "position int, column_name string, matching bigint")


def list_tables(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW TABLES")


def _cells(df: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, value) for every cell of ``names``; Spark plans this as an Expand that feeds
    the partial aggregate in the same stage, so no row leaves its task unaggregated."""
    return df.select(*[F.col(quote_name(c)) for c in names]).unpivot([], names, "column_name", "value")


def null_blank_profile(df: DataFrame) -> DataFrame:
    """Per string column: NULL, empty, blank (Unicode whitespace only), 'N/A' and filled cells."""
    names = string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, nulls bigint, empty bigint, blank bigint, na bigint, filled bigint"
        )
    v = F.col("value")
    kinds = ("nulls", "empty", "blank", "na", "filled")
    kind = F.when(v.isNull(), "nulls").when(v == "", "empty").when(is_blank(v), "blank").when(v == "N/A", "na").otherwise("filled")
    counted = _cells(df, names).groupBy("column_name", kind.alias("kind")).count()
    sums = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(k) for k in kinds]
    return counted.groupBy("column_name").agg(*sums)


def nonblank_cells(df: DataFrame, key: str = "recall_number", n: int = 100) -> DataFrame:
    """One row per (key, string column) whose value holds a non-whitespace character.

    ``unpivot`` turns each row into one row per column in the same task (no
    shuffle); the filter then drops NULL, empty and blank cells.
    """
    names = [c for c in string_columns(df) if c not in SYNC_COLUMNS]
    cells = df.select(F.col(key).alias("__key"), *[F.col(quote_name(c)) for c in names]).unpivot(
        "__key", names, "column_name", "value"
    )
    return cells.where(has_visible_char("value")).select(
        F.col("__key").alias(key), "column_name", preview("value", n).alias("value_preview")
    )


def residual_json(df: DataFrame, n: int = 100) -> DataFrame:
    """String columns holding cells that start with ``[`` or ``{``: their count and a preview.

    The preview is the smallest such value by code point, so it is repeatable.
    """
    names = string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, cells bigint, preview string")
    v = F.col("value")
    hits = _cells(df, names).where(v.startswith("[") | v.startswith("{"))
    per_col = hits.groupBy("column_name").agg(F.count(F.lit(1)).alias("cells"), F.min(v).alias("first"))
    return per_col.select("column_name", "cells", preview("first", n, always=True).alias("preview"))


def date_validity(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Per compact date column: valid, invalid (non-NULL, '' included) and NULL cells, with the range."""
    present = [c for c in columns if c in df.columns]
    aggs = []
    for i, name in enumerate(present):
        c = F.col(quote_name(name))
        d = compact_date(c)
        aggs += [
            F.count_if(d.isNotNull()).alias(f"c{i}__valid"),
            F.count_if(c.isNotNull() & d.isNull()).alias(f"c{i}__invalid"),
            F.count_if(c.isNull()).alias(f"c{i}__nulls"),
            F.min(d).alias(f"c{i}__min_valid"),
            F.max(d).alias(f"c{i}__max_valid"),
        ]
    metrics = [("valid", "bigint"), ("invalid", "bigint"), ("nulls", "bigint"), ("min_valid", "date"), ("max_valid", "date")]
    wide = df.agg(*aggs) if aggs else df.limit(0)
    return _rows_per_column(wide, present, metrics)
