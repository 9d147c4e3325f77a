"""Tables laid out so that a narrow range of any of a few columns opens few files.

The values of each column are cut into parts of about equal row counts. A table's
folders are the cells of the grid that these parts form, so a range of one column
leaves out most folders, whichever column it is; a table sorted by one column helps
searches on that one only. Spark prunes the folders while it plans the scan, and within a
folder the rows are sorted, which lets it skip row groups too.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from operator import add
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfeed.workspace import new_version

#: Parts per column at most: two columns give 4,096 folders.
MOST_PARTS = 64


class GridTable(NamedTuple):
    path: str
    schema: StructType
    #: Where the second and each later part of a column starts.
    starts: dict[str, list[Any]]


def _cell(name: str) -> str:
    return f"{name}_part"


def _part(name: str, starts: list[Any]) -> Column:
    """The number of a value's part; NULL, which no range holds, is in part -1."""
    number = reduce(add, [(F.col(name) >= F.lit(start)).cast("int") for start in starts], F.lit(0))
    return F.when(F.col(name).isNull(), -1).otherwise(number)


def write_grid(df: DataFrame, columns: tuple[str, ...], base: str, rows_per_folder: int = 1_000_000) -> GridTable:
    """Writes ``df`` as a new version under ``base``, laid out by ``columns`` (dates, times or numbers).

    A value that very many rows share fills folders of its own; these are written by several tasks.
    """
    shares = [i / MOST_PARTS for i in range(1, MOST_PARTS)]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    wanted = (found["rows"] / rows_per_folder) ** (1 / len(columns))
    step = next(s for s in (1, 2, 4, 8, 16, 32, 64) if MOST_PARTS / s <= max(wanted, 1))
    starts = {c: sorted(set((found[c] or [])[step - 1 :: step])) for c in columns}
    cells = [_cell(c) for c in columns]
    placed = df.withColumns({_cell(c): _part(c, starts[c]) for c in columns}).hint("rebalance", *cells)
    path = new_version(base)
    placed.sortWithinPartitions(*cells, *columns).write.partitionBy(*cells).parquet(path)
    return GridTable(path, placed.schema, starts)


def read_grid(spark: SparkSession, table: GridTable, **ranges: tuple[Any, Any]) -> DataFrame:
    """Rows whose columns lie in all given ranges, both ends included: ``read_grid(spark, table, day=(first, last))``."""
    rows = spark.read.schema(table.schema).parquet(table.path)  # an empty table has no files
    for name, (low, high) in ranges.items():
        starts = table.starts[name]
        rows = rows.where(F.col(_cell(name)).between(bisect_right(starts, low), bisect_right(starts, high)))
        rows = rows.where(F.col(name).between(F.lit(low), F.lit(high)))
    return rows.drop(*map(_cell, table.starts))
