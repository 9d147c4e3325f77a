"""Reading the feed tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a report that touches two columns reads two columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

RECALL_TABLE = "recall_table"
RECALL_FEED = "recall_feed"
RECALL_PAGES = "recall_pages"
SYNC_RUNS = "sync_runs"
FIELD_RULES = "field_rules"
RECALL_NOTICES = "recall_notices"

PROJECT_TABLES = (RECALL_TABLE, RECALL_FEED, RECALL_PAGES, SYNC_RUNS, FIELD_RULES)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_names(spark: SparkSession, root: str) -> list[str]:
    """The tables that lie under a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "*"))
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().getName().removesuffix(".parquet") for f in found or ())


def register_views(spark: SparkSession, root: str, names=PROJECT_TABLES) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
