"""Sources: the feed tables on Parquet and the paged JSON API reader."""

from keyfeed.sources.tables import (
    FIELD_RULES,
    PROJECT_TABLES,
    RECALL_FEED,
    RECALL_PAGES,
    RECALL_TABLE,
    SYNC_RUNS,
    read_table,
    register_views,
    table_path,
)

__all__ = [
    "FIELD_RULES",
    "PROJECT_TABLES",
    "RECALL_FEED",
    "RECALL_PAGES",
    "RECALL_TABLE",
    "SYNC_RUNS",
    "read_table",
    "register_views",
    "table_path",
]
