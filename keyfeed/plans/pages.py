"""Jobs over landed API responses (one row per request attempt) and sync settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.operators import flatten as flat_ops
from keyfeed.operators import pages as page_ops
from keyfeed.operators.ordered import running_sum
from keyfeed.operators.settings import validate_settings
from keyfeed.operators.sync import latest_report_date_by_run
from keyfeed.sources.tables import RECALL_PAGES, RECALL_TABLE, SYNC_RUNS, read_table
from keyfeed.workspace import checkpointed, new_job_dir, new_version, sub


# Flattened names of the nested address object that some records send in place of
# address_1/address_2. They are declared so that the flattened schema (and the synced
# table's) is the same whether or not a given set of pages holds such a record.
DECLARED_NAMES = ("address_line", "address_unit")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECALL_PAGES)


def unnest_pages(spark, root):
    """One row per element of each good page's results array, with its position."""
    return page_ops.unnest_pages(_pages(spark, root))


def reject_bad_records(spark, root, job_dir: str | None = None):
    """Rejected page elements and bad pages, each with a reason, as written to the job's quarantine.

    The accepted records are written beside it, for the jobs that come next.
    """
    job_dir = job_dir or new_job_dir(spark, "reject_bad_records")
    accepted, rejected, _ = flat_ops.split_records(_pages(spark, root))
    accepted.write.parquet(new_version(sub(job_dir, "accepted")))
    quarantine = new_version(sub(job_dir, "quarantine"))
    rejected.write.parquet(quarantine)
    return spark.read.parquet(quarantine)


FETCH_RETRY_OUTCOMES_SQL = """
SELECT run_id, skip, count(*) AS attempts,
       arg_max(http_status, attempt) AS last_status,
       CASE WHEN arg_max(http_status, attempt) IN (200, 404) THEN 'ok'
            WHEN count(*) FILTER (WHERE http_status IS NOT NULL AND http_status NOT IN (200, 404, 429)
                                  AND NOT (http_status BETWEEN 500 AND 599)) > 0 THEN 'fatal'
            ELSE 'gave_up' END AS outcome
FROM recall_pages GROUP BY run_id, skip
"""


def fetch_retry_outcomes(spark, root):
    """Per requested page: attempts, last status and whether it was fetched, given up or failed."""
    return page_ops.fetch_outcomes(_pages(spark, root))


def page_sequence_gaps(spark, root):
    """Per run: announced total against the good pages landed, and the offsets that never arrived."""
    return page_ops.sequence_gaps(_pages(spark, root))


def flatten_records(spark, root):
    """Accepted page records as flat rows of string columns, nested names joined by '_'."""
    preferred = read_table(spark, root, RECALL_TABLE).columns
    return flat_ops.flatten_pages(_pages(spark, root), preferred, declared=DECLARED_NAMES)


def flatten_name_collisions(spark, root):
    """Records whose flattening would give two values one column name."""
    return flat_ops.name_collisions(_pages(spark, root))


def infer_flat_schema(spark, root):
    """The table's columns plus every new flattened name from accepted page records."""
    return flat_ops.widened_schema(spark, read_table(spark, root, RECALL_TABLE), _pages(spark, root))


def schema_drift_by_run(spark, root):
    """When each flattened name first appeared, how widely it occurs, and whether the table has it."""
    return flat_ops.schema_drift(_pages(spark, root), read_table(spark, root, RECALL_TABLE).columns)


def sync_progress(spark, root):
    """Accepted records per counted page and the running total within each run."""
    return progress_from_pages(_pages(spark, root))


def progress_from_pages(pages: DataFrame) -> DataFrame:
    parsed = checkpointed(page_ops.parsed_elements(pages))
    accepted, _, _ = flat_ops.split_elements(parsed)
    good = parsed.where("good").select("page_id", "run_id", "skip", "attempt").distinct()
    counted = page_ops.latest_attempts(good)
    per_page = accepted.groupBy("page_id").agg(F.count(F.lit(1)).alias("records"))
    rows = counted.join(per_page, "page_id", "left").select(
        "run_id", "skip", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )
    return running_sum(rows, "run_id", ["skip"], "records", "running_total", page_ops.page_slice())


def latest_report_date(spark, root):
    """Per landed run, the newest valid report date among accepted records, as ISO text."""
    return latest_report_date_by_run(_pages(spark, root))


def redact_api_keys(spark, root):
    """Request URLs with every api_key value masked."""
    return page_ops.redact_api_keys(_pages(spark, root))


def validate_sync_settings(spark, root):
    """Each run's effective mode, page size and record cap, or why it cannot start."""
    return validate_settings(read_table(spark, root, SYNC_RUNS))
