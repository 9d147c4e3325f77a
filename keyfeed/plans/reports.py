"""Reports on the synced recall table, as named jobs of ``(spark, root)``.

``root`` is the folder holding ``<table>.parquet`` datasets. Each job returns a
lazy DataFrame; nothing runs until the caller acts on it. Where the result
can be stated in SQL, a reference query for DuckDB sits next to the job
(``*_SQL``); the tests run both and compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfeed.operators import conformance, profile, reach, recalls, reports, search
from keyfeed.sources.tables import FIELD_RULES, RECALL_NOTICES, RECALL_TABLE, read_table, register_views, table_names


def _table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECALL_TABLE)


def valid_date_sql(c: str) -> str:
    """DuckDB text for a compact date column read as DATE (NULL unless 8 digits naming a real day)."""
    return f"(CASE WHEN length({c}) = 8 AND regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)"


def _counts_sql(col: str, name: str | None = None, top: int | None = None) -> str:
    out = name or col
    limit = f" LIMIT {top}" if top else ""
    return (
        f"SELECT {col} AS {out}, count(*) AS count FROM recall_table WHERE {col} IS NOT NULL "
        f"GROUP BY {col} ORDER BY count DESC, {out} ASC{limit}"
    )


# ---- counts -------------------------------------------------------------------

RECORD_COUNT_SQL = "SELECT count(*) AS records FROM recall_table"


def record_count(spark, root):
    """Rows of the synced table, NULLs and all."""
    return reports.record_count(_table(spark, root))


COUNT_BY_CLASSIFICATION_SQL = _counts_sql("classification")
COUNT_BY_STATUS_SQL = _counts_sql("status")
COUNT_BY_PRODUCT_TYPE_SQL = _counts_sql("product_type")
COUNT_BY_INITIATOR_SQL = _counts_sql("voluntary_mandated")
TOP_STATES_SQL = _counts_sql("state", top=10)
TOP_FIRMS_SQL = _counts_sql("recalling_firm", top=10)
EXACT_TERM_COUNTS_SQL = _counts_sql("voluntary_mandated", name="term")


def count_by_classification(spark, root):
    """Recalls per hazard class, largest first."""
    return reports.value_counts(_table(spark, root), "classification")


def count_by_status(spark, root):
    """Recalls per status, largest first."""
    return reports.value_counts(_table(spark, root), "status")


def count_by_product_type(spark, root):
    """Recalls per product type, largest first."""
    return reports.value_counts(_table(spark, root), "product_type")


def count_by_initiator(spark, root):
    """Recalls by who initiated them (voluntary or mandated), largest first."""
    return reports.value_counts(_table(spark, root), "voluntary_mandated")


def top_states(spark, root):
    """The ten states with the most recalls; '' (firms abroad) is a group."""
    return reports.value_counts(_table(spark, root), "state", top=10)


def top_firms(spark, root):
    """The ten recalling firms with the most recalls, spellings compared exactly."""
    return reports.value_counts(_table(spark, root), "recalling_firm", top=10)


COUNT_BY_YEAR_SQL = (
    "SELECT substring(report_date, 1, 4) AS year, count(*) AS count FROM recall_table "
    "WHERE report_date IS NOT NULL GROUP BY 1 ORDER BY year DESC"
)


def count_by_year(spark, root):
    """Recalls per report year taken as the first four characters of the date text."""
    return reports.count_by_year(_table(spark, root))


CLASSIFICATION_BY_YEAR_SQL = (
    "SELECT substring(report_date, 1, 4) AS year, classification, count(*) AS count FROM recall_table "
    "WHERE report_date IS NOT NULL AND classification IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY year DESC, count DESC, classification ASC"
)


def classification_by_year(spark, root):
    """Recalls per report year and hazard class."""
    return reports.count_by_year_and(_table(spark, root), "classification")


STATUS_BY_PRODUCT_TYPE_SQL = (
    "SELECT product_type, status, count(*) AS count FROM recall_table "
    "WHERE product_type IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY product_type ASC, count DESC, status ASC"
)


def status_by_product_type(spark, root):
    """Cross-count of product type and status."""
    return reports.cross_counts(_table(spark, root), "product_type", "status")


COUNT_BY_REPORT_MONTH_SQL = (
    f"SELECT strftime({valid_date_sql('report_date')}, '%Y-%m') AS month, count(*) AS count FROM recall_table "
    f"WHERE {valid_date_sql('report_date')} IS NOT NULL GROUP BY 1 ORDER BY month"
)


def count_by_report_month(spark, root):
    """Recalls per calendar month of a valid report date."""
    return reports.count_by_month(_table(spark, root))


# ---- top-k and previews -------------------------------------------------------

RECENT_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY report_date DESC, recall_number ASC) AS INTEGER) AS rank,
       recall_number, recalling_firm,
       CASE WHEN product_description IS NULL THEN NULL ELSE substring(product_description, 1, 50) || '...' END AS description_preview,
       report_date, classification
FROM recall_table WHERE report_date IS NOT NULL
ORDER BY report_date DESC, recall_number ASC LIMIT 5
"""


def recent_records(spark, root):
    """The five newest recalls by report date text, with a 50-character description preview."""
    return reports.recent_records(_table(spark, root))


RECENT_DESCRIPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY report_date DESC NULLS LAST, recall_number ASC) AS INTEGER) AS rank,
       recall_number,
       substring(product_description, 1, 100) || '...' AS description_preview,
       classification,
       CASE WHEN reason_for_recall IS NULL THEN NULL ELSE substring(reason_for_recall, 1, 100) || '...' END AS reason_preview
FROM recall_table WHERE product_description IS NOT NULL
ORDER BY report_date DESC NULLS LAST, recall_number ASC LIMIT 3
"""


def recent_descriptions(spark, root):
    """The three newest described recalls with 100-character previews."""
    return reports.recent_descriptions(_table(spark, root))


SAMPLE_RECORDS_SQL = "SELECT * FROM recall_table ORDER BY recall_number LIMIT 3"


def sample_records(spark, root):
    """A repeatable sample: the three rows with the smallest recall numbers."""
    return reports.sample_rows(_table(spark, root))


def sample_fraction_records(spark, root, fraction: float = 0.01, seed: int | None = None):
    """A Bernoulli sample of about one percent of the rows, for inspection."""
    return reports.sample_fraction(_table(spark, root), fraction, seed)


FILTER_PROJECT_SQL = (
    "SELECT recall_number, product_description, classification, reason_for_recall FROM recall_table "
    "WHERE product_description IS NOT NULL"
)


def filter_project(spark, root):
    """Rows with a product description: key, description, class and reason."""
    return reports.filter_project(
        _table(spark, root),
        "product_description",
        ["recall_number", "product_description", "classification", "reason_for_recall"],
    )


TEXT_PREVIEW_SQL = """
SELECT recall_number,
       CASE WHEN length(product_description) > 100 THEN substring(product_description, 1, 100) || '...' ELSE product_description END AS if_longer,
       substring(product_description, 1, 100) || '...' AS always
FROM recall_table
"""


def text_preview(spark, root):
    """Description previews in both modes: suffix only when cut, and suffix always."""
    return reports.text_previews(_table(spark, root), "product_description")


COMPACT_DATE_TO_ISO_SQL = f"""
SELECT recall_number, report_date,
       strftime({valid_date_sql('report_date')}, '%Y-%m-%d') || 'T00:00:00Z' AS report_date_iso
FROM recall_table
"""


def compact_date_to_iso(spark, root):
    """Report dates as ISO timestamp text; NULL for anything that is not a real date."""
    return reports.with_iso_date(_table(spark, root), "report_date")


# ---- search -------------------------------------------------------------------

RANGE_SEARCH_SQL = f"""
SELECT recall_number, report_date FROM recall_table
WHERE {valid_date_sql('report_date')} BETWEEN DATE '2004-01-01' AND DATE '2013-12-31'
"""


def range_search(spark, root, lo: str = "20040101", hi: str = "20131231"):
    """Recalls whose report date is a valid date in the inclusive range."""
    return search.range_search(_table(spark, root), lo, hi)


FIELD_RANGE_SEARCH_SQL = """
SELECT recall_number, 'event_id' AS field, event_id AS value FROM recall_table
WHERE regexp_full_match(event_id, '-?[0-9]+') AND TRY_CAST(event_id AS HUGEINT) BETWEEN 48213 AND 1000050
UNION ALL
SELECT recall_number, 'recalling_firm', recalling_firm FROM recall_table
WHERE recalling_firm >= 'D' AND recalling_firm <= 'Mor'
"""


def field_range_search(
    spark, root, event_ids: tuple[int, int] = (48213, 1000050), firms: tuple[str, str] = ("D", "Mor")
):
    """Recalls whose event number or firm name lies in an inclusive range."""
    return search.field_range_search(_table(spark, root), {"event_id": event_ids}, {"recalling_firm": firms})


UPC_RECALL_LOOKUP_SQL = r"""
WITH cells AS (
  SELECT recall_number, status, product_refs_upc::JSON AS codes FROM recall_table
  WHERE json_valid(product_refs_upc) AND json_type(product_refs_upc) = 'ARRAY'
), named AS (
  SELECT DISTINCT recall_number, status, e->>'$' AS upc FROM cells, unnest(codes::JSON[]) AS u(e) WHERE json_type(e) = 'VARCHAR'
)
SELECT upc, count(*) AS recalls, count(*) FILTER (WHERE status = 'On-Going') AS ongoing,
       array_sort(list(recall_number)) AS recall_numbers
FROM named WHERE regexp_full_match(upc, '[0-9]{12}') GROUP BY upc
"""


def upc_recall_lookup(spark, root):
    """Per product bar code, the recalls that name it and how many are still on-going."""
    return reports.bar_code_recalls(_table(spark, root))


def phrase_search(spark, root, field: str = "classification", phrase: str = "Class III"):
    """Recalls whose field holds the phrase as whole words, ignoring case."""
    return search.phrase_search(_table(spark, root), field, phrase)


def exact_term_counts(spark, root, field: str = "voluntary_mandated"):
    """Each whole value of the field as a term, '' included."""
    return search.exact_term_counts(_table(spark, root), field)


def token_counts(spark, root, field: str = "voluntary_mandated"):
    """Rows holding each lower-cased word of the field."""
    return search.token_counts(_table(spark, root), field)


# ---- domain summaries -----------------------------------------------------------

EVENT_ROLLUP_SQL = f"""
SELECT event_id, count(*) AS recalls, count(DISTINCT recalling_firm) AS firms,
       min({valid_date_sql('report_date')}) AS first_report, max({valid_date_sql('report_date')}) AS last_report,
       count(*) FILTER (WHERE classification = 'Class I') AS class_i
FROM recall_table WHERE event_id IS NOT NULL GROUP BY event_id
"""


def event_rollup(spark, root):
    """Per recall event: recalls, firms, report date span and class I count."""
    return recalls.event_rollup(_table(spark, root))


FIRM_RECALL_HISTORY_SQL = f"""
SELECT recalling_firm, count(*) AS recalls,
       count(*) FILTER (WHERE status IN ('On-Going', 'Pending')) AS open,
       max({valid_date_sql('report_date')}) AS latest_report,
       coalesce(list_sort(list(DISTINCT classification) FILTER (WHERE classification IS NOT NULL)), []) AS classes
FROM recall_table WHERE recalling_firm IS NOT NULL GROUP BY recalling_firm
"""


def firm_recall_history(spark, root):
    """Per firm: recalls, open ones, newest valid report date and classes seen."""
    return recalls.firm_recall_history(_table(spark, root))


TERMINATION_LAG_BY_CLASS_SQL = f"""
SELECT classification, count(*) AS rows, avg(lag) AS avg_days, min(lag) AS min_days, max(lag) AS max_days
FROM (SELECT classification,
             CAST({valid_date_sql('termination_date')} - {valid_date_sql('report_date')} AS BIGINT) AS lag
      FROM recall_table
      WHERE classification IS NOT NULL AND {valid_date_sql('report_date')} IS NOT NULL
        AND {valid_date_sql('termination_date')} IS NOT NULL)
GROUP BY classification
"""


def termination_lag_by_class(spark, root):
    """Days from report to termination per hazard class: count, mean, least and greatest."""
    return recalls.termination_lag_by_class(_table(spark, root))


def approx_termination_lag_quantiles(spark, root):
    """Median and 90th percentile termination lag per class, from a quantile sketch."""
    return recalls.termination_lag_quantiles(_table(spark, root))


def approx_distinct_firms_by_year(spark, root):
    """Distinct firms per report year, estimated with HyperLogLog++."""
    return recalls.approx_distinct_firms_by_year(_table(spark, root))


def approx_top_hazard_terms(spark, root):
    """The twenty words of recall reasons used by the most recalls."""
    return recalls.top_terms(_table(spark, root), "reason_for_recall", 20)


# ---- profiling ------------------------------------------------------------------

def describe_table(spark, root):
    """Position, name and type of each column, with the column count."""
    return profile.describe(spark, _table(spark, root))


def prefix_columns(spark, root, prefix: str = "product_refs_"):
    """Columns that come from the nested product references, by name prefix."""
    return profile.prefix_columns(spark, _table(spark, root), prefix)


def list_tables(spark, root):
    """Register the feed tables as session views and list the catalog's tables."""
    register_views(spark, root)
    return profile.list_tables(spark)


def null_blank_profile(spark, root):
    """Per string column: NULL, empty, blank, 'N/A' and filled cells."""
    return profile.null_blank_profile(_table(spark, root))


def nonblank_cells(spark, root):
    """Every filled cell of every record, shortened for display."""
    return profile.nonblank_cells(_table(spark, root))


def residual_json_scan(spark, root):
    """String columns whose values still look like JSON arrays or objects."""
    return profile.residual_json(_table(spark, root))


DATE_VALIDITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count({valid_date_sql(c)}) AS valid,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {valid_date_sql(c)} IS NULL) AS invalid,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       min({valid_date_sql(c)}) AS min_valid, max({valid_date_sql(c)}) AS max_valid
FROM recall_table"""
    for c in profile.DATE_COLUMNS
)


def date_validity_report(spark, root):
    """Valid, invalid and missing values of each compact date column."""
    return profile.date_validity(_table(spark, root))


def field_conformance(spark, root):
    """Violations of the field rule catalogue, per rule."""
    return conformance.field_conformance(_table(spark, root), read_table(spark, root, FIELD_RULES))


# ---- composite reports ------------------------------------------------------------

def _section(name: str, df: DataFrame) -> DataFrame:
    """One report section as rows of (section, item, JSON of the row), items numbered from 1 in the section's order."""
    rows = df.select(F.monotonically_increasing_id().alias("__at"), F.to_json(F.struct("*")).alias("content"))
    item = F.row_number().over(Window.orderBy("__at"))  # sections are a few rows, or one per column or cell of a sample
    return rows.select(F.lit(name).alias("section"), item.alias("item"), "content")


def _report(order: list[str], counts: DataFrame, sections: dict[str, DataFrame]) -> DataFrame:
    """All sections, one below the other: (section_order, section, item, content)."""
    rows = reduce(DataFrame.unionByName, (_section(name, df) for name, df in sections.items()), counts)
    place = F.array_position(F.lit(order), F.col("section")) - 1
    return rows.select(place.cast("int").alias("section_order"), "section", "item", "content")


def overview_report(spark, root):
    """The overview report: tables, columns, row count, a sample with its filled cells,
    class and status counts, newest records and the nested-reference columns.

    All counts come from one scan; the report is a union of rows
    (section_order, section, item, content JSON).
    """
    t = _table(spark, root)
    sample = reports.sample_rows(t)
    counts = reports.counts_in_one_scan(t, {"by_classification": "classification", "by_status": "status"}, total="record_count")
    order = ["tables", "columns", "record_count", "sample", "sample_cells", "by_classification", "by_status", "recent_records", "prefixed_columns"]
    return _report(order, counts, {
        "tables": spark.createDataFrame([(name,) for name in table_names(spark, root)], "table_name string"),
        "columns": profile.describe(spark, t),
        "sample": sample,
        "sample_cells": profile.nonblank_cells(sample),
        "recent_records": reports.recent_records(t),
        "prefixed_columns": profile.prefix_columns(spark, t, "product_refs_"),
    })


def breakdown_report(spark, root):
    """The breakdown report: columns, top states, counts by product type, initiator and
    year, newest descriptions and leftover JSON text. All counts come from one scan."""
    t = _table(spark, root)
    columns = {"top_states": "state", "by_product_type": "product_type", "by_initiator": "voluntary_mandated",
               "by_year": F.substring("report_date", 1, 4).alias("year")}
    counts = reports.counts_in_one_scan(t, columns, newest_first=("by_year",)).where("section != 'top_states' OR item <= 10")
    order = ["columns", "top_states", "by_product_type", "by_initiator", "by_year", "recent_descriptions", "residual_json"]
    return _report(order, counts, {
        "columns": profile.describe(spark, t),
        "recent_descriptions": reports.recent_descriptions(t),
        "residual_json": profile.residual_json(t),
    })


def classification_from_text(spark, root):
    """Hazard class learned from reason and description text, predicted where it is missing."""
    from keyfeed.operators import classify

    return classify.classify_missing(_table(spark, root))


def classification_of_notices(spark, root):
    """Hazard class of notices that have none yet, learned from the text of those that have one."""
    from keyfeed.operators import classify

    return classify.classify_missing(read_table(spark, root, RECALL_NOTICES), key="notice_id")


# ---- distribution ---------------------------------------------------------------


def recalls_by_reached_state(spark, root):
    """Recalls whose products reached each US state, read from the free text on distribution."""
    return reach.recalls_by_state(_table(spark, root))
