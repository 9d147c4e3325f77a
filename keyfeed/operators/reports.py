"""Counting, top-k and preview reports over a synced table.

All group keys compare exactly as stored: case, padding and Unicode count,
and ``''`` and ``'N/A'`` are groups of their own. Ties are broken by the
group value ascending (Spark orders strings by code point), so every ordered
report is repeatable. Aggregations run as partial + final hash aggregates,
so a hot group is combined map-side before the shuffle; top-k reports plan as
``TakeOrderedAndProject`` and never sort the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfeed.functions import compact_date, preview, year_text


def value_counts(df: DataFrame, by: str, top: int | None = None, name: str | None = None) -> DataFrame:
    """Rows per non-NULL value of ``by``, largest first, ties by value ascending."""
    out = name or by
    counted = (
        df.where(F.col(by).isNotNull())
        .groupBy(F.col(by).alias(out))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ordered = counted.orderBy(F.desc("count"), F.asc(out))
    return ordered.limit(top) if top is not None else ordered


def record_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("records"))


def count_by_year(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Rows per year prefix of the stored date text, newest year first."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(year_text(date_col).alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("year"))
    )


def count_by_year_and(df: DataFrame, other: str, date_col: str = "report_date") -> DataFrame:
    """Rows per (year prefix, value of ``other``): year descending, count descending, value."""
    return (
        df.where(F.col(date_col).isNotNull() & F.col(other).isNotNull())
        .groupBy(year_text(date_col).alias("year"), F.col(other))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("year"), F.desc("count"), F.asc(other))
    )


def cross_counts(df: DataFrame, first: str, second: str) -> DataFrame:
    """Rows per (first, second) with both non-NULL, ordered by first, count descending, second."""
    return (
        df.where(F.col(first).isNotNull() & F.col(second).isNotNull())
        .groupBy(first, second)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc(first), F.desc("count"), F.asc(second))
    )


def count_by_month(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Rows per calendar month of a valid compact date, oldest month first."""
    d = compact_date(date_col)
    return (
        df.where(d.isNotNull())
        .groupBy(F.date_format(d, "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("month")
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based ``rank``; the window runs on ``n`` rows only."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def recent_records(df: DataFrame, key: str = "recall_number", n: int = 5) -> DataFrame:
    """Newest rows by report date text (code point order, ``''`` last), ties by key."""
    top = _ranked(
        df.where(F.col("report_date").isNotNull()),
        [F.desc("report_date"), F.asc(key)],
        n,
    )
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        key,
        "recalling_firm",
        preview("product_description", 50, always=True).alias("description_preview"),
        "report_date",
        "classification",
    ).orderBy("rank")


def recent_descriptions(df: DataFrame, key: str = "recall_number", n: int = 3) -> DataFrame:
    """Newest described rows (NULL report date last), with previews that always end in ``...``."""
    top = _ranked(
        df.where(F.col("product_description").isNotNull()),
        [F.desc_nulls_last("report_date"), F.asc(key)],
        n,
    )
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        key,
        preview("product_description", 100, always=True).alias("description_preview"),
        "classification",
        preview("reason_for_recall", 100, always=True).alias("reason_preview"),
    ).orderBy("rank")


def sample_rows(df: DataFrame, key: str = "recall_number", n: int = 3) -> DataFrame:
    """A repeatable sample: the ``n`` rows with the smallest key."""
    return df.orderBy(F.asc(key)).limit(n)


def sample_fraction(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def filter_project(df: DataFrame, not_null: str, columns: list[str]) -> DataFrame:
    """Rows whose ``not_null`` column is not NULL (``''`` and blanks kept), projected."""
    return df.where(F.col(not_null).isNotNull()).select(*columns)


def text_previews(df: DataFrame, col: str, key: str = "recall_number", n: int = 100) -> DataFrame:
    return df.select(
        key,
        preview(col, n).alias("if_longer"),
        preview(col, n, always=True).alias("always"),
    )


def with_iso_date(df: DataFrame, col: str, key: str = "recall_number") -> DataFrame:
    from keyfeed.functions import compact_date_to_iso

    return df.select(key, col, compact_date_to_iso(col).alias(f"{col}_iso"))


def bar_code_recalls(df: DataFrame, codes_col: str = "product_refs_upc", key: str = "recall_number") -> DataFrame:
    """Per product bar code: how many recalls name it, how many of these are on-going, and which they are.

    ``codes_col`` is JSON array text. A bar code is a string element of exactly 12
    digits; a code repeated within one cell counts once.
    """
    elements = F.try_variant_get(F.try_parse_json(codes_col), "$", "array<variant>")
    strings = F.filter(elements, lambda e: F.schema_of_variant(e) == "STRING")
    codes = F.array_distinct(F.transform(strings, lambda e: F.variant_get(e, "$", "string")))
    named = df.select(key, "status", F.explode(codes).alias("upc")).where(F.col("upc").rlike(r"^[0-9]{12}\z"))
    return named.groupBy("upc").agg(
        F.count(F.lit(1)).alias("recalls"),
        F.count_if(F.col("status") == "On-Going").alias("ongoing"),
        F.array_sort(F.collect_list(key)).alias("recall_numbers"),
    )


def counts_in_one_scan(df: DataFrame, sections: dict[str, str | Column], newest_first: tuple[str, ...] = (), total: str | None = None) -> DataFrame:
    """Counts by several columns from one pass over a table: (section, item, content).

    ``sections`` gives each section's name and the column it counts by, NULLs left out.
    Items are in the order of ``value_counts``, or by falling value for the sections in
    ``newest_first``; ``content`` is the row as JSON. ``total`` names a section with the row count.
    """
    columns = {name: F.col(c).alias(c) if isinstance(c, str) else c for name, c in sections.items()}
    narrow = df.select(*columns.values())
    names = dict(zip(sections, narrow.columns, strict=True))
    sets = [[F.col(c)] for c in narrow.columns] + ([[]] if total else [])
    counted = narrow.groupingSets(sets, *narrow.columns).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("__set"))
    everything = (1 << len(names)) - 1
    of_set = {section: everything - (1 << (len(names) - 1 - i)) for i, section in enumerate(names)}
    section, content = F.when(F.col("__set") == everything, total), F.when(F.col("__set") == everything, F.to_json(F.struct(F.col("count").alias("records"))))
    for name, number in of_set.items():
        section = section.when(F.col("__set") == number, name)
        content = content.when(F.col("__set") == number, F.to_json(F.struct(names[name], "count")))
    value = F.coalesce(*narrow.columns)
    falling = F.col("__set").isin([of_set[name] for name in newest_first])
    order = [F.when(~falling, F.col("count")).desc(), F.when(falling, value).desc(), value.asc()]
    item = F.row_number().over(Window.partitionBy("__set").orderBy(*order))  # one row per value of a column
    return counted.where(value.isNotNull() | (F.col("__set") == everything)).select(section.alias("section"), item.alias("item"), content.alias("content"))
