"""The feed API's documented search forms, as filters on a synced table.

``field:[a TO b]`` is an inclusive range on valid dates, numbers or text, ``field:"phrase"`` a
case-insensitive whole-word phrase match, and ``count=field.exact`` /
``count=field`` are value and word counts. All of them are plain filters or
aggregations, so Catalyst pushes what it can into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.functions import compact_date, holds_phrase
from keyfeed.operators.recalls import term_counts
from keyfeed.operators.reports import value_counts


def _as_date(text: str) -> _dt.date:
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def range_search(df: DataFrame, lo: str, hi: str, col: str = "report_date", key: str = "recall_number") -> DataFrame:
    """Rows whose ``col`` is a valid compact date with ``lo <= date <= hi`` (both inclusive)."""
    d = compact_date(col)
    # Valid eight-digit dates order as text, so the text range is implied and can be pushed down.
    text_range = F.col(col).between(F.lit(lo), F.lit(hi))
    return df.where(text_range & d.between(F.lit(_as_date(lo)), F.lit(_as_date(hi)))).select(key, col)


def integer_between(col: str, lo: int, hi: int) -> Column:
    """True when text is an integer of any length from ``lo`` to ``hi``: an optional '-' and digits 0 to 9, nothing else."""
    text = F.col(col)
    digits = F.regexp_replace(text, "^-?0*", "")
    size = F.struct(F.length(digits), digits)  # without leading zeros, longer is larger
    negative = text.startswith("-") & (digits != "")

    def at_most(bound: int) -> Column:
        plain = str(abs(bound)).lstrip("0")
        limit = F.struct(F.lit(len(plain)), F.lit(plain))
        return negative & (size >= limit) if bound < 0 else negative | (size <= limit)

    return text.rlike(r"^-?[0-9]+\z") & at_most(hi) & ~at_most(lo - 1)


def field_range_search(
    df: DataFrame, numbers: dict[str, tuple[int, int]], texts: dict[str, tuple[str, str]], key: str = "recall_number"
) -> DataFrame:
    """One row per row and field that lies in its range, both ends inclusive: key, field and value.

    ``numbers`` compares text as integers, ``texts`` by code point. NULL is in no range.
    """
    hits = [F.when(integer_between(c, *ends), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c, ends in numbers.items()]
    hits += [F.when(F.col(c).between(*ends), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c, ends in texts.items()]
    return df.select(key, F.inline(F.filter(F.array(*hits), lambda hit: hit.isNotNull())))


def phrase_search(df: DataFrame, col: str, phrase: str, key: str = "recall_number") -> DataFrame:
    """Rows whose ``col`` holds the phrase's words as a consecutive run, ignoring case."""
    return df.where(holds_phrase(col, phrase)).select(key, col)


def exact_term_counts(df: DataFrame, col: str) -> DataFrame:
    """Each whole non-NULL value as a term, ``''`` included."""
    return value_counts(df, col, name="term")


def token_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows holding each lower-cased word of ``col``."""
    return term_counts(df, col)
