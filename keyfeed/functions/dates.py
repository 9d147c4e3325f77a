"""Compact ``YYYYMMDD`` date handling.

Feed records carry dates as eight-digit text. Anything else (dashes, seven or
ten characters, ``00000000``, month 13, 29 February of a common year, ``''``)
is not a date. Everything here is a built-in Column expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfeed.functions.util import as_col

ISO_SUFFIX = "T00:00:00Z"


def compact_date(c) -> Column:
    """DATE for exactly eight ASCII digits naming a real calendar date, else NULL."""
    c = as_col(c)
    eight_digits = (F.length(c) == 8) & c.rlike("^[0-9]{8}$")
    return F.when(eight_digits, F.try_to_date(c, "yyyyMMdd"))


def iso_midnight(d) -> Column:
    """A DATE as ``YYYY-MM-DDT00:00:00Z`` text; NULL stays NULL."""
    d = as_col(d)
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(ISO_SUFFIX))


def compact_date_to_iso(c) -> Column:
    """``20240229`` -> ``2024-02-29T00:00:00Z``; NULL for anything not a real date."""
    return iso_midnight(compact_date(c))


def iso_date_prefix(c) -> Column:
    """DATE from text that starts with a valid ``YYYY-MM-DD`` (a saved cursor), else NULL."""
    c = as_col(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(head, "yyyy-MM-dd"))


def year_text(c) -> Column:
    """First four characters of the stored text (all of it when shorter)."""
    return F.substring(as_col(c), 1, 4)
