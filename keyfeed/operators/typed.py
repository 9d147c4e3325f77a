"""Text columns of a synced table as dates, numbers, booleans and arrays.

Conversions are exact: a value has the whole form of its type or it fails. Nothing is
trimmed or guessed, so a value that was converted can be trusted, and one that wasn't
is reported with its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.functions import compact_date

FAILED = "failed"

_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1F]*+)*+"'
_SPACE = r"[ \t\n\r]*+"
_ITEM = rf"{_SPACE}(?:null|{_STRING}){_SPACE}"
#: A JSON array of strings and nulls. No part gives back what it matched, so long texts take one pass.
_TEXT_ARRAY = rf"\A{_SPACE}\[(?:{_ITEM}(?:,{_ITEM})*+|{_SPACE})\]{_SPACE}\z"


def whole_number(c: str) -> Column:
    """BIGINT for an optional '-' and digits 0 to 9 within its range, else NULL."""
    text = F.col(c)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def true_or_false(c: str) -> Column:
    """BOOLEAN for exactly ``true`` or ``false``, else NULL."""
    return F.when(F.col(c) == "true", F.lit(True)).when(F.col(c) == "false", F.lit(False))


def text_array(c: str) -> Column:
    """ARRAY<STRING> for a JSON array that holds only strings and nulls, else NULL."""
    return F.when(F.col(c).rlike(_TEXT_ARRAY), F.from_json(c, "array<string>"))


def typed(df: DataFrame, forms: dict[str, Callable[[str], Column]]) -> DataFrame:
    """``df`` with the columns in ``forms`` converted, and what failed in one more column.

    ``failed`` holds a (column, text) pair for each value that isn't NULL but has no
    converted form, in table order; it is empty if there is none. Columns that ``forms``
    doesn't name stay as they are.
    """
    converted = df.select("*", *[form(c).alias(f"__typed_{c}") for c, form in forms.items()])
    pairs = [
        F.when(F.col(c).isNotNull() & F.col(f"__typed_{c}").isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("text")))
        for c in df.columns
        if c in forms
    ]
    columns = [F.col(f"__typed_{c}").alias(c) if c in forms else F.col(c) for c in df.columns]
    return converted.select(*columns, F.array_compact(F.array(*pairs)).alias(FAILED))


#: Forms of the recall table's columns that aren't plain text.
RECALL_FORMS: dict[str, Callable[[str], Column]] = {
    "event_id": whole_number,
    "report_date": compact_date,
    "recall_initiation_date": compact_date,
    "center_classification_date": compact_date,
    "termination_date": compact_date,
    "product_refs_is_original_packager": true_or_false,
    "product_refs_brand_name": text_array,
    "product_refs_generic_name": text_array,
    "product_refs_manufacturer_name": text_array,
    "product_refs_product_type": text_array,
    "product_refs_route": text_array,
    "product_refs_substance_name": text_array,
    "product_refs_upc": text_array,
    "product_refs_package_ndc": text_array,
    "product_refs_application_number": text_array,
}
