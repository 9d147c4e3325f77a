"""Column functions: built-in Spark expressions only, no Python UDFs."""

from keyfeed.functions.dates import (
    compact_date,
    compact_date_to_iso,
    iso_date_prefix,
    iso_midnight,
    year_text,
)
from keyfeed.functions.jsontext import (
    json_array_text,
    variant_array_text,
    variant_leaf_text,
    variant_scalar_text,
)
from keyfeed.functions.text import (
    distinct_words,
    has_visible_char,
    holds_phrase,
    is_blank,
    preview,
    words,
)

__all__ = [
    "compact_date",
    "compact_date_to_iso",
    "iso_date_prefix",
    "iso_midnight",
    "year_text",
    "json_array_text",
    "variant_array_text",
    "variant_leaf_text",
    "variant_scalar_text",
    "distinct_words",
    "has_visible_char",
    "holds_phrase",
    "is_blank",
    "preview",
    "words",
]
