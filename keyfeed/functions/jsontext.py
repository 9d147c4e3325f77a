r"""JSON text for arrays, and string views of VARIANT leaves.

The synced table stores every array as JSON array text with ``", "`` between
elements, and an empty or missing array as NULL. Strings are written as
ASCII-only JSON: quote and backslash escaped, ``\n \r \t \b \f`` short
escapes, and every other character outside printable ASCII as ``\uXXXX``
(lower-case hex, UTF-16 surrogate pairs above U+FFFF), so the text is
byte-for-byte what the table already holds and exact comparisons with stored
rows work. Each element is encoded on its own, so commas and quotes inside
values are never confused with separators. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfeed.functions.util import as_col

SEPARATOR = ", "


_PRINTABLE = r"^[\x20-\x7E]*\z"
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def _escape_char(ch: Column) -> Column:
    out = None
    for raw, escaped in _SHORT_ESCAPES.items():
        out = F.when(ch == raw, F.lit(escaped)) if out is None else out.when(ch == raw, F.lit(escaped))
    utf16 = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
    return out.when(ch.rlike(r"^[\x20-\x7E]\z"), ch).otherwise(F.regexp_replace(utf16, "(.{4})", r"\\u$1"))


def json_string(c) -> Column:
    """A string as an ASCII-only JSON string literal (see the module notes); NULL stays NULL.

    Printable ASCII (the common case) takes the fast path through ``to_json``;
    other strings are split into code points and escaped one by one.
    """
    c = as_col(c)
    one = F.to_json(F.array(c))
    fast = F.substring(one, F.lit(2), F.length(one) - 2)
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    slow = F.concat(F.lit('"'), F.array_join(F.transform(chars, _escape_char), ""), F.lit('"'))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.rlike(_PRINTABLE), fast).otherwise(slow)


def _bracket(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, SEPARATOR), F.lit("]"))


# Separator and NULL stand-ins for the fast path; neither can occur in printable ASCII.
_SEP_MARK = "\x00"
_NULL_MARK = "\x01"


def _printable_array_text(c: Column) -> Column:
    """Array text for arrays whose strings are all printable ASCII, without a per-element lambda.

    The elements are joined with a NUL separator and NULLs as a 0x01 mark,
    escaped once (backslash, then quote), and the marks are turned into
    ``", "`` separators and ``null``: plain string functions that stay inside
    whole-stage code generation.
    """
    joined = F.array_join(c, "\u0000", "\u0001")
    escaped = F.regexp_replace(F.regexp_replace(joined, r"\\", r"\\\\"), '"', r'\\"')
    quoted = F.concat(F.lit('"'), F.regexp_replace(escaped, _SEP_MARK, '", "'), F.lit('"'))
    return F.concat(F.lit("["), F.regexp_replace(quoted, '"' + _NULL_MARK + '"', "null"), F.lit("]"))


def json_array_text(c) -> Column:
    """``ARRAY<STRING>`` -> ``["a", "b"]``; empty or NULL array -> NULL; NULL element -> ``null``."""
    c = as_col(c)
    printable = F.array_join(c, "").rlike(_PRINTABLE)
    general = _bracket(F.transform(c, lambda e: F.coalesce(json_string(e), F.lit("null"))))
    return F.when(F.size(c) > 0, F.when(printable, _printable_array_text(c)).otherwise(general))


def variant_array_text(v) -> Column:
    """A VARIANT holding an array -> JSON array text as above; anything else -> NULL.

    String elements are written as above; other elements with ``to_json``, so
    objects inside arrays stay nested and the text parses back to the same array.
    """
    v = as_col(v)
    arr = F.try_variant_get(v, "$", "array<variant>")

    def element(e: Column) -> Column:
        text = F.when(variant_type(e) == "STRING", json_string(F.try_variant_get(e, "$", "string")))
        return F.coalesce(text, F.to_json(e), F.lit("null"))

    strings_only = variant_type(v).isin("ARRAY<STRING>", "ARRAY<VOID>")
    general = F.when(F.size(arr) > 0, _bracket(F.transform(arr, element)))
    return F.when(strings_only, json_array_text(F.try_variant_get(v, "$", "array<string>"))).otherwise(general)


def variant_type(v) -> Column:
    """Upper-case type name of a VARIANT value (``STRING``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(as_col(v))


def is_variant_object(v) -> Column:
    """True for a JSON object (empty included). Casting to an empty struct checks only the
    value's type tag; ``schema_of_variant`` would describe the whole object first."""
    return F.try_variant_get(as_col(v), "$", "struct<>").isNotNull()


def variant_scalar_text(v) -> Column:
    """A scalar VARIANT as text: strings as sent, numbers and booleans as JSON text, null -> NULL."""
    return F.try_variant_get(as_col(v), "$", "string")


def variant_leaf_text(v, kind: str = "mixed") -> Column:
    """Flattened text of one leaf value.

    ``kind`` is what schema discovery saw at this path over all records:
    ``scalar`` and ``array`` skip the per-value type test; ``mixed`` (a path that
    is an object in some records) yields NULL where the value is an object,
    since such a record produces deeper names instead.
    """
    v = as_col(v)
    if kind == "scalar":
        return variant_scalar_text(v)
    if kind == "array":
        return variant_array_text(v)
    t = variant_type(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit(None).cast("string"))
        .when(t.startswith("ARRAY"), variant_array_text(v))
        .otherwise(variant_scalar_text(v))
    )
