"""Text helpers: previews, blank tests and word splitting.

Lengths and cuts count code points (Spark strings are UTF-8 and ``substring``
and ``length`` work in characters). Whitespace follows the Unicode White_Space
property via Java's ``(?U)`` flag, so no-break and ideographic spaces are blank
too; plain ``trim`` would only strip ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfeed.functions.util import as_col

ELLIPSIS = "..."

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def preview(c, n: int, always: bool = False) -> Column:
    """First ``n`` characters plus ``...``.

    ``always=False`` adds the suffix only when the text was cut (a text of
    exactly ``n`` characters is unchanged); ``always=True`` adds it whatever the
    length. NULL in, NULL out.
    """
    c = as_col(c)
    cut = F.concat(F.substring(c, 1, n), F.lit(ELLIPSIS))
    if always:
        return cut
    return F.when(F.length(c) > n, cut).otherwise(c)


def has_visible_char(c) -> Column:
    """True when the text holds a character that is not Unicode whitespace."""
    return as_col(c).rlike(r"(?U)\S")


def is_blank(c) -> Column:
    """Non-empty text made only of Unicode whitespace."""
    c = as_col(c)
    return (F.length(c) > 0) & ~c.rlike(r"(?U)\S")


def words(c) -> Column:
    """Lower-cased words of a text as an array (empty for no words, NULL for NULL)."""
    return F.regexp_extract_all(F.lower(as_col(c)), F.lit(WORD_PATTERN), 0)


def distinct_words(c) -> Column:
    return F.array_distinct(words(c))


def holds_phrase(c, phrase: str) -> Column:
    """True when the phrase's words occur among the text's words as a consecutive run.

    Words never contain spaces, so joining both sides with single spaces and
    padding the ends makes a substring test exact.
    """
    import regex

    phrase_words = [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", phrase)]
    if not phrase_words:
        return F.lit(False)
    needle = " " + " ".join(phrase_words) + " "
    hay = F.concat(F.lit(" "), F.array_join(words(c), " "), F.lit(" "))
    return F.when(as_col(c).isNull(), F.lit(False)).otherwise(F.instr(hay, needle) > 0)
