"""Personal data in texts, also where it is disguised.

Plain identifiers are found by pattern. Disguised ones are found in a normalised
copy of the text: look-alike letters become ASCII letters, digits spelled as
words become digits, and "at" and "dot" in brackets or between spaces become
signs. Every character of the copy knows the part of the text it came from, so
what is found there is reported in places of the original text.

No pattern starts inside a run of digits or white space, so the time grows with the
length of a text, whatever it holds.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import text_function

#: Kinds of identifiers, in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}


def _emails(text: str) -> Iterable[tuple[int, int]]:
    """Leftmost addresses that don't overlap, searched from their @ signs: long texts without any cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: for each kind the leftmost matches that don't overlap, less those that fail its check."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for kind, (pattern, valid) in _PATTERNS.items():
        if kind != "phone" or "+" in text:
            spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# Letters of other scripts that look like ASCII letters, above the letters they look like.
_LOOK_ALIKE = {
    "аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅԌԚԜ": "aeopcyxijshdqwABEKMHOPCTYXIJSGQW",
    "οναικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ovaikpuABEZHIKMNOPTYX",
}
_DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")


@lru_cache(maxsize=1)
def _letters() -> dict[int, str]:
    """ASCII for each look-alike, wide or mathematical character."""
    table = {a: b for other, plain in _LOOK_ALIKE.items() for a, b in zip(other, plain, strict=True)}
    for code in (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            table[chr(code)] = plain
    return str.maketrans(table)


_DIGIT = "|".join(_DIGIT_WORDS)
_OPEN, _CLOSE = r"(?:(?<!\s)\s*+)?[\[({<]\s*+", r"\s*+[\])}>]\s*+"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|(?<=\w)\s++dot\s++(?=\w))"
_DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w)\s++at\s++(?=[\w-]++{_DOT}))|(?P<dot>{_DOT})"
    rf"|\b(?P<digit>{_DIGIT})\b(?:[\s-](?=(?:{_DIGIT})\b))?|(?P<plus>\bplus\s++(?=[0-9]|(?:{_DIGIT})\b))"
    r"|(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)",
    re.IGNORECASE,
)


def normalise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """A text without disguises, and where its parts come from.

    The parts are (place in the copy, start, end in the text) in order. A part is
    either one new character for a stretch of text, or text taken over as it is.
    """
    plain = text.translate(_letters())
    copy, parts, done, size = [], [], 0, 0
    for found in _DISGUISE.finditer(plain):
        kind = found.lastgroup
        new = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}.get(kind)
        if new is None:
            new = str(_DIGIT_WORDS.index(found["digit"].lower()))
        for piece, start, end in ((plain[done : found.start()], done, found.start()), (new, found.start(), found.end())):
            if piece:
                copy.append(piece)
                parts.append((size, start, end))
                size += len(piece)
        done = found.end()
    copy.append(plain[done:])
    parts.append((size, done, len(text)))
    return "".join(copy), parts


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only in the normalised text, in places of the original."""
    copy, parts = normalise(text)
    if copy == text:
        return []
    places = [part[0] for part in parts]

    def source(place: int, last: bool) -> int:
        at, start, end = parts[bisect_right(places, place) - 1]
        taken_over = places[-1] == at or places[bisect_right(places, at)] - at == end - start
        if taken_over:
            return start + place - at + last
        return end if last else start

    return [(source(a, False), source(b - 1, True), kind) for a, b, kind in plain_spans(copy)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and those disguised ones that aren't wholly inside a plain one of their kind.

    A disguised identifier can overlap a plain one that is only a part of it.
    """
    plain = plain_spans(text)
    known = {kind: [(a, b) for a, b, other in plain if other == kind] for kind in KINDS}

    def covered(start: int, end: int, kind: str) -> bool:
        before = bisect_right(known[kind], start, key=lambda s: s[0])  # spans of a kind don't overlap
        return before > 0 and end <= known[kind][before - 1][1]

    added = [s for s in disguised_spans(text) if not covered(*s)]
    return plain, sorted(plain + added, key=lambda s: (s[0], KINDS.index(s[2]))) if added else plain


def mask(text: str) -> str:
    """The text with every identifier replaced by its kind in square brackets; spans that overlap become one."""
    out, done = [], 0
    for start, end, kind in find_spans(text)[1]:
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join(out) + text[done:] if done else text


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, one row per input row.

    Counts of plainly written identifiers per kind, the SHA-256 of their list, and
    ``spans``: all identifiers, disguised ones included, as ``kind:start:end`` in
    characters, the end exclusive, by start and kind. NULL counts as empty.
    """

    def rows(texts: Sequence[str]) -> Iterable[tuple]:
        for text in texts:
            plain, spans = find_spans(text)
            kinds = [kind for _, _, kind in plain]
            yield (*map(kinds.count, KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(spans))

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    found = text_function(rows, f"{counts}, base_sha256 string, spans string")
    return docs.select(F.col(id_col), found(text_col).alias("_f")).select(id_col, "_f.*")


def masked(text: Column | str) -> Column:
    """A text column with its personal data masked; NULL stays NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), text_function(lambda texts: ((mask(t),) for t in texts), "text string")(text)["text"])
