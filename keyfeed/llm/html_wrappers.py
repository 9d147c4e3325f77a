"""Main texts of web pages, found with wrappers learnt from each host's pages.

Pages of a host mostly come from one template. A wrapper is a regular expression
without alternatives that all of them match: tags in order, slots for text, groups
that repeat, and parts that only some pages have. It is made by aligning one token
stream after the other with what is known so far. Strings that most pages of a host
have behind the same tag belong to the template: they stand in the wrapper as they
are, and only texts that differ fall into slots. Which slots hold the article is then
decided once per host, on the wrapper. Inside article and main elements the template's
strings count too, as headings that all articles share are part of them.

Hosts differ widely in size, so streams are aligned first within each task, then
in shares of what the tasks found, and at last per host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.text_columns import arrow_function
from keyfeed.workspace import checkpointed, ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^<>]*/>"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|math|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: A tag that the end of the page cuts off.
_CUT_SHORT = re.compile(r"<[a-z/!][^<>]*\Z", re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Whole class names, ids and roles of what surrounds an article.
_AROUND = frozenset(
    "nav navigation navbar main-nav site-nav nav-menu menu main-menu header site-header page-header masthead footer site-footer "
    "page-footer sidebar side-bar left-sidebar right-sidebar aside ad ads ad-slot ad-banner advert adverts advertisement advertising "
    "banner promo sponsor sponsored cookie cookies cookie-notice cookie-banner cookie-bar cookie-consent consent notice notices alert "
    "popup modal comment comments comment-list comments-area respond replies disqus disqus_thread breadcrumb breadcrumbs pagination "
    "pager share sharing share-buttons social social-links social-share related related-posts related-articles recommended widget "
    "newsletter newsletter-signup subscribe login signup search search-form search-box toolbar contentinfo complementary dialog".split()
)
#: Elements that hold a page or an article, and headings: their names say what a page is about, not that it ends there.
_NEVER_AROUND = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Elements that surround articles or take input.
_APART = frozenset("nav header footer aside form menu button label fieldset dialog option datalist head object audio video canvas".split())
_MAIN = frozenset(("article", "main"))
#: Elements inside a line of text: they start no new block and aren't part of wrappers.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Those of them that hold nothing.
_EMPTY = frozenset(("br", "img", "wbr"))
#: Elements without an end tag, or whose end tag may be missing: they start a block and hold no others here.
_OPEN = frozenset("p li dt dd td th tr thead tbody tfoot hr meta link base input col source track param area embed".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT = "T"
#: Starts the token of a string that belongs to the template; its hash follows.
FIXED = "="
#: Where a text lies: in an article or main element, outside of these, in an element whose class, id or role sets it apart, or in the template.
IN_ARTICLE, OUTSIDE, NAMED_AROUND, IN_TEMPLATE = 4, 3, 2, 1
MOSTLY_TEMPLATE = 10
#: Wrappers of all hosts are sent to every executor up to this size; beyond it they are joined.
BROADCAST_BYTES = 32 << 20
_LONGEST_GROUP = 40


def _stands_around(attributes: str) -> bool:
    return any(not _AROUND.isdisjoint(m[1].strip("\"'").lower().split()) for m in _NAMED.finditer(attributes))


def tokens(page: str) -> tuple[list[str], list[str]]:
    """The tags and texts of a page: its tokens, and the text of each TEXT token.

    An opening tag is ``<name``, with ``!`` if a class, id or role says that it
    stands around an article. Texts are decoded, with single spaces.
    """
    found: list[str] = []
    texts: list[str] = []
    line: list[str] = []
    #: Elements inside lines that are still open, and the places of their tokens; None for those without one.
    inside: list[tuple[str, int | None]] = []
    done = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            found.append(TEXT)
            texts.append(text)

    for tag in _MARKUP.finditer(page):
        line.append(page[done : tag.start()])
        done = tag.end()
        name = (tag["name"] or "").lower()
        around = not tag["end"] and tag["more"] and name not in _NEVER_AROUND and _stands_around(tag["more"])
        closed = None
        if name in _INLINE and name not in _EMPTY:
            if not tag["end"]:
                inside.append((name, None))
            elif own := [i for i, (other, _) in enumerate(inside) if other == name]:
                closed = inside.pop(own[-1])[1]
        if not name or name in _INLINE and not around and closed is None:
            if name in ("br", "img") or tag["raw"]:
                line.append(" ")
            continue
        end_block()
        if around and name in _INLINE and name not in _EMPTY:
            inside[-1] = (name, len(found))
        if not tag["end"]:
            found.append(f"<{name}{'!' * bool(around)}")
        elif name not in _OPEN:
            found.append(f"</{name}")
    line.append(_CUT_SHORT.sub("", page[done:]))
    end_block()
    for place in sorted((place for _, place in inside if place is not None), reverse=True):
        del found[place]  # never closed, so it can't tell what it holds
    return found, texts


def string_tokens(stream: Sequence[str], texts: Sequence[str]) -> list[str]:
    """For each text of a page, the token it has if it belongs to the template: a hash of the tag before it and the text."""
    before = (stream[i - 1] if i else "" for i, token in enumerate(stream) if token == TEXT)
    return [FIXED + blake2b(f"{tag} {text}".encode(errors="replace"), digest_size=8).hexdigest() for tag, text in zip(before, texts, strict=True)]


def with_template(stream: Sequence[str], texts: Sequence[str], template: Container[str]) -> list[str]:
    """The tokens of a page, with those texts that belong to the template as tokens of their own."""
    if not template:
        return list(stream)
    strings = iter(string_tokens(stream, texts))
    return [token if token != TEXT else string if (string := next(strings)) in template else TEXT for token in stream]


def _balanced(group: Sequence[str]) -> bool:
    """Whether all elements that a group opens end in it, and no others do."""
    depth = 0
    for token in group:
        if token.startswith("</"):
            depth -= 1
        elif token[0] == "<" and token.strip("<!") not in _OPEN:
            depth += 1
        if depth < 0:
            return False
    return depth == 0


def fold(stream: Sequence[str]) -> tuple[list[str], list[int]]:
    """A token stream with repeated groups written once, as ``( ... )+``, and where each text went."""
    out: list[str] = []
    places: list[int] = []
    groups: list[tuple[int, int]] = []
    for token in stream:
        if token[0] in (TEXT, FIXED):
            places.append(len(out))
        out.append(token)
        for size in range(1, min(_LONGEST_GROUP, len(out) // 2) + 1):
            if out[-size - 1] == token and out[-size:] == out[-2 * size : -size] and _balanced(out[-size:]):
                del out[-size:]
                for i in range(len(places) - 1, -1, -1):
                    if places[i] < len(out):
                        break
                    places[i] -= size
                within = []
                while groups and groups[-1][1] > len(out):  # groups inside the second copy are groups of the first
                    a, b = groups.pop()
                    within.append((a - size, b - size))
                groups += [*reversed(within), (len(out) - size, len(out))]
                break
    starts, ends = [0] * (len(out) + 1), [0] * (len(out) + 1)
    for a, b in set(groups):
        starts[a] += 1
        ends[b] += 1
    marked: list[str] = []
    moved = []
    for i in range(len(out) + 1):
        marked += [")+"] * ends[i] + ["("] * starts[i]
        moved.append(len(marked))
        marked += out[i : i + 1]
    return marked, [moved[i] for i in places]


def _same(wrapper: Sequence[str]) -> list[str]:
    return [token.rstrip("?") for token in wrapper]


def merge(wrapper: Sequence[str], stream: Sequence[str]) -> list[str]:
    """The wrapper that matches all that either of two matches: what only one has becomes optional, marked ``?``."""
    merged: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, _same(wrapper), _same(stream), False).get_opcodes():
        if kind == "equal":
            merged += (max(x, y, key=len) for x, y in zip(wrapper[a:b], stream[c:d], strict=True))
        else:
            merged += (token.rstrip("?") + "?" for token in (*wrapper[a:b], *stream[c:d]))
    return merged


def merge_all(wrappers: Iterable[str]) -> str:
    """Merges wrappers, given and returned as tokens between spaces; the result doesn't depend on their order."""
    first, *rest = sorted(set(wrappers), key=lambda w: (len(w), w)) or [""]
    merged = first.split()
    for other in rest:
        merged = merge(merged, other.split())
    return " ".join(merged)


@lru_cache(maxsize=10_000)
def article_slots(wrapper: str) -> dict[int, int]:
    """The places of texts that can belong to an article, and where they lie, the likeliest with the highest number.

    In a header, only headings count, and only inside an article.
    """
    slots: dict[int, int] = {}
    path: list[str] = []
    last = ""
    for place, token in enumerate(_same(wrapper.split())):
        if token[0] in (TEXT, FIXED):
            names = {name.strip("<!") for name in path}
            apart = names & _APART
            heading = apart == {"header"} and names & _MAIN and names & _HEADINGS
            if not apart or heading:
                named = any(name.endswith("!") for name in (*path, last))
                other = IN_TEMPLATE if token != TEXT else NAMED_AROUND if named else OUTSIDE
                slots[place] = IN_ARTICLE if names & _MAIN and not named else other
        elif token.startswith("</"):
            name = token[2:]
            opened = [i for i, other in enumerate(path) if other.strip("<!") == name]
            del path[opened[-1] if opened else len(path) :]
            last = ""
        elif token[0] == "<":
            if token.strip("<!") in _OPEN:
                last = token
            else:
                path.append(token)
                last = ""
    return slots


@lru_cache(maxsize=10_000)
def _matched(wrapper: str, stream: str) -> dict[int, int]:
    """Where the tokens of a folded page stand in its host's wrapper."""
    matcher = SequenceMatcher(None, _same(wrapper.split()), stream.split(), False)
    return {b + i: a + i for a, b, size in matcher.get_matching_blocks() for i in range(size)}


@lru_cache(maxsize=10_000)
def _template(wrapper: str) -> frozenset[str]:
    return frozenset(token for token in _same(wrapper.split()) if token[0] == FIXED)


def main_text(page: str, wrapper: str) -> str:
    """The article of a page, its blocks on lines of their own.

    Texts in the wrapper's article are taken; if the page has none there, all that
    isn't set apart and differs between pages. If nothing does, what class names set
    apart is taken, and at last the template's own strings. These are also taken where
    they hold over ``MOSTLY_TEMPLATE`` times as much as what differs: then the article
    itself must be on most of the host's pages. Pages that the wrapper doesn't cover are judged by themselves.
    """
    stream, texts = tokens(page)
    folded, places = fold(with_template(stream, texts, _template(wrapper)))
    own = " ".join(folded)
    where = _matched(wrapper, own)
    if not all(place in where for place in places):
        wrapper, where = own, {place: place for place in places}
    slots = article_slots(wrapper)
    kept = [(text, slots[where[place]]) for text, place in zip(texts, places, strict=True) if where[place] in slots]
    best = {max((rank for _, rank in kept), default=0)}
    sizes = {rank: sum(len(text) for text, other in kept if other == rank) for rank in (OUTSIDE, IN_TEMPLATE)}
    if best == {OUTSIDE} and sizes[IN_TEMPLATE] > MOSTLY_TEMPLATE * sizes[OUTSIDE]:
        best.add(IN_TEMPLATE)
    return "\n".join(text for text, rank in kept if rank in best)


def _host(url_col: str):
    return F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://([^/?#]+)", 1)), F.lit(""))


def template_strings(pages: DataFrame) -> DataFrame:
    """The strings of every host's template: ``host`` and ``template``, their tokens between spaces.

    They are on more than two thirds of the host's pages and on three at least. Pages with
    the same three longest texts, as an article and its print version, count once. ``pages`` has the columns ``host`` and ``html``.
    """

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                found, texts = tokens(page or "")
                if texts:
                    own = string_tokens(found, texts)
                    longest = " ".join(sorted(texts, key=lambda t: (-len(t), t))[:3])
                    same = int.from_bytes(blake2b(longest.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)
                    # The row without a string counts the page itself.
                    rows += ((host, string, same) for string in {"", *own})
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["host", "string", "page"])

    found = pages.mapInArrow(strings, "host string, string string, page bigint").distinct()
    counted = checkpointed(found.groupBy("host", "string").agg(F.count("*").alias("n")).where("n > 2"))
    total = counted.where("string = ''").select("host", F.col("n").alias("pages"))
    common = counted.where("string != ''").join(total, "host").where("3 * n > 2 * pages")
    return common.groupBy("host").agg(F.array_join(F.sort_array(F.collect_list("string")), " ").alias("template"))


def _with_hosts(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Pages with what is known of their hosts, by the column ``host``; ``known`` has one string per host."""
    known = checkpointed(known)
    _, value = known.columns
    size = known.agg(F.sum(F.octet_length("host") + F.octet_length(value) + 40)).first()[0] or 0
    return pages.join(F.broadcast(known) if size <= BROADCAST_BYTES else known, "host", "left")


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html", shares: int = 64) -> DataFrame:
    """The wrapper of every host, from all its pages: ``host`` and ``wrapper``."""
    ship_package(pages.sparkSession)

    def streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, set[str]] = {}
        for batch in batches:
            for host, page, template in zip(*(batch[c].to_pylist() for c in ("host", "html", "template")), strict=True):
                known = found.setdefault(host, set())
                known.add(" ".join(fold(with_template(*tokens(page or ""), _template(template or "")))[0]))
                if len(known) > 200:
                    found[host] = {merge_all(known)}
        rows = [(host, merge_all(known)) for host, known in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 2, names=["host", "wrapper"])

    @arrow_function("string")
    def merged(wrappers: pa.Array) -> pa.Array:
        return pa.array(map(merge_all, wrappers.to_pylist()), pa.string())

    pages = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html"))
    found = _with_hosts(pages, template_strings(pages)).mapInArrow(streams, "host string, wrapper string")
    for parts in (shares, 1):
        found = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(parts)).alias("share"))
        found = found.agg(F.collect_set("wrapper").alias("wrappers")).select("host", merged("wrappers").alias("wrapper"))
    return found


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page and its length in characters, one row per input row.

    Pages without a URL share one wrapper. NULL and empty pages have an empty text.
    """
    @arrow_function("string")
    def texts(html_: pa.Array, wrapper: pa.Array) -> pa.Array:
        rows = zip(html_.to_pylist(), wrapper.to_pylist(), strict=True)
        return pa.array([main_text(page or "", known or "") for page, known in rows], pa.string())

    page = pages.select(F.struct(id_col, url_col).alias("page"), F.col(html_col).alias("html"), _host(url_col).alias("host"))
    page = _with_hosts(page, infer_wrappers(pages, url_col, html_col))
    return page.select(F.col("page")[id_col].alias(id_col), F.col("page")[url_col].alias(url_col), texts("html", "wrapper").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
