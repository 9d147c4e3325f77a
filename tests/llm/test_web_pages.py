"""Articles and archives of small web pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random
from html.parser import HTMLParser

import pytest

from keyfeed.llm import html_wrappers, warc

PAGE = """<html><head><title>x</title></head><body><div class="cookie-notice">We use cookies</div>
<header><a>Site</a><h1>Site name</h1></header><div id=menu><ul><li>a<li>b</ul></div><main><article><header><h1>Title &amp; more
</h1><span>by X</span></header><p>One <b>two</b>\n three.<p>four&nbsp;five</p><div class="advert"><p>Buy</p></div>%s<form><input name=q>
find</form><section id="comments"><article class=comment><p>nice</article></section></article></main><aside>side</aside>
<footer>f</footer><script>if(a<b)document.write("<p>no</p>")</script></body></html>"""


def articles(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r["page_id"]: (r["text"], r["n_chars"]) for r in html_wrappers.extract_articles(pages).collect()}


def test_articles_without_what_surrounds_them(spark):
    start = "Title & more\nOne two three.\nfour five"
    rows = [
        (1, "http://a.example/1", PAGE % "<ul><li>i1<li>i2<li>i3</ul>", "x"),
        (2, "http://a.example/2", PAGE % "<table><tr><td>c1<td>c2</table>", "x"),
        (3, "http://a.example/3", PAGE % "", "x"),
        (4, "http://b.example/", "<div>Only <i>one</i> line &lt; 3 & more", None),
        (5, None, "cut <b>off</b> here <a hre", None),
        (6, "http://a.example/6", None, None),
        (7, "http://a.example/7", "", None),
    ]
    want = {
        1: start + "\ni1\ni2\ni3", 2: start + "\nc1\nc2", 3: start, 4: "Only one line < 3 & more", 5: "cut off here", 6: "", 7: "",
    }
    assert articles(spark, rows) == {i: (t, len(t)) for i, t in want.items()}
    assert articles(spark, []) == {}


def test_names_that_only_contain_a_listed_word_drop_nothing():
    pages = {
        '<body class="has-sidebar search"><p>one</p></body>': "one",
        '<article class="related-post share"><h2 id="related-work">Work</h2><p>one</p></article>': "Work\none",
        '<div class="post"><h2 id="search">Search</h2><p>one</p><div class="wide Sidebar">side</div></div>': "Search\none",
        '<div class="social-history"><p>one</p></div><div class="social">links</div>': "one",
        '<div class="social"><p>all there is</p></div><nav>menu</nav>': "all there is",
    }
    assert {page: html_wrappers.main_text(page, "") for page in pages} == pages


def test_strings_on_all_pages_of_a_host_are_no_article(spark):
    around = "<div><ul><li>Home<li>Contact</ul></div><div>We count visits</div><div>%s</div><div>© A. Nyone</div>"
    bodies = {
        1: ("<h1>Contact</h1><p>Write to us.", "Contact\nWrite to us."),
        2: ("<h1>Soup</h1><p>Boil water.<p>Add salt.<ul><li>water<li>salt</ul>", "Soup\nBoil water.\nAdd salt.\nwater\nsalt"),
        3: ("Only a line", "Only a line"),
        4: ("<h2>Bread</h2><table><tr><td>flour<td>500 g</table>", "Bread\nflour\n500 g"),
    }
    rows = [(i, f"http://plain.example/{i}", around % body, None) for i, (body, _) in bodies.items()]
    rows += [(i, f"http://copies.example/{i}", "<div>Same</div><div>on both</div>", None) for i in (8, 9)]
    want = {i: text for i, (_, text) in bodies.items()} | dict.fromkeys((8, 9), "Same\non both")
    assert {i: text for i, (text, _) in articles(spark, rows).items()} == want


def test_an_article_and_its_print_version(spark):
    story = "".join(f"<div>Part {i} of a story that both pages tell in the same words, from the start to the end.</div>" for i in range(4))
    rows = [
        (1, "http://small.example/a", f"{story}<div>Viewed 10 times</div>", None), (2, "http://small.example/print", f"{story}<div>Printed on Monday</div>", None),
        (3, "http://notice.example/a", f"<div>{'We use cookies. ' * 10}</div>{story}", None), (4, "http://notice.example/print", f"{story}<div>Printed</div>", None),
    ]
    assert all(text.count("of a story") == 4 for text, _ in articles(spark, rows).values())


class PlainParser(HTMLParser):
    """The words of a page outside named elements."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.apart, self.words = 0, []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.apart or dict(attrs).get("class") == "share":
            self.apart += tag in ("a", "span", "em", "div")

    def handle_endtag(self, tag):
        self.apart -= bool(self.apart) and tag in ("a", "span", "em", "div")

    def handle_data(self, data):
        if not self.apart:
            self.words += data.split()


def test_random_pages_keep_every_word_outside_named_elements():
    pick = random.Random(4)
    words = (f"w{i}" for i in itertools.count())

    def content(depth: int) -> str:
        return "".join(part(depth + 1) for _ in range(pick.randint(1, 4)))

    def part(depth: int) -> str:
        tag = pick.choice(("a", "span", "em", "div", "p", "text", "text", "svg"))
        if tag == "text" or depth > 5:
            return f" {next(words)} "
        if tag == "svg":
            return pick.choice((" <svg/> ", ' <svg width="1" /> ', " <br> ", " <img src='a>b'> "))
        named = pick.choice((' class="share"', ' class="x""', " class=y", "", ' title="1 > 0"', " data-a = 'b'"))
        return f"<{tag}{named}>{content(depth)}</{tag}>" if tag != "p" else f"<p{named.replace('share', 'z')}>{next(words)}</p>"

    for _ in range(2000):
        page = f"<article>{next(words)} {content(0)}</article>"
        assert html_wrappers.main_text(page, "").split() == PlainParser(page).words, page


@pytest.mark.parametrize(("page", "text"), [
    ('<article><p>Intro</p><a class="share">Share</a><p>Body</p></article>', "Intro\nBody"),
    ('<article><p>Intro</p><a class="share">Share<p>Body</p></article>', "Intro\nShare\nBody"),
    ('<article><p class="a"">Important</p><p class="b">More</p></article>', "Important\nMore"),
    ("<article>one <svg/> two<p>three</article>", "one two\nthree"),
])
def test_careless_markup_loses_no_text(page, text):
    assert html_wrappers.main_text(page, "") == text


def test_a_wrapper_has_optional_and_repeated_parts():
    streams = [html_wrappers.fold(html_wrappers.tokens(f"<div><h2>a</h2>{'<p>b' * n}{extra}</div>")[0])[0]
               for n, extra in ((1, ""), (4, ""), (2, "<hr>"))]
    wrapper = html_wrappers.merge_all(" ".join(s) for s in streams)
    assert wrapper == "<div <h2 T </h2 (? <p T )+? <hr? </div"
    assert html_wrappers.merge_all([wrapper, " ".join(streams[0])]) == wrapper


LARGE = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20


def test_archive_round_trip(spark, scratch):
    rows = [
        (5, "http://a.example/c?d#e", LARGE), (3, None, LARGE), (9, "http://x.example", LARGE), (7, "u", "short"), (8, "u", "short"),
        (1, "http://q.example/", None), (None, "http://n.example/", LARGE), (3, None, LARGE),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = sorted(map(tuple, warc.archive_and_verify(pages, f"{scratch}/warc").collect()), key=str)

    def expected(page_id, html):
        data = (html or "").encode()
        again = html == LARGE and page_id in (5, 9)
        return page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None

    assert got == sorted((expected(i, h) for i, _, h in rows), key=str)
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc"))
    assert captures.count() == len(rows)
    assert captures.where("request IS NULL OR response IS NULL OR metadata IS NULL").count() == 0
    stored = captures.where("response.type = 'response' AND octet_length(response.payload) > 100").first()
    assert bytes(stored["response"]["payload"]).decode() == LARGE
    assert warc.archive_and_verify(pages.limit(0), f"{scratch}/none").count() == 0


def test_damaged_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert [r[-1] for r in warc.parse_archive(gzip.compress(record) + gzip.compress(record))] == [b"hello"] * 2
    for damaged in (record[:-8], b"junk" + record, gzip.compress(record)[:-9]):
        with pytest.raises(ValueError):
            list(warc.parse_archive(damaged))
