"""Main text of made-up web pages."""

from __future__ import annotations

import random

import pytest

from tillbook.llm.main_text import article, main_text, packed, wrappers
from tillbook.llm.page_parts import aligned, fold, parse, pattern, unite


def site_of(*pages):
    first, *rest = (fold(parse(p)[0]) for p in pages)
    for page in rest:
        unite(first, page, 1)
    return first


def test_texts_differ_parts_repeat_or_are_missing():
    site = site_of("<nav>Home</nav><h1>A</h1><p>x</p><p>y</p>", "<nav>Home</nav><h1>B</h1><ul><li>1<li>2</ul><p>z</p>")
    assert pattern(site) == "<nav>text</> <h1>*</> <ul><li>*</>+</>? <p>*</>+"
    site = site_of("<h2>A</h2><p>x</p><h2>B</h2><p>y</p><p>z</p><h2>C</h2><p>v", "<h2>A</h2><p>x</p>")
    assert pattern(site) == "(<h2>*</> <p>*</>+)+"


def test_wrappers_do_not_grow_with_their_pages():
    pages = [f"<h1>{i}</h1><p>{i}<p>x" for i in range(400)]
    small, large = (packed(site_of(*pages[:n])) for n in (20, 400))
    assert len(large) <= len(small) + 20


def test_every_page_fits_its_wrapper():
    rng = random.Random(6)

    def page():
        blocks = [rng.choice(["<p>{}</p>", "<ul><li>{}<li>{}</ul>", "<h2>{}</h2>", "<div class=c{}>a</div>", "<table><tr><td>{}</table>"]) for _ in range(rng.randint(0, 90))]
        return "<div id=content>" + "".join(b.replace("{}", str(rng.randint(0, 99))) for b in blocks) + "</div>"

    pages = [page() for _ in range(60)]
    site = site_of(*pages)
    assert len(site.parts[0].parts) <= 60
    for source in pages:
        assert article(source, site).split("\n\n") == (parse(source)[1] or [""])


PAGES = {
    "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header><h1>T &amp;amp; U</h1></header><p>One<br>two &lt;3&nbsp;<b>b<i>o</i>ld</b> a < b</p>"
    "<aside>See too</aside><form><p>Name</p></form><section class='comments'><p>Nice</p></section></article></main><footer>(c)</footer>": "T &amp; U\n\nOne two <3 bold a < b",
    "<div class='site-header'>Site</div><div class=menu>A B</div><div id='main-content'><h2>T</h2>loose<p>One</p>tail<div class='cookie-notice'>We use cookies</div></div>"
    "<div class=sidebar>s</div>": "T\n\nloose\n\nOne\n\ntail",
    "<title>t</title><script>var a='<p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p title='a>b' >yes</p><ul><li><a href=1>link</a><li><a href=2>link</a></ul>": "yes",
    "<article><p><b>One.<br><p>Two</p></article><footer>f": "One.\n\nTwo",
    "<article><p>x <svg><text>no</text></svg> y <button>no</button></p><table><tr><td>1<td>2<tr><td>3</table><dl><dt>a<dd>b</dl></article>": "x y\n\n1\n\n2\n\n3\n\na\n\nb",
    "plain text": "plain text", "": "", "<p></p>": "", "<article><p>cut<": "cut<", "<article>a<p title=\"x>b": "a", "<nav>only</nav>": "", "<!--": "",
    "<article class='post has-sidebar'><p>kept</p></article><article class='related'><p>gone</p></article>": "kept",
}


@pytest.mark.parametrize("source", PAGES)
def test_pages_by_themselves(source):
    assert article(source, None) == PAGES[source]


def test_very_long_and_very_deep_pages():
    assert article("<article>" + "<p>ab</p>" * 100_000, None).count("ab") == 100_000
    assert article("<div>" * 50_000 + "deep" + "</div>" * 50_000 + "<p>end", None) == "deep\n\nend"
    assert article("<a b='" * 200_000, None) == ""


def test_whole_tables(spark, prose):
    def page(i):
        return f"<div><a href=/>Start</a></div><div><h3>{prose(5, i)}</h3><p>{prose(30, i)}</p><p>{prose(9, -i)}</p></div><div><p>Sign up now!</p></div>"

    rows = [(i, f"https://User@Made-Up.example:80/{i}", page(i), "x", 0) for i in range(40)]
    rows += [(100, None, page(100), "", 0), (101, "no address", "", "", 0), (102, "http://one.example", None, None, None), (1, rows[1][1], page(1), "x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int").repartition(40)
    got = main_text(pages)
    assert got.columns == ["page_id", "url", "host", "text"]
    want = lambda i: "\n\n".join((prose(5, i), prose(30, i), prose(9, -i)))
    # What all pages of a site say is its template; a page without a site has nothing to compare with.
    expected = [(i, want(i)) for i in [1, *range(40)]] + [(100, want(100) + "\n\nSign up now!"), (101, ""), (102, "")]
    assert sorted((r.page_id, r.text) for r in got.collect()) == sorted(expected)
    assert [r.host for r in wrappers(pages).collect()] == ["made-up.example"]
    assert main_text(pages.limit(0)).count() == 0


def test_alignment_keeps_every_part():
    one, other = (fold(parse(p)[0]).parts for p in ("<p>a</p><h2>b</h2><ul><li>c</ul>", "<h2>b</h2><table></table><p>a</p>"))
    pairs = list(aligned(one, other))
    assert [a for a, _ in pairs if a] == one and [b for _, b in pairs if b] == other
