"""Tests for main text extraction. All pages and hosts are synthetic."""

import pyarrow as pa
import pytest

from shelflog.llm.extraction import extract_text, extract_main_text
from shelflog.llm.html_blocks import Page
from tests.llm.corpus import assert_extra_columns_preserved, prose, with_extra_columns
from tests.support import PLAN_CONFIGS, collect_rows, create_session

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})


def create_pages_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        ("<P>a\n\t b<p>c<br>d<LI>e<li>f</ul>", "a b c d e f"),
        ("<p>un<b>bro</b>ken<!-- <p>no --></p><b><p>x</b>y</p>", "unbroken xy"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F375;&nbsp;&#0000000065;",
            "<b> &amp; é🍵 A",
        ),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</STYLE><p title="a>b">x',
            "x",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>z",
            "x",
        ),
        (
            "<div class='top ad-slot'>a</div><div id=cookieNotice>c</div><div class=shadow>x",
            "x",
        ),
        (
            "<p>x <span class=promo>a<span>b</span>c</span>y<span hidden>z</span></p>",
            "x y",
        ),
        ("<body class=nav><div class='has-sidebar'>x</div>", "x"),
        (
            "<div><a href=/>Home</a> | <a href=/>Blog</a></div><p>see <a href=/>this</a>",
            "see this",
        ),
        (
            "<p>o</p><article><header><h1>T</h1></header><p>x<footer>f</footer></article>",
            "T x",
        ),
        (
            "<main><p>x</p><section id=comments><article>c</article></section></main>",
            "x",
        ),
        (
            "<div>ad</div><div><div><h1>T</h1>by</div><p>story<p>on</div><p>wow",
            "T by story on",
        ),
        (
            "<div><h1>A</h1><p>long part</div><div><h2>B</h2><p>x</div>",
            "A long part B x",
        ),
        ("<form><input name=q>Go<article>x</article></form>", "x"),
        ("<table><tr><td class=menu>m<td>x<tr><td>y</table>", "x y"),
        ("<p>x<script>never closed", "x"),
        ('<p>x<a href="never closed', "x"),
    ],
)
def test_markup_rules(html, text):
    assert extract_main_text(Page(html)) == text


@pytest.mark.parametrize(
    "unit", ["<div>w ", "<p><b>w ", "w </i>", "<span class=ad>a</span>w<br>"]
)
def test_long_and_deeply_nested_pages_are_not_truncated(unit):
    assert extract_main_text(Page(unit * 30_000)) == " ".join(["w"] * 30_000)


@pytest.mark.parametrize("plan", ["plain", "shuffled"])
def test_detects_unmarked_boilerplate_per_host(spark, plan):
    slogan = "<div><p>Fresh daily</p><p>Since 1999</p></div>"
    rows, expected = [], {}

    def add_page(url: str | None, html: str | None, expected_text: str) -> None:
        expected[len(rows)] = expected_text
        rows.append((len(rows), url, html))

    for n in range(8):
        quote = "A line that some articles share" if n < 3 else f"Own line {n}"
        body = f"<div><p>{prose(n)}</p><p>{quote}</p></div>"
        add_page(f"https://Soup.example:{n}/{n}", slogan + body, f"{prose(n)} {quote}")
        quote = "A line that most articles share" if n < 5 else f"Own line {n}"
        article = f"<article><p>{prose(n)}<p>{quote}<div>Tell a friend</div></article>"
        add_page(f"http://marked.example/{n}", article, f"{prose(n)} {quote}")
        add_page(
            f"http://mirror.example/{n}",
            f"<div class=ad>{n}</div><p>{prose(0)}",
            prose(0),
        )
        add_page(None, f"{slogan}<p>{n}", f"Fresh daily Since 1999 {n}")
    add_page("http://lone.example/", slogan, "Fresh daily Since 1999")
    add_page("https://soup.example/null", None, "")
    add_page("not a url", "", "")

    pages_df = create_pages_df(
        create_session(spark, PLAN_CONFIGS[plan]), rows + rows[:1]
    )
    result = collect_rows(
        extract_text(with_extra_columns(pages_df, "host", "template", "TEXT"))
    )
    assert len(result) == len(rows) + 1
    assert {(row["page_id"], row["text"]) for row in result} == expected.items()
    assert_extra_columns_preserved(result, "host", "template")


def test_empty_input(spark):
    assert extract_text(create_pages_df(spark, [])).isEmpty()
