"""Tests for extracting article text from HTML. All pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.html_extraction import extract_main_text
from lakeward.llm.page_layout import read_page
from lakeward.operators.joins import BROADCAST_BYTES_KEY
from tests.helpers import assert_rows_equal
from tests.llm.helpers import random_text, table

PAGE_SCHEMA = "page_id long, url string, html string"
MARKUP = "<p> </p> <div> </div> <article> </article> <h1> </h1> <nav> <a> <li> <main> < a".split()


def extract_article_blocks(html: str) -> list[str]:
    return [text for text in read_page(html)[0] if text]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt;\n <b>b</b>c<br>d&#x1D518;&nbsp;<p> <P>1 < 2",
            ["a &lt; bc d𝔘", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        ("<ul><li>a<li>b</ul>c<table><tr><td>d<td>e<tr><td>f</table>", list("abcdef")),
        ("<p>a<button>b</button><span hidden>c</span><svg/>d<style>e", ["ad"]),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by me</header><p>a",
            ["T", "a"],
        ),
        (
            "<main><article><p>a<aside>b</aside><div class='ad-slot'>c</div></article>d",
            ["a"],
        ),
        ("<main><h1>T</h1><article><p>a</article></main><p>other", ["T", "a"]),
        (
            "<article><p>a</article><div id=userComments><article><p>a longer reply",
            ["a"],
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>some text</div></form>",
            ["T", "some text"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><div><p>Words<p><a>link</a>",
            ["Words", "link"],
        ),
        (
            "<div><h1>T</h1><div><p>the article</div></div><div><p>a reply",
            ["T", "the article"],
        ),
        ("<nav>only a menu</nav>", []),
    ],
)
def test_extracts_article_using_markup_only(html, blocks):
    assert extract_article_blocks(html) == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<a x='", "<!--", "<", "<script ", "<li>x"]
)
def test_parses_large_malformed_pages_in_linear_time_without_recursion(unit):
    assert extract_article_blocks("<article>start " + unit * 50_000)[0].startswith(
        "start"
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_yields_valid_subtree_ranges(fragments):
    texts, subtrees = read_page("".join(fragments))
    assert all(0 <= subtree.start < subtree.end <= len(texts) for subtree in subtrees)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_removes_boilerplate_only_on_hosts_where_it_repeats(
    spark, setting, max_broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, max_broadcast_bytes)
    banner = "Support our work"
    footer = "Thanks for reading"
    quote = "A line that articles quote"
    cases = []

    def add_case(
        url: str | None, paragraphs: list[str], retained_boilerplate: list[str]
    ) -> None:
        body = "".join(f"<p>{text}" for text in [*paragraphs, footer])
        html = f"<article>{body}<div class='x{len(cases)}'><p>{banner}</div></article>"
        cases.append(
            (len(cases), url, html, "\n".join(paragraphs + retained_boilerplate))
        )

    for i in range(30):
        url = f"https://me@{('Big', 'big')[i % 2]}.example:80/{i}"
        add_case(url, [random_text(20, i), *[quote] * (i % 3 == 0)], [])
    for i in range(10):
        add_case(f"http://mirror.example/{i}", [random_text(20, 99)], [footer])
    for url in ("http://small.example/", None, None, None, "no url"):
        add_case(url, [random_text(20, 0)], [footer, banner])

    pages_df = table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text"),
        [(c[0], c[3]) for c in cases],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_removes_block_shared_by_three_articles_regardless_of_host_size(
    spark, setting, max_broadcast_bytes
):
    setting(BROADCAST_BYTES_KEY, max_broadcast_bytes)
    pages, expected = [], []
    for i in range(602):
        url = f"//big.example/{i}"
        text = random_text(20, i)
        banner = f"Appeal {i // 3}"
        pages.append(
            (None, url, f"<article><p>{text}<div class='x'>{banner}</div></article>")
        )
        expected.append(
            (None, url, text, 1) if i < 600 else (None, url, f"{text}\n{banner}", 0)
        )
    assert_rows_equal(extract_main_text(table(spark, pages, PAGE_SCHEMA)), expected)


def test_duplicate_articles_count_once_and_retain_article_specific_blocks(spark):
    pages, expected = [], []
    for i in range(12):
        text = random_text(20, i % 3)
        figure = f"Figure {i % 3}"
        banner = f"Give {i // 3}"
        blocks_html = f"<div class='x'>{figure}</div><div class='y'>{banner}</div>"
        pages.append(
            (i, "//a.example", f"<nav>{i}</nav><article><p>{text}{blocks_html}")
        )
        expected.append((i, f"{text}\n{figure}"))
    assert_rows_equal(
        extract_main_text(table(spark, pages, PAGE_SCHEMA)).select("page_id", "text"),
        expected,
    )


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    lines = [random_text(10, seed) for seed in range(20_000)]
    rows = [
        (1, "//a", None),
        (2, None, ""),
        (None, "//a", "x"),
        (3, "//b", "y"),
        (3, "//b", "y"),
    ]
    extracted_df = extract_main_text(
        table(spark, [*rows, (4, "//a", "<p>".join(lines))], PAGE_SCHEMA)
    )
    expected = [(page_id, url, html or "", 0) for page_id, url, html in rows]
    assert_rows_equal(extracted_df, [*expected, (4, "//a", "\n".join(lines), 0)])
    assert_rows_equal(extract_main_text(table(spark, [], PAGE_SCHEMA)), [])
