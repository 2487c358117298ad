"""The HTML pages in these tests are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.alignment import find_lcs_indices
from starmill.llm.extraction import extract_main_text
from starmill.llm.page_lines import extract_page_lines
from starmill.llm.queries import extract_articles
from starmill.llm.ranges import OverlappingRanges
from starmill.llm.tables import read_table
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import collect_sorted

SEMANTIC_HTML_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav>
<div id="cookieNotice"><p>We use cookies.</div><main><article><header><h1>The  title</h1><div>By someone</div></header>
<p>First &amp; <b>fore</b>most,<br>a <a href="/x">link</a>&nbsp;too.<p class="ad">Buy!<p>Second &#233;&lt;p&gt;
<ul><li>One<li>Two</ul><div><a href="/share">Share this</a></div><p hidden>Unseen</p><!-- <p>note</p> -->
<section class="comments"><article><p>Nice post!</article></section><form><label>Mail</label></form></article>
<aside><p>Elsewhere</aside></main><p>Stray</p><footer>&copy; Site</footer>"""


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def make_plain_page(host, *paragraphs):
    """Build an HTML page with no semantic markup identifying the article."""
    blocks = [
        f"Welcome to {host}",
        "Read our terms",
        *paragraphs,
        f"All rights reserved by {host}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(st.text("abcd", max_size=40), st.text("abce", max_size=40))
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        prev_lengths, lengths = lengths, [0]
        for j, right_char in enumerate(right):
            lengths.append(
                prev_lengths[j] + 1
                if left_char == right_char
                else max(prev_lengths[j + 1], lengths[-1])
            )
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == lengths[-1] and indices == sorted(set(indices))
    assert all(left[i] in right_iter for i in indices)


def test_semantic_markup_identifies_main_content():
    content_lines = [
        line.text
        for line in extract_page_lines(SEMANTIC_HTML_PAGE)
        if line.is_content is not False
    ]
    assert content_lines == [
        "The title",
        "First & foremost, a link too.",
        "Second é<p>",
        "One",
        "Two",
    ]


@pytest.mark.parametrize(
    "broken",
    [
        "<![odd]>text",
        "</p></div>text",
        "<div>" * 20_000 + "text",
        "text<script>never closed",
    ],
    ids=len,
)
def test_parses_malformed_html(broken):
    assert [line.text for line in extract_page_lines(broken)] == ["text"]


def test_overlapping_ranges_colocate_each_row_with_its_neighbours(spark):
    keys = spark.range(2000).selectExpr("id * id AS key")
    assignments = collect_sorted(
        OverlappingRanges.of(keys, "key", reach=3).deal(keys, "key"),
        "range",
        "int(sqrt(key))",
        "is_own",
    )
    actual = {(range_id, position) for range_id, position, _ in assignments}
    owned_rows = [
        (range_id, position) for range_id, position, is_own in assignments if is_own
    ]
    assert [position for _, position in owned_rows] == list(range(2000)) and owned_rows[
        -1
    ][0] > 3
    expected = {
        (range_id, neighbour)
        for range_id, position in owned_rows
        for neighbour in range(position - 3, position + 4)
        if 0 <= neighbour < 2000
    }
    assert actual == expected


def test_page_diffing_removes_boilerplate_not_identified_by_markup(spark):
    rng, rows, expected = random.Random(0), [], []

    def add_page(url, page_html, expected_text):
        rows.append((len(rows), url, page_html))
        expected.append((len(expected), url, expected_text, len(expected_text)))

    for host in ["big.example"] * 300 + ["small.example"] * 2:
        paragraphs = [generate_prose(rng, 12) for _ in range(rng.randint(1, 4))]
        add_page(
            f"https://{host}/{rng.randrange(100)}",
            make_plain_page(host, *paragraphs),
            "\n\n".join(paragraphs),
        )
    for suffix in ("", "?utm_source=feed", "#top"):
        add_page(
            f"http://BIG.example/5/copied{suffix}",
            make_plain_page("big.example", "One story"),
            "One story",
        )
    lines = [f"Line {i}" for i in range(20_000)]
    add_page(
        "https://big.example/5/long",
        make_plain_page("big.example", *lines),
        "\n\n".join(lines),
    )
    for i in range(4):
        semantic_html = f"<article><p>Ever the same<p>{i}</p>Print</article>"
        add_page(f"https://marked.example/{i}", semantic_html, f"Ever the same\n\n{i}")
    add_page("https://alone.example/", "<p>All</p>stays", "All\n\nstays")
    add_page(None, "<nav>Menu</nav>No address 😀", "No address 😀")
    add_page("https://big.example/null", None, "")
    add_page("not a url", "", "")

    result_df = extract_main_text(pages(spark, [*rows, rows[0]]))
    assert collect_sorted(result_df, "page_id", "url", "text", "n_chars") == [
        expected[0],
        *expected,
    ]


def test_empty_input_returns_no_articles(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, larger_folder):
    def extract_expected_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    input_rows = collect_sorted(
        read_table(spark, larger_folder, "pages"), "page_id", "html"
    )
    actual = collect_sorted(extract_articles(spark, larger_folder), "page_id", "text")
    assert actual == [
        (page_id, extract_expected_text(page_html)) for page_id, page_html in input_rows
    ]
