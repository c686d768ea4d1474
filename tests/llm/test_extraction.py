"""All pages in these tests are synthetic."""

import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airloom.llm.extraction import extract_main_text
from airloom.llm.html_blocks import parse_blocks
from airloom.llm.repeats import coverage_mask, find_runs, suffix_array
from tests.llm.corpus import collect_multiset, make_pages, prose
from tests.support import get_physical_plan


def to_html_paragraphs(text):
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def unmarked_page(article):
    """Wrap an article in a page template that has no semantic markup."""
    return (
        "<div><div>Home</div><div>Weather</div><div>Sport</div><div>Contact us</div></div>"
        f"<div>{to_html_paragraphs(article)}<p>Did you like this story? Then tell a friend.</p></div>"
        f"<div>{prose(999, 200)}</div>"
    )


def make_host_rows(host, htmls, first_id=0):
    return [(i, f"https://{host}/{i}", html) for i, html in enumerate(htmls, first_id)]


def collect_page_texts(df):
    return dict(df.select("page_id", "text").collect())


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 6)
)
def test_suffix_array_matches_brute_force_search(streams, length):
    terminated_streams = [[*stream, 3 + page] for page, stream in enumerate(streams)]
    tokens = np.array([token for stream in terminated_streams for token in stream], int)
    page_ids = np.array(
        [page for page, stream in enumerate(terminated_streams) for _ in stream], int
    )
    windows = [tuple(tokens[pos : pos + length]) for pos in range(len(tokens))]
    starts, _ = suffix_array(tokens, length)
    assert list(starts) == sorted(range(len(tokens)), key=windows.__getitem__)
    expected_page_counts = Counter(
        window for window, _ in set(zip(windows, page_ids, strict=True))
    )
    run_ids, n_pages = find_runs(tokens, page_ids, length)
    page_counts = n_pages[run_ids]
    assert list(page_counts) == [expected_page_counts[window] for window in windows]
    covered_positions = {
        pos + offset
        for pos in np.flatnonzero(page_counts > 1)
        for offset in range(length)
    }
    assert (
        set(np.flatnonzero(coverage_mask(page_counts > 1, length))) == covered_positions
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<br>next<P>last", ["a bold word", "next", "last"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;x &am", ["<p> &amp; éA x &am"]),
        ('<script>t="</p>"</SCRIPT ><style>p{}</style>x<!-- <p>y -->z', ["xz"]),
        (
            '<!DOCTYPE html><?xml?><title>t</title><img alt="a > b" src=it\'s>1 < 2',
            ["1 < 2"],
        ),
        (
            "<svg/>kept</div></p><ul><li>a<li>b</ul><script>never closed",
            ["kept", "a", "b"],
        ),
        ("cut <a href", ["cut"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</p>", "<a ", '<a b="', "<!--", "<script ", "<svg /", "&", "<p a"],
)
def test_parses_pathological_html_in_linear_time(unit):
    start = time.process_time()
    parse_blocks(unit * 100_000)
    assert time.process_time() - start < 3


def test_removes_repeated_boilerplate_per_host_without_markup_hints(spark):
    articles = [prose(i, 60) for i in range(12)]
    articles[1] += "\n" + articles[0].split("\n")[0]
    articles[3] = articles[2]
    htmls = list(map(unmarked_page, articles))
    rows = make_host_rows("news.test", htmls) + make_host_rows(
        "alone.test", htmls[:1], 99
    )
    result_df = extract_main_text(make_pages(spark, rows), use_markup=False)
    texts = collect_page_texts(result_df)
    assert texts.pop(99).startswith("Home\nWeather")
    assert texts == dict(enumerate(articles))
    assert collect_multiset(result_df, "n_template_blocks") == {(6,): 12, (0,): 1}


@pytest.mark.parametrize("shard_pages", [3, 40, 400])
def test_detects_repeats_regardless_of_shard_size(spark, shard_pages):
    # Each ad appears on only two pages, which rarely land in the same shard.
    articles = [prose(i, 40) for i in range(200)]
    ads = [f"<center>{prose(1000 + i // 2, 9)}</center>" for i in range(200)]
    htmls = [ad + unmarked_page(text) for ad, text in zip(ads, articles, strict=True)]
    result_df = extract_main_text(
        make_pages(spark, make_host_rows("big.test", htmls)), shard_pages=shard_pages
    )
    assert {row.page_id: row.text for row in result_df.collect()} == dict(
        enumerate(articles)
    )
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("MapInArrow") == 1
    )


@pytest.mark.parametrize("shard_pages", [40, 400])
def test_removes_in_article_notices_repeated_on_half_of_host_pages(spark, shard_pages):
    notice = "Members of our club read all these stories a day early."
    rows, expected = [], {}
    for i in range(200):
        text, parity = prose(i, 60), i % 2
        body = f"<article>{to_html_paragraphs(text)}"
        notice_html = parity * f"<p>{notice}</p>"
        cases = {
            "slot.test/": (body + parity * f"<div>{notice}</div>", text),
            "rotating.test/": (f"{body}<div>Offer {i % 30}: {notice}</div>", text),
            f"section.test/{parity}/": (body + notice_html, text),
            "language.test/": (
                f"<html lang={('en', 'de')[parity]}>{body}{notice_html}",
                text,
            ),
            "layout.test/": (
                parity * "<aside>Scores</aside>" + body + notice_html,
                text,
            ),
            # A passage quoted by a few articles is not boilerplate, even if one has many duplicates.
            "copies.test/": (
                f"<article>{to_html_paragraphs(prose(min(i, 3), 60))}<blockquote>{notice}",
                f"{prose(min(i, 3), 60)}\n{notice}",
            ),
        }
        for url_prefix, (html, article) in cases.items():
            expected[len(rows)] = article
            rows.append((len(rows), f"https://{url_prefix}{i}", html))
    assert (
        collect_page_texts(
            extract_main_text(make_pages(spark, rows), shard_pages=shard_pages)
        )
        == expected
    )


def test_removes_unique_boilerplate_identified_by_markup(spark):
    html = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div id="cookieNotice">Cookies</div><div class="layout with-sidebar"><main><p>Teaser</p>
        <article class="tag-social"><header><h1>Headline</h1><p>By somebody</p></header>
        <p class="lead">First <a href=/x>link</a>.<div class="ad-slot">Buy</div><p hidden>Secret</p>
        <ul><li><a href=/y>Source</a></ul><form><p>Sign up</p></form><p>Last.</p>
        <section class="comments"><article><p>Nice</p></article></section></article></main>
        <aside>More</aside></div><footer>Legal</footer>"""
    texts = collect_page_texts(
        extract_main_text(make_pages(spark, make_host_rows("a.test", [html])))
    )
    assert texts == {0: "Headline\nFirst link.\nSource\nLast."}


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_preserves_near_duplicate_articles_on_same_host(spark, wrapper):
    articles = [f"{prose(1)}\nEdition number {i} of this." for i in range(10)]
    footer = "<center>The same small print on all pages</center>"
    htmls = [
        f"<{wrapper}>{to_html_paragraphs(text)}</{wrapper}>{footer}"
        for text in articles
    ]
    result_df = extract_main_text(make_pages(spark, make_host_rows("a.test", htmls)))
    assert collect_page_texts(result_df) == dict(enumerate(articles))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(2, 100_000)
    cases = [
        ((1, "http://empty.test/", None), ""),
        ((2, "http://empty.test/", "<p> </p>"), ""),
        ((None, None, "bare text"), "bare text"),
        ((3, "no address", ""), ""),
        *[((4, "http://a.test/", to_html_paragraphs(long_text)), long_text)] * 2,
        ((4, "http://a.test/", None), ""),
        ((5, "http://b.test/", "<nav>only a menu</nav>"), ""),
        (
            (6, "http://b.test/", "<form>Search<main>all inside a form</main>"),
            "all inside a form",
        ),
    ]
    result_df = extract_main_text(make_pages(spark, [page for page, _ in cases]))
    expected = Counter((*page[:2], text) for page, text in cases)
    assert collect_multiset(result_df, "page_id", "url", "text") == expected
    assert extract_main_text(make_pages(spark, [])).isEmpty()
