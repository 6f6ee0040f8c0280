"""Tests for main text extraction. All HTML pages are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest

from custview.llm.html_outline import read_outline
from custview.llm.main_text import extract_main_text
from custview.llm.queries import page_articles
from tests.llm.corpus import collect_by_id, with_conflicting_columns, generate_text
from tests.support import assert_rows_equal, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = generate_text(1, 40)


def extract_best_path_text(page: str) -> str:
    outline = read_outline(page)
    return outline.text_at(outline.best_path())


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_reference_text(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*(>|$)", " ", article_html)).split())

    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_reference_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert_rows_equal(
        page_articles(spark, medium_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d &amp;&#x41;\n\t&nbsp;e<p>f", "abc d &A e f"),
        ("just text, where 1 < 2", "just text, where 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><P TITLE="a>b">c</P><!-- <p>d</p> --><style>e',
            "c",
        ),
        ("<nav><a href=/>menu</a></nav><footer>all that there is</footer>", ""),
        (f"<article><h1>T</h1><p>{ARTICLE_TEXT}</p></arti", f"T {ARTICLE_TEXT}"),
        (
            f"<article><header><h1>T</h1><p>by me</p></header><div>{ARTICLE_TEXT}</div></article>",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f'<main><p>a<div class="adSlot">buy</div><form><p>join</form><p hidden>x<p>{ARTICLE_TEXT}</main>',
            f"a {ARTICLE_TEXT}",
        ),
        (
            f'<div class="post has-sidebar"><p>a</p></div><div id="comments"><article>{ARTICLE_TEXT}</article></div>',
            "a",
        ),
        (
            f"<form><article><h1>T</h1><p>{ARTICLE_TEXT}</article><aside>more</aside></form>",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f"<div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p>{ARTICLE_TEXT}</div>",
            f"a b c d e {ARTICLE_TEXT}",
        ),
        (
            f'<div class="x"><a href=/>{ARTICLE_TEXT}</a></div><div class="y"><p>see <a href=/>this</a></div>',
            "see this",
        ),
        (
            f'<div class="p-1">{ARTICLE_TEXT}</div><div>buy</div><div class="p-2">{ARTICLE_TEXT[:80]}.</div>',
            f"{ARTICLE_TEXT} {ARTICLE_TEXT[:80]}.",
        ),
        (
            f"<table><tr><td>we use cookies<td>{ARTICLE_TEXT}<tr><td>all rights reserved</table>",
            ARTICLE_TEXT,
        ),
        (
            f'<div class="c1">notice</div><div class="c9ad41">{ARTICLE_TEXT}</div><div class="c3">footer</div>',
            ARTICLE_TEXT,
        ),
        (
            f"<div><h1>T</h1><div>{ARTICLE_TEXT}</div><div><div>nice post</div><div>thanks</div></div></div>",
            f"T {ARTICLE_TEXT}",
        ),
        (
            '<div><h2 id="search">a</h2><p>b<ul><li><a href=/>next story</a><li><a href=/>last story</a></ul>',
            "a b",
        ),
        (
            '<p>a <span class="ad">buy <span>it</span> now</span> b <a class="sponsored" href=/>deal</a> c',
            "a b c",
        ),
        (
            '<p>a<span style="display: none">x</span>b <ins class="adsbygoogle">never closed<p>c',
            "ab c",
        ),
        (
            '<pre>a <span class="comment"># b</span> <span class="ad"/>c <a href="/id/ad">d</a></pre>',
            "a # b c d",
        ),
    ],
)
def test_extracts_article_from_single_page(page, text):
    assert extract_best_path_text(page) == text


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert extract_best_path_text("<article>" + "<p>word</p>" * 50_000) == " ".join(
        ["word"] * 50_000
    )
    assert (
        extract_best_path_text("<div>" * 30_000 + "deep" + "</span>" * 30_000) == "deep"
    )
    assert extract_best_path_text("<p>kept</p>" + '<a b="' * 50_000) == "kept"


def test_host_consensus_selects_article_over_longer_comments(spark, unusual_session):
    def build_page(seed: int, num_article_words: int) -> str:
        return f'<div class="k-{seed}"><p>{generate_text(seed, num_article_words)}</div><div class="z"><p>{ARTICLE_TEXT}</div>'

    short_article_page = build_page(99, 5)
    rows = [
        (n, f"https://News.example.org:8080/{n}", build_page(n, 100)) for n in range(40)
    ]
    rows += [
        (40, "http://me@news.example.org?q", short_article_page),
        (41, "http://other.example.org/", short_article_page),
    ]
    rows += [(42, "https://news.example.org/", "<section>another template</section>")]
    results = collect_by_id(
        extract_main_text(create_df(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    assert [
        (results[n]["text"], results[n]["by_consensus"]) for n in (0, 40, 41, 42)
    ] == [
        (generate_text(0, 100), True),
        (generate_text(99, 5), True),
        (ARTICLE_TEXT, False),
        ("another template", False),
    ]


def build_templated_page(css_class: str, seed: int, num_article_words: int) -> str:
    return f'<div class="{css_class}"><p>{generate_text(seed, num_article_words)}</div><div class="z"><p>{ARTICLE_TEXT}</div>'


def test_consensus_applies_to_rare_template_on_large_host(spark):
    pages = [
        *(build_templated_page("k", n, 100) for n in range(30)),
        build_templated_page("k", 30, 5),
    ]
    pages += ["<section>another template</section>"] * 4_000
    rows = [(n, f"https://news.example.org/{n}", page) for n, page in enumerate(pages)]
    results = collect_by_id(
        extract_main_text(create_df(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    assert results[30]["text"] == generate_text(30, 5)
    assert sum(row["by_consensus"] for row in results.values()) == len(pages)


def test_supports_many_templates_per_host_with_duplicate_ids_and_urls(
    spark, unusual_session
):
    article_specs = [(n, num_words) for n in range(150) for num_words in (100, 100, 5)]
    rows = [
        (None, "https://news.example.org/", build_templated_page(f"t{n}", n, num_words))
        for n, num_words in article_specs
    ]
    result_df = extract_main_text(create_df(spark, PAGE_SCHEMA, rows)).select(
        "text", "by_consensus"
    )
    assert_rows_equal(
        result_df,
        [(generate_text(n, num_words), True) for n, num_words in article_specs],
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "<p>é😀"),
        (1, None, "<p>é😀"),
        (None, "no address", "x"),
        (2, "http://a/", None),
        (3, "", ""),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    ).select("page_id", "text", "n_chars")
    assert_rows_equal(
        result_df,
        [(1, "é😀", 2), (1, "é😀", 2), (None, "x", 1), (2, "", 0), (3, "", 0)],
    )
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()
