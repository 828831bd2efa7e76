"""Tests for main-text extraction. The pages and their malformed markup are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape

import pytest

from gridload.llm import queries
from gridload.llm.html_text import extract_main_text, extract_page_text
from gridload.session import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

LONG = generate_prose(1, 60)
OTHER = generate_prose(2, 60)


def extract_article_text(html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("just  text", "just text"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;\n c < d</p>",
            "a <b> &amp; é😀 c < d",
        ),
        (
            "<P>un<B>broken</B> <a title='>'>word</a><p>next<br>line",
            "unbroken word\nnext\nline",
        ),
        ('<p>a<script>"</p><p>"</script><!-- <p>b</p> -->c<style>p{}', "ac"),
        (
            '<p class="cookie-notice">Accept<p>Story</p><p hidden>x</p><!-- never closed <p>y',
            "Story",
        ),
        (f"<form><article><p>{LONG}</p><form>Search</form></article></form>", LONG),
        (
            f'<div class="has-sidebar"><p>{LONG}</p><div class="sidebar"><p>{OTHER}</p></div></div>',
            LONG,
        ),
        (f"<p>&#{'9' * 5000};</p>", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_strips_markup_using_browser_parsing_rules(html, expected):
    assert extract_page_text(html) == expected


def test_keeps_short_article_blocks_and_drops_embedded_boilerplate():
    html = f"""<header><h1>Site</h1></header><div>{OTHER}</div><article><header><h1>Title</h1></header><p>{LONG}</p>
        <div class="ad"><p>{OTHER}</p></div><ul><li><a>Share</a><li>Point</ul><div><p>End.</p></div>
        <section id="comments"><article><p>{OTHER}</p></article></section></article><aside><p>{OTHER}</p></aside>"""
    assert extract_page_text(html) == f"Title\n{LONG}\nPoint\nEnd."


def test_text_distribution_determines_article_bounds_without_semantic_markup():
    html = f"""<div><div><a>Home</a> <a>News</a></div><div>Today only: half price!</div></div>
        <div><h2>Title</h2><p>{LONG}</p></div><div><p>Between.</p></div><div><p>{OTHER}</p><p>End.</p></div>
        <div><p>Imprint</p><p>We store crumbs.</p></div>"""
    assert extract_page_text(html) == f"Title\n{LONG}\nBetween.\n{OTHER}\nEnd."


def test_keeps_separate_title_and_drops_trailing_comment_without_semantic_markup():
    article = generate_prose(3, 600)
    html = f"<div><p>Log in</p></div><div><h1>Title</h1></div><div><p>{article}</p></div><div><p>{OTHER}</p></div>"
    assert extract_page_text(html) == f"Title\n{article}"


ARTICLE_HTML = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
COMMENT_HTML = f"<div><p>A reader</p><p>{OTHER}</p></div>"


@pytest.mark.parametrize(
    "html",
    [
        pytest.param(
            f"<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 5}</div>",
            id="nested comments",
        ),
        pytest.param(
            f'<div class="c1"><p>{OTHER}</p></div><div class="c2">{ARTICLE_HTML}</div>',
            id="column by class",
        ),
        pytest.param(
            f'<table><tr><td id="l">{ARTICLE_HTML}</td><td id="r"><p>{OTHER}</p></td></table>',
            id="column by id",
        ),
        pytest.param(
            f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3><p>{OTHER * 9}</p></div>",
            id="announced comments",
        ),
        pytest.param(
            f"<article>{ARTICLE_HTML}<section><h2>Kommentare (1)</h2>{COMMENT_HTML}</section></article>",
            id="inside",
        ),
        pytest.param(
            f"<main><article>{ARTICLE_HTML}</article>{COMMENT_HTML * 5}</main>",
            id="beside the article",
        ),
        pytest.param(
            f"<article>{ARTICLE_HTML}</article><section><article>{COMMENT_HTML}</article></section>",
            id="as articles",
        ),
        pytest.param(
            f"<main><h1>Title</h1><article><p>{LONG}</p><p>{LONG}</p></article></main>",
            id="title in main",
        ),
        pytest.param(
            f'<div class="post-header"><h1>Title</h1></div><div><p>{LONG}<p>{LONG}</div>',
            id="own header",
        ),
    ],
)
def test_drops_long_text_in_other_containers_without_class_or_id_hints(html):
    assert extract_page_text(html) == f"Title\n{LONG}\n{LONG}"


def test_keeps_short_paragraph_after_nested_container():
    html = f"<div>{ARTICLE_HTML}<div><p>A caption</p></div><p>End.</p></div><div><p>Imprint</p></div>"
    assert extract_page_text(html) == f"Title\n{LONG}\n{LONG}\nA caption\nEnd."


def test_heading_in_article_body_does_not_start_comment_section():
    assert (
        extract_page_text(f"<div><p>{LONG}</p><h2>Comments</h2><p>{OTHER}</p></div>")
        == f"{LONG}\nComments\n{OTHER}"
    )


def test_teaser_does_not_replace_main_content():
    assert (
        extract_page_text(
            f"<main>{ARTICLE_HTML}<article><p>Next week</p></article></main>"
        )
        == f"Title\n{LONG}\n{LONG}"
    )


def test_random_markup_preserves_word_order_without_duplicates():
    rng = random.Random(1)
    tags = "div p article main td h1 h2 a b br nav form section span li".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        '<span role="main">',
        '<p role="article">',
    ]
    for _ in range(2000):
        html = "".join(
            rng.choice([rng.choice(fragments), f" {number} "]) for number in range(60)
        )
        numbers = [int(word) for word in extract_page_text(html).split()]
        assert numbers == sorted(set(numbers))


def test_extracts_articles_from_sample_pages(spark, data_dir):
    pages = dict(read_sample_rows(data_dir, "pages", "page_id", "html", scale="sf0.01"))
    extracted = collect_by_id(
        queries.get_page_texts(spark, str(data_dir / "sf0.01")),
        "page_id",
        "text",
        "n_chars",
    )
    assert extracted == {
        page_id: (text := extract_article_text(html), len(text))
        for page_id, html in pages.items()
    }


def test_extracts_nearly_all_sample_articles_without_semantic_markup(data_dir):
    pages = [
        html for (html,) in read_sample_rows(data_dir, "pages", "html", scale="sf0.01")
    ]
    generic_pages = [
        re.sub('<(/?)(?:nav|article|footer|div class="ad")>', r"<\1div>", html)
        for html in pages
    ]
    n_correct = sum(
        extract_page_text(generic_html) == extract_article_text(html)
        for generic_html, html in zip(generic_pages, pages, strict=True)
    )
    assert n_correct > 0.97 * len(pages)


def test_handles_null_duplicate_and_large_pages_with_conflicting_columns(spark):
    rows = [(None, None), (1, "<p>a"), (1, "<p>a"), (2, "<div><b>word</i>" * 100_000)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string"), "TEXT"
    )
    extracted = sorted(row.text for row in extract_main_text(pages_df).collect())
    assert extracted == ["", "a", "a", "\n".join(["word"] * 100_000)]
    assert extract_main_text(pages_df.limit(0)).collect() == []
