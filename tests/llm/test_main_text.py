"""Test main text extraction on synthetic HTML pages, including malformed ones."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playgauge.llm import queries
from playgauge.llm.main_text import extract_main_text, main_text
from playgauge.plans.joins import create_local_table
from tests.llm.support import read_rows
from tests.support import assert_same_rows

FIRST_PARAGRAPH = "The harbour, once the busiest on the coast, silted up within a decade, and trade moved on."
SECOND_PARAGRAPH = "Fishing, salt and timber kept the town alive, though never again as rich, for a century."
ARTICLE = (
    f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
TEXT = f"Harbour\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Well, I, for one, think, after all, that this is, frankly, wrong, sorry.</p>"
    * 9
)
TAGS = r"</?(p|a|b|br|li|td|tr|h1|div|nav|svg|form|article|script)/?>"

BOILERPLATE = [
    f"<nav>{MENU}</nav>",
    f"<div>{MENU}</div>",
    "<header><p>The Daily Paper, founded long ago.</p></header>",
    f"<footer>{COMMENTS_HTML}</footer>",
    f"<aside>{COMMENTS_HTML}</aside>",
    f'<div role="complementary">{COMMENTS_HTML}</div>',
    f'<section id="readerComments"><article>{COMMENTS_HTML}</article></section>',
    '<div class="cookie-notice"><p>We use cookies, as all do.</p></div>',
    '<div class="ad">Buy now, pay later.</div>',
    '<form><p>Sign up, today.</p><input name="mail"><button>Go</button></form>',
    '<script>document.write("</p><p>Injected, text.")</script><style>p { margin: 0 }</style>',
    '<div style="display: none">Unseen.</div><p hidden>Unseen.</p><!-- <p>Unseen.</p> -->',
]


@pytest.mark.parametrize("furniture", BOILERPLATE, ids=lambda markup: markup[:24])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, tag):
    page = f"<title>Site</title><body>{furniture}<{tag}>{ARTICLE}{furniture}</{tag}>{furniture}"
    assert main_text(page) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Imprint</table>",
        f'<div class="with-sidebar"><div>{MENU}</div><div>{ARTICLE}</div></div>',
        f"<form><div>{MENU}</div><main>{ARTICLE}</main></form>",
        f"<div>{MENU}</div><h1>Harbour</h1><div><p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}</div><p>Top",
        f'<div class="part"><h1>Harbour</h1><p>{FIRST_PARAGRAPH}</div><div>{MENU}</div>'
        f'<div class="part"><p>Short.<p>{SECOND_PARAGRAPH}</div>',
        f"<article><header><h1>Harbour</h1>By us</header><section><p>{FIRST_PARAGRAPH}<p>Short.</section>"
        f"<section>{SECOND_PARAGRAPH}</section></article>",
        f"<div>Harbour<br><br>{FIRST_PARAGRAPH}<br> <br>Short.<hr>{SECOND_PARAGRAPH}",
        "<div>" * 20_000 + ARTICLE,
    ],
    ids=[
        "table",
        "wrapper",
        "form",
        "loose title",
        "siblings",
        "sections",
        "breaks",
        "deep",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("comment_count", [1, 3, 12])
def test_removes_unmarked_comments_and_header_identified_by_class(comment_count):
    comment = (
        "<div><b>Reader</b><p>I was there last year, and it rained every day.</p></div>"
    )
    header = '<div class="site-header"><h1>The Daily Paper</h1></div>'
    assert (
        main_text(f"{header}<div>{ARTICLE}</div><div>{comment * comment_count}</div>")
        == TEXT
    )


def test_commas_raise_content_score_and_links_lower_it():
    plain_text = "word " * 18
    comma_text = "word, " * 15
    assert (
        main_text(f"<div><p>{plain_text}</div><div><p>{comma_text}</div>{MENU}")
        == comma_text.strip()
    )
    link_heavy_page = (
        f'<div><p>{plain_text}</div><div><p><a href="/">{comma_text * 9}</a></div>'
    )
    assert main_text(link_heavy_page) == plain_text.strip()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a &amp;amp; b &lt;i&gt; &#x1F600;&eacute &am", "a &amp; b <i> 😀é &am"),
        (" a\n\t b&nbsp; c<br>d ", "a b c d"),
        ('in<b>line <a href="/">link</a></b>s', "inline links"),
        ("a <button><div>b</div></button>c", "a c"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;<![odd]>", "\N{REPLACEMENT CHARACTER}A"),
    ],
    ids=["references", "white space", "inline", "hidden block", "absurd"],
)
def test_normalises_text_within_block(markup, text):
    assert main_text(f"<article><p>{markup}</p></article>") == text


@pytest.mark.parametrize(
    "ending", ["<a href='/x", "</p", "<!-- a <b>b</b>", "<script>a", "<a "]
)
def test_drops_long_unterminated_markup(ending):
    assert (
        main_text(f"<title>a<b</title><P title='>'>1 < 2{ending * 100_000}") == "1 < 2"
    )


def test_long_article_is_not_truncated():
    assert main_text(f"<div>{ARTICLE * 5000}</div>") == "\n".join([TEXT] * 5000)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(TAGS, fullmatch=True) | st.text("<>&#![]-/='\" \nax1", max_size=6)
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_extracts_exact_article_text_from_generated_pages(spark, medium_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_rows(medium_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, medium_data), expected)


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    expected = [
        (1, None, "", 0),
        (None, "u", "Text", 4),
        (2, "u", "", 0),
        (2, "u", "", 0),
    ]
    assert_same_rows(queries.page_texts(spark, odd_corpus), expected)
    assert queries.page_texts(spark, empty_corpus).collect() == []


def test_overwrites_existing_text_column(spark):
    pages_df = create_local_table(
        spark, [(7, f"<nav>{MENU}</nav>")], "text int, html string"
    )
    assert extract_main_text(pages_df).drop("html").collect() == [("",)]
