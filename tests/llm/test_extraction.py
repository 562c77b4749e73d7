"""Tests for main text extraction from synthetic and sample HTML pages."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluvane.llm import queries
from fluvane.llm.extraction import extract_main_text
from fluvane.llm.html_pages import Page
from tests.llm.support import (
    SCHEMAS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, make_df, read_table_rows

ARTICLE_HTML = "<h1>The title</h1><p>The first paragraph, which is long enough.</p><p>And the second.</p>"
ARTICLE_TEXT = (
    "The title\n\nThe first paragraph, which is long enough.\n\nAnd the second."
)
COMMENTS_HTML = "<p>A long remark by a reader, which goes on and on and on.</p>" * 9
BOILERPLATE_HTML = f"""
    <header><h2>Site</h2><p>Slogan</p></header><nav>Home</nav><aside>{COMMENTS_HTML}</aside>
    <div class="cookieNotice">We use cookies.</div><div role="banner">Welcome</div>
    <ul><li><a href="/a">One</a><li><a href='/b?x=>'>Two</a></ul><footer>Imprint</footer>
    <section id="comments"><article>{COMMENTS_HTML}</article></section>"""
INLINE_BOILERPLATE_HTML = """
    <div class="ad-slot">Buy!</div><form><p>Subscribe</p><input></form><p hidden>Secret</p>
    <script>"</p>"</script><style>p {}</style><!-- <p>Old</p> --><button>Share</button>"""


def own_text(html):
    page = Page.read(html)
    return "".join(page.text_of(container) for container in page.containers()[:1])


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>Tab</title></head><body>{BOILERPLATE_HTML}<article>{ARTICLE_HTML}</article>",
        f"<main><article>{INLINE_BOILERPLATE_HTML}{ARTICLE_HTML}{INLINE_BOILERPLATE_HTML}</article></main>{BOILERPLATE_HTML}",
        f'<div class="page has-sidebar"><div class="x1">{ARTICLE_HTML}</div><div>Tip</div>{BOILERPLATE_HTML}</div>',
        f'<form><div class="content-sidebar-wrap"><table><tr><td>Go<td>{ARTICLE_HTML}</table></form>',
        f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main>{BOILERPLATE_HTML}</div>',
        f'<article class="post tag-social comments-open">{ARTICLE_HTML}</article>{BOILERPLATE_HTML}',
        f"{BOILERPLATE_HTML}{ARTICLE_HTML}",
        f"<div class=row><div class=col-8>{ARTICLE_HTML}</div><div class=col-4>A word from us</div></div>",
        f"<div id=main><div class=main-header><h1>Site</h1></div><div>{ARTICLE_HTML.replace('h1', 'h2')}",
        "<article><header><h1>The title</h1><span>By someone</span></header>"
        "<div class=entry-content><P>The first paragraph,\n which is <a href=x>long</a> en<b>ough."
        "<p>And<br>the&nbsp;second.",
        "<div>" + ARTICLE_HTML.replace("</h1>", "</h1><div>"),
        "<div><section><h1>The title</h1>The first paragraph, which is long enough.</section>"
        "<section>And the second.</section></div>",
    ],
)
def test_extracts_article_across_layouts(html):
    assert own_text(html) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>1 &lt; 2 &amp;amp; &#x41;&#66; &copy; 3 < 4", "1 < 2 &amp; AB © 3 < 4"),
        ("<ul><li>one<li>two</ul>c<br> <br>d", "one\n\ntwo\n\nc\n\nd"),
        ("<pre> a\n <i class=comment>b </pre>", "a b"),
        ("<p>cut <a href='never closed", "cut"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=["references", "blocks", "code", "cut tag", "huge reference", "no article"],
)
def test_text_is_decoded_and_split_into_blocks(html, text):
    assert own_text(html) == text


@pytest.mark.parametrize(
    "scrap", ["<div>", "<b><p>", "<a ", "<!--", "</b>", '<i a="', "<p><div></p>"]
)
def test_pathological_pages_take_linear_time(scrap):
    assert own_text("<p>text</p>" + scrap * 30_000).startswith("text")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                "<[^>]*>|[^<]+",
                BOILERPLATE_HTML + INLINE_BOILERPLATE_HTML + ARTICLE_HTML,
            )
            + [*"<&\"'"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = own_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_host_consensus_overrides_page_heuristic_per_template(spark):
    def make_page(page_id, content):
        return f'<div class="c p10{page_id}">{content}</div><div class="box">A box of some length'

    rows = [(i, f"http://a.example/{i}", make_page(i, ARTICLE_HTML)) for i in range(3)]
    rows += [
        (3, "http://A.example/3", make_page(3, "Brief")),
        (4, "http://b.example/", make_page(4, "Brief")),
    ]
    rows += [(5, "http://a.example/other", f"<main>{ARTICLE_HTML}</main>")] * 2
    rows += [
        (6, None, ARTICLE_HTML * 5000),
        (7, "http://a.example/", None),
        (None, "no url", ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "text", "host", "paths"
    )
    actual = collect_dicts(extract_main_text(pages_df))
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    assert {row["page_id"]: (row["text"], row["by_consensus"]) for row in actual} == {
        **dict.fromkeys((0, 1, 2, 5), (ARTICLE_TEXT, True)),
        3: ("Brief", True),
        4: ("A box of some length", False),
        6: ("\n\n".join([ARTICLE_TEXT] * 5000), False),
        7: ("", False),
        None: ("", False),
    }


def test_host_consensus_applies_regardless_of_template_count(spark):
    def make_page(template_id, content):
        css_class = f"c category-{'x' * template_id}"
        return f'<div class="{css_class}">{content}</div><div class="box">A box of some length</div>'

    cases = []
    for host, num_templates in (("a", 8), ("b", 9), ("c", 40)):
        for template_id in range(num_templates):
            cases += [
                (host, make_page(template_id, ARTICLE_HTML), ARTICLE_TEXT, True)
            ] * 3
            cases += [(host, make_page(template_id, "Brief"), "Brief", True)]
    cases += [
        ("b", make_page(20, "Brief"), "A box of some length", False),
        ("c", make_page(30, "Brief") + make_page(31, "Less brief"), "Less brief", True),
        ("c", None, "", False),
        ("d", make_page(0, "Brief"), "A box of some length", False),
    ]
    rows = [
        (i, f"http://{host}.example/{i}", html)
        for i, (host, html, *_) in enumerate(cases)
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], rows), "page", "varied", "count"
    )
    actual = collect_dicts(extract_main_text(pages_df))
    assert_conflicting_columns_preserved(actual)
    assert sorted(
        (row["page_id"], row["text"], row["by_consensus"]) for row in actual
    ) == [(i, text, by_consensus) for i, (_, _, text, by_consensus) in enumerate(cases)]


def test_report_contains_article_text_of_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append({**page, "text": text, "n_chars": len(text)})
    report_df = queries.html_extraction(spark, medium_dir)
    assert_same_rows(collect_dicts(report_df.drop("by_consensus")), expected)
