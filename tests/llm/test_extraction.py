"""All pages and URLs defined in this module are synthetic test data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm.extraction import extract_main_text, main_text
from civiclake.llm.queries import page_texts
from tests.llm.samples import (
    generate_text,
    read_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Title</title><style>p > a {}</style>
    <script>var s = "</p><article>script";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Home</a><li><a href=/b>News</a></ul></nav>
    <div id="cookieBanner">We use cookies.</div><!-- <article>comment</article> -->%s
    <div class="col sidebar"><article>A teaser that is a good deal longer than the article itself.</article></div>
    <section id="comments"><p>A reader's remark, which is longer than the article too.</p></section>
    <form><label>Your address</label><input name=a></form><div role=contentinfo>Imprint</div><footer>&copy; Site"""

HTML_FRAGMENTS = [
    " ",
    *"< > </ <!-- --> = ' \" p div li td a script &amp; x <p> </div> <nav> <form> <main> <article>".split(),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("content", "text"),
    [
        (
            "<article><h1>Head</h1><p>One\n  two<p>th<b>re</b>e<br>four</article>",
            "Head One two three four",
        ),
        (
            "<MAIN><P>caf&eacute; &lt;p&gt; &#x26;amp; 1 < 2 &#8364;</P></MAIN>",
            "café <p> &amp; 1 < 2 €",
        ),
        (
            "<div><p>One<div class='ad-slot'>Buy</div><p>two <a href=x>3</a><aside>More</aside></div>",
            "One two 3",
        ),
        ("<div class=content-sidebar><main>One</main></div>", "One"),
        ("<form><label>No</label><article>One</article></form>", "One"),
        (
            "<div class=content-sidebar-wrap>No<article>One</article><div class=sidebar>More</div></div>",
            "One",
        ),
        (
            "<div class='layout sidebar-left'><div class=entry-content>One<form>No</form></div></div>",
            "One",
        ),
        (
            "<form id=page><div class=menu>Home</div><div class=article-body><p>One<p>two</div></form>",
            "One two",
        ),
        (
            "<div class=page-sidebar><div class=text>A longer teaser</div></div><div>One</div>",
            "One",
        ),
        (
            "<div class=comment-content><div class=text>A remark</div></div><div class=site-sidebar>More</div>",
            "",
        ),
        (
            "<div><section><p>One</p></section><section><p>two</p></section></div>",
            "One two",
        ),
        (
            "<div class=part>One</div><div class=ad>Buy</div><div class=part>two</div>",
            "One two",
        ),
        (
            "<div class=col-8>The longer column</div><div class=col-4>The other</div>",
            "The longer column",
        ),
        (
            "<div class=post><h1>Head</h1><div><p>The text under it</div></div>",
            "Head The text under it",
        ),
        (
            "<div><ul><li><a>Home</a> | <li><a>News</a><li><a>Help</a></ul><p>One <a>two</a></div>",
            "One two",
        ),
        (
            "<article><ul><li><a>One</a><li><a>two</a><li><a>three</a></ul></article>",
            "One two three",
        ),
        (
            "<article><header><h1>Head</h1>By me</header>One<article>A remark</article></article>",
            "Head One",
        ),
        ("<article><pre>x <span class=comment># why</span></pre></article>", "x # why"),
        (
            "<article><p class=share>Share<p>One<ul><li class=ad>Buy<li>two</ul><p hidden>No</article>",
            "One two",
        ),
        (
            "<article><b><div>One</b> two</div></i></div><svg/>three<svg><text>No</svg></article>",
            "One two three",
        ),
        (
            "<table><tr><td class=menu>No<td>One<tr><td>two<td>six</table>",
            "One two six",
        ),
        ("", ""),
    ],
)
def test_separates_main_content_from_boilerplate(content, text):
    assert main_text(BOILERPLATE_HTML % content, None) == (text, False)


def test_host_consensus_overrides_page_heuristic_for_short_articles(spark):
    def make_page(page_id, article):
        return f"<div class=w{page_id}><div class='left n-{page_id}'><p>{article}</div><div class=right>{generate_text(99, 40)}"

    rows = [
        (
            page_id,
            f"https://www.a.example/{page_id}",
            make_page(page_id, generate_text(page_id, 200)),
        )
        for page_id in range(9)
    ]
    urls = {20: "HTTP://user@A.example:80/x", 21: "https://b.example/x", 22: None}
    rows += [
        (page_id, url, make_page(page_id, "Brief.")) for page_id, url in urls.items()
    ]
    rows += [(23, "https://a.example/other-template", "<main>Own.</main>")]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(pages(spark, rows)).collect()
    }
    expected_short_pages = {
        20: ("Brief.", True),
        21: (generate_text(99, 40), False),
        22: (generate_text(99, 40), False),
        23: ("Own.", False),
    }
    assert (
        actual
        == {page_id: (generate_text(page_id, 200), True) for page_id in range(9)}
        | expected_short_pages
    )


def test_digits_in_css_class_are_significant_when_stable_across_host(spark):
    articles = [*(generate_text(seed, 200) for seed in range(5)), "Brief."]
    template = f"<div class=col-8>%s</div><div class=col-4>{generate_text(9, 40)}</div>"
    rows = [
        (page_id, "https://a.example", template % article)
        for page_id, article in enumerate(articles)
    ]
    assert to_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(articles))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 400_000)
    cases = [
        (1, "x", None, ""),
        (2, None, "", ""),
        (None, "//h", "plain", "plain"),
        (3, "//h", f"<p>{long_text}", long_text),
    ]
    cases += [
        (4, "//h", "<div>" * 30_000 + "deep", "deep"),
        (5, "//h", "a" + "<a b='" * 30_000, "a"),
    ]
    cases += [(6, "http://h/", "<p>twice", "twice")] * 2
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert to_sorted_tuples(result_df, "page_id", "url", "text") == to_sorted_tuples(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text(fragments):
    text, _ = main_text("".join(fragments), None)
    assert text == " ".join(text.split())
