"""Tests for page template inference and article extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import in_order, collect_sorted_rows, table
from tests.llm.corpora import generate_text
from tidytally.llm.main_text import extract_main_text, main_texts
from tidytally.llm.page_templates import TokenClass, deduce_template
from tidytally.llm.queries import html_extraction
from tidytally.sources.tables import read_table

PAGES_SCHEMA = "page_id long, url string, html string"
NAMED_LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<aside>{teaser}</aside></article><section id=comments>{comments}</section></main><footer>{teaser}</footer>",
    "classes": '<div class="page with-sidebar"><div id="topMenu">{menu}</div><div class="cookie-bar">{teaser}</div>'
    '<div class="post"><h1>{title}</h1><div class="ad-slot">{teaser}</div>{body}</div><div class="sidebar">'
    '<p>{teaser}</div><div class="comments">{comments}</div><form><label>Your name</label></form></div>',
}
UNNAMED_LAYOUTS = {
    "divs": "<div>{menu}</div><div><div><h1>{title}</h1>{body}<div>Thank you for reading.</div></div>"
    "<div><h3>Readers say</h3>{comments}</div><div><p>{teaser}</p></div></div><div>All texts belong to the site.</div>",
    "table": "<table><tr><td colspan=2>Welcome to the site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}</table>",
    "flat": "<p>{links}</p><h1>{title}</h1>{body}<div>{advert}</div><div>We use small files to count visits.</div>",
    "obscured": "<div class=x1>{menu}</div><h1>{title}</h1><div class=kq>{body}</div><div class=zz>{comments}</div>",
    "captioned": "<article><h1>{title}</h1>{body}<div><h3>12 Comments</h3>{comments}</div></article>",
    "lead": '<div class="page has-sidebar"><h1>{title}</h1><div class=a>{first}</div><div class=b>{advert}</div>'
    "<div class=c>{rest}</div></div><div>{teaser}</div>",
}


def generate_site(layout, n_pages):
    """Yield (page HTML, expected article text) pairs for the given layout."""
    for seed in range(0, 100 * n_pages, 100):
        paragraphs = [
            generate_text(seed + i, 8 + (seed + 7 * i) % 45)
            for i in range(1 + seed % 7)
        ]
        links = [
            f'<a href="/{i}">{generate_text(seed + 20 + i, 2)}</a>'
            for i in range(3 + seed % 3)
        ]
        parts = {
            "title": generate_text(seed + 10, 5),
            "body": "".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs),
            "first": f"<p>{paragraphs[0]}</p>",
            "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            "menu": "<ul><li>" + "<li>".join(links) + "</ul>",
            "links": " | ".join(links),
            "teaser": generate_text(seed + 30, 14),
            "advert": f"Buy {generate_text(seed // 100 % 2, 6)}",
            "comments": "".join(
                f"<div><div>{generate_text(seed + 40 + i, 2)}</div><p>{generate_text(seed + 50 + i, 40)}</p></div>"
                for i in range(seed % 11 // 2)
            ),
        }
        yield f"<html><body>{layout.format(**parts)}</body></html>", " ".join(
            [parts["title"], *paragraphs]
        )


def test_template_consists_of_ordered_nested_token_classes():
    pages = [
        "< [ a ] [ b ] x | y >",
        "< [ c ] | >",
        "< [ d ] [ e ] [ f ] x | y >",
        "< x | y >",
    ]
    template = deduce_template([page.split() for page in pages], 3)
    assert template == [TokenClass(("<", "|", ">"), 4), TokenClass(("[", "]"), 3)]
    assert deduce_template([["p", "q"], ["q", "p"], ["p", "q"]], 3) == []


@pytest.mark.parametrize("n_pages", [1, 2, 30])
@pytest.mark.parametrize("layout", NAMED_LAYOUTS)
def test_removes_named_boilerplate_regardless_of_host_size(layout, n_pages):
    pages, articles = zip(*generate_site(NAMED_LAYOUTS[layout], n_pages), strict=True)
    assert main_texts(pages) == list(articles)


@pytest.mark.parametrize("n_pages", [5, 30])
@pytest.mark.parametrize("layout", UNNAMED_LAYOUTS)
def test_template_locates_article_without_semantic_markup(layout, n_pages):
    pages, articles = zip(*generate_site(UNNAMED_LAYOUTS[layout], n_pages), strict=True)
    assert main_texts(pages) == list(articles)


def test_duplicate_pages_and_frequent_paragraphs_are_not_treated_as_template():
    duplicate_page = f"<div><p>{generate_text(1, 30)}<p>{generate_text(2, 30)}</div>"
    assert set(main_texts([duplicate_page] * 9)) == {
        f"{generate_text(1, 30)} {generate_text(2, 30)}"
    }
    articles = [
        [generate_text(seed, 30), *["A saying."] * (seed % 2)] for seed in range(20)
    ]
    assert main_texts("<div><p>" + "<p>".join(article) for article in articles) == [
        " ".join(article) for article in articles
    ]


def test_preserves_text_shared_by_article_versions():
    shared_blocks = ["A heading", generate_text(1, 40), generate_text(2, 40)]
    articles = [
        [
            generate_text(seed, 3),
            generate_text(seed + 100, 40),
            generate_text(seed + 200, 40),
        ]
        for seed in range(10, 60)
    ]
    articles += [[*shared_blocks, f"Version {version}"] for version in range(7)]
    pages = [
        f"<article><h2>{article[0]}</h2><p>{'<p>'.join(article[1:])}<div>Thank you.</div></article>"
        for article in articles
    ]
    assert main_texts(pages) == [" ".join(article) for article in articles]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = (
        '<title>no</title><script>x="</p><p>no"</script><!-- <p>no --><ARTICLE><p title="a>b">caf&eacute; &amp;lt; '
        "<b>bo</b>ld&#33;<br>1 < 2\n\t <span hidden>no</span><p><b>open<ul><li>a<li>b</ul><pre> x   y </pre><style>no"
    )
    assert main_texts([page]) == ["café &lt; bold! 1 < 2 open a b x y"]
    assert main_texts(["plain &quot;text", "<nav>only a menu</nav>"]) == [
        'plain "text',
        "",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open"><h1>Title</h1>{body}</article>',
        '<article class="comments-enabled"><h1>Title</h1>{body}</article>',
        '<main class="content sidebar-left"><h1>Title</h1>{body}</main><footer>no</footer>',
        '<section class="layout-sidebar"><article><h1>Title</h1>{body}</article><div class=sidebar>no</div></section>',
        "<article><header><div><h1>Title</h1><p>no</p></div></header>{body}</article>",
        "<article><div class=ad><h1>no</h1></div><h2 class=section-header>Title</h2>{body}</article>",
        "<article><table><tr class=header><th>Title</table>{body}</article>",
        '<article><p><i class="icon-share"/>Title</p><div class="ad" />{body}</article>',
        "<article><!--><h1>Title</h1><video><source src=a>no</video>{body}</article>",
        '<article><h1>Title</h1><p style="DISPLAY: None">no<p style="visibility:hidden">no{body}</article>',
        "<article><h1>Title</h1>{body}</article><article class=comment>{body}{body}{body}</article>",
    ],
)
def test_extracts_exact_text_despite_misleading_names_and_unusual_markup(layout):
    assert main_texts([layout.format(body=f"<p>{generate_text(1, 30)}</p>")]) == [
        f"Title {generate_text(1, 30)}"
    ]


HTML_FRAGMENTS = "<div>,</div>,<p>,</p>,<article>,<h1>,<h2>,<nav>,<a href=x>,</a>,<td>,<tr>,x ,Comments,<".split(
    ","
)


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None)
def test_malformed_html_yields_whitespace_normalized_text(pages):
    assert all(text == " ".join(text.split()) for text in main_texts(pages))


def test_handles_edge_case_pages_and_host_skew(spark, as_if_large):
    long_text = generate_text(1, 100_000)
    cases = [
        (n, f"https://Big.example/{n}", *page)
        for n, page in enumerate(generate_site(UNNAMED_LAYOUTS["divs"], 120))
    ]
    cases += [
        (200, None, "<p>no url", "no url"),
        (201, "http://a.example", None, ""),
        (None, "http://b.example", "", ""),
    ]
    cases += [(202, "http://c.example", f"<p>{long_text}", long_text)] * 2
    cases += [(203, "d.example", "<div>" * 5000 + "deep", "deep")]
    pages_df = table(spark, PAGES_SCHEMA, [case[:3] for case in cases]).withColumns(
        {"host": lit(1), "text": lit("extra")}
    )
    assert collect_sorted_rows(extract_main_text(pages_df, 30)) == in_order(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_template_is_inferred_per_host_regardless_of_cohort_size(spark):
    cases = []
    for n in range(400):
        title = generate_text(n, 5)
        body = generate_text(1000 + n, 40)
        notice = "<div>This section is paid for by its readers.</div>" * (n < 8)
        # Twenty pages have a quote: the first ten share quotes in pairs, and the rest are unique.
        quote = generate_text(2000 + (n // 2 if n < 110 else n), 12) * (100 <= n < 120)
        quote_html = quote and f"<blockquote>{quote}</blockquote>"
        page = f"<article><h1>{title}</h1><p>{body}</p>{quote_html}{notice}</article>"
        cases.append(
            (n, f"https://big.example/{n}", page, f"{title} {body} {quote}".strip())
        )
    pages_df = table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    for cohort_size in (8, 64):
        assert collect_sorted_rows(extract_main_text(pages_df, cohort_size)) == [
            (n, url, text) for n, url, _, text in cases
        ]


def test_cohort_extraction_matches_single_pass_per_host(spark):
    pages_by_host = {
        host: [page for page, _ in generate_site(layout, 30)]
        for host, layout in UNNAMED_LAYOUTS.items()
    }
    pages_by_host["mixed"] = [
        page for pages in pages_by_host.values() for page in pages
    ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    texts = [text for pages in pages_by_host.values() for text in main_texts(pages)]
    expected = in_order((*row[:2], text) for row, text in zip(rows, texts, strict=True))
    assert (
        collect_sorted_rows(extract_main_text(table(spark, PAGES_SCHEMA, rows), 2))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_returns_exact_article_text(spark, largest_sample_dir):
    expected = []
    for page in read_table(spark, largest_sample_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_rows(html_extraction(spark, largest_sample_dir)) == sorted(
        expected
    )
