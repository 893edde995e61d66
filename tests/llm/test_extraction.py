"""Test that extraction recovers the exact article text from HTML templates. All pages built here are synthetic."""

import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.llm import queries
from clicksieve.llm.extraction import (
    _compute_page_votes,
    _extract_article,
    extract_main_text,
    learn_templates,
)
from tests.llm.corpora import random_text
from tests.support import read_records

MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
NOTICE = "Reading on means that you agree to our terms."

# Placeholders: {0} is the headline, {1} the paragraphs, and {2} non-article text.
TEMPLATES = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>{{0}}</h1></header>{{1}}
        <div class="ad-slot">{{2}}</div><footer>{{2}}</footer></article>
        <section id=comments><article><p>{{2}}</article></section></main><aside>{{2}}</aside>""",
    "classed": f"""<div class="page has-sidebar"><div class=topBar>{MENU}</div><div id=cookie-notice>{NOTICE}</div>
        <div class=content-sidebar-wrap><div class="post post-{{3}} tag-t{{3}}x"><h1>{{0}}</h1><div class=entry>{{1}}
        <div class=share>Share</div></div></div><div class=sidebar><p>{{2}}</div></div></div>""",
    "obscure": f"""<div class=xa>{MENU}</div><div class=xb><div class=xc><h1>{{0}}</h1>{{1}}<div class=xd>{NOTICE}</div>
        </div><div class=xe><div class=xf><p>{{2}}</div><div class=xf><p>{{2}}</div></div></div>""",
    "tables": f"""<form><table><tr><td class=l>{MENU}<td class=m><h1>{{0}}</h1>{{1}}<td class=r><p>{{2}}</table>
        <label>Search</label><input name=q><button>Go</button></form>""",
    "bare": f"<div>{MENU}</div><div><h1>{{0}}</h1>{{1}}</div><div><p>{NOTICE}</div>",
}


def _make_page(template, seed, words=60, other_words=30):
    """Return a page's HTML and its expected article text."""
    headline = random_text(seed, 5)
    paragraphs = [random_text(1000 * i + seed, words) for i in range(1, 4)]
    body = "".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
    markup = TEMPLATES[template].format(
        headline, body, random_text(-seed, other_words), seed
    )
    return markup, "\n".join([headline, *paragraphs])


def _make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "page_id bigint, url string, html string",
    )


def _collect_texts(extracted_df):
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


def _extract_standalone(markup):
    return _extract_article(markup, None, None)[0]


@pytest.mark.parametrize("template", TEMPLATES)
def test_standalone_extraction_finds_article_container(template):
    markup, article = _make_page(template, 1)
    unmarked_boilerplate = f"\n{NOTICE}" if template == "obscure" else ""
    assert _extract_standalone(markup) == article + unmarked_boilerplate


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt;<b>c</b>d &#233;&eacute;&#x41; </p><p> </p>e<br>f",
            "a b &lt;cd ééA\ne\nf",
        ),
        ('<P TITLE="a>b">x<script>if (a<b) "</p>"</SCRIPT>y<!-- <p>z -->', "xy"),
        ("<title>T</title><style>p{}</style>1 < 2 <3", "1 < 2 <3"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><h2 id=related>e</h2></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p>a <a href=x>link</a><span class=ad>buy<span>!</span>!</span>.<p hidden>b",
            "a link.",
        ),
        ("<pre><code>x <span class=comment># y</span></code></pre>", "x # y"),
        (
            "<div><section><p>a</section><section><p>the longer part</section></div>",
            "a\nthe longer part",
        ),
        (
            f"<article><h1>a</h1><p>b</article><div class=x><p>{'unmarked ' * 90}</div>",
            "a\nb",
        ),
        (
            "<main><header><h1>a</h1></header><p>b<ol class=commentlist><li>c</ol><p class=commentary>d",
            "a\nb\nd",
        ),
        (
            "<div><h1>a</h1><p>Comments</p><div class=x><h3>2 Comments</h3><p>one<p>two</div></div>",
            "a\nComments",
        ),
        ("<nav>Home</nav><footer>Legal</footer>", ""),
        ("<p>a<svg><path/></svg>b</div></span>c<script>never closed", "ab\nc"),
        (f"&#{'9' * 5000};", "�"),
    ],
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert _extract_standalone(markup) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/\"'=& x",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a href>",
                "<td>",
                "<h1>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(parts):
    _compute_page_votes("".join(parts))
    assert all(
        line and line == " ".join(line.split())
        for line in _extract_standalone("".join(parts)).splitlines()
    )


@pytest.mark.parametrize(
    "part", ["<div>x", "<span>x</p>", "<a ", "<!--", "<script>", '<p a="', "<script "]
)
def test_pathological_markup_parses_in_linear_time(part):
    start = time.process_time()
    _compute_page_votes(part * 50_000)
    assert time.process_time() - start < 10


def test_host_template_corrects_outlier_pages_and_removes_boilerplate(
    spark, either_join
):
    pages = [_make_page("obscure", seed) for seed in range(1, 7)] + [
        _make_page("obscure", 7, words=3, other_words=900)
    ] * 20
    assert _extract_standalone(pages[-1][0]) != pages[-1][1]
    pages_df = _make_pages_df(
        spark,
        [
            (f"https://Blog.example:80/{n}", markup)
            for n, (markup, _) in enumerate(pages)
        ],
    )
    (template,) = learn_templates(pages_df).collect()
    assert (template.host, template.selectors) == (
        "blog.example",
        ["body > div.xb > div.xc"],
    )
    assert _collect_texts(extract_main_text(pages_df)) == [
        article for _, article in pages
    ]


def test_handles_multiple_and_rare_templates_per_host(spark):
    pages = [
        _make_page(name, n)
        for name, count in zip(TEMPLATES, (9, 4, 0, 2, 1))
        for n in range(count, 2 * count)
    ]
    extracted_df = extract_main_text(
        _make_pages_df(spark, [("http://a.example/", markup) for markup, _ in pages])
    )
    assert _collect_texts(extracted_df) == [article for _, article in pages]
    assert extracted_df.filter("NOT by_consensus").count() == 1


def test_learned_templates_apply_to_later_crawl(spark):
    templates_df = learn_templates(
        _make_pages_df(
            spark,
            [("http://a.example", _make_page("obscure", n)[0]) for n in range(1, 5)],
        )
    )
    markup, article = _make_page("obscure", 9, words=2, other_words=500)
    no_article_markup = TEMPLATES["obscure"].format("", "", random_text(1, 50))
    new_pages_df = _make_pages_df(
        spark,
        [
            ("http://a.example/new", markup),
            ("http://a.example/none", no_article_markup),
        ],
    )
    assert _collect_texts(extract_main_text(new_pages_df, templates_df)) == [
        article,
        "",
    ]


def test_keeps_line_shared_by_all_articles(spark):
    articles = [f"{random_text(seed, 40)}\n{NOTICE}" for seed in range(6)]
    markups = [
        "<div><p class=text>" + article.replace("\n", "<p class=text>")
        for article in articles
    ]
    assert (
        _collect_texts(
            extract_main_text(
                _make_pages_df(
                    spark, [("http://a.example", markup) for markup in markups]
                )
            )
        )
        == articles
    )


def test_handles_edge_case_rows(spark, either_join):
    long_text = random_text(1, 300_000)
    rows = [
        (None, "<p>a"),
        ("no url", "b"),
        ("http://a.example", None),
        *[("http://a.example", "")] * 2,
        ("", long_text),
    ]
    pages_df = _make_pages_df(spark, rows).withColumns(
        dict.fromkeys(("page_id", "text", "host", "row", "paths"), F.lit(7))
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [
        "page_id",
        "url",
        "html",
        "host",
        "row",
        "paths",
        "text",
        "selector",
        "by_consensus",
    ]
    assert Counter(_collect_texts(extracted_df)) == Counter(
        ["a", "b", "", "", "", long_text]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_from_every_sample_page(spark, medium_dir):
    expected = []
    for page in read_records(medium_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", page["html"].partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.main_texts(spark, medium_dir).collect()) == sorted(expected)
