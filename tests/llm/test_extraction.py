"""Test main text extraction on synthetic sites with known article text."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhatch.llm import jobs
from starhatch.llm.extraction import extract_main_text
from starhatch.llm.markup import tokenize_html
from starhatch.llm.templates import TemplateMember, extract_article_text
from starhatch.session import scoped_settings
from tests.llm.corpus import make_corpus_df, generate_text
from tests.support import LARGE_DATA_SETTINGS

PAGE_SCHEMA = "page_id bigint, url string, html string, text string"


def article(page_id):
    return [
        generate_text(f"{page_id}-{block}", 40 if block else 5)
        for block in range(2 + page_id % 4)
    ]


def make_page_without_hints(page_id):
    """Build a page without semantic markup, so boilerplate can only be detected by comparing the site's pages."""
    headline, *paragraphs = article(page_id)
    comments = "".join(
        f'<div class="x"><div class="y">{generate_text(f"a{page_id}-{n}", 2)}</div><p>{generate_text(f"c{page_id}-{n}", 50)}</p></div>'
        for n in range(page_id % 5)
    )
    return (
        f'<div class="a"><a href="/">Home</a> <a href="/{page_id}">{generate_text(f"l{page_id}", 3)}</a></div>'
        f'<div class="b"><div class="c"><h1>{headline}</h1><p>{paragraphs[0]}</p>'
        f'<div class="d">{generate_text(f"stock{page_id % 2}", 12)}</div>{"".join(f"<p>{text}</p>" for text in paragraphs[1:])}'
        f'<p>Thanks for reading this site.</p></div><div class="e">{comments}</div>'
        f'<div class="f"><p>{generate_text("about the site", 300)}</p></div></div><div class="g">Served in {page_id} ms</div>'
    )


def make_table_layout_page(page_id):
    headline, *paragraphs = article(page_id)
    sidebar = (
        f"<td>{generate_text('side', 200)}<br>{generate_text(f'tip{page_id % 3}', 30)}"
    )
    return f"<table><tr>{sidebar}<td><h2>{headline}</h2>{''.join(f'<p>{text}' for text in paragraphs)}</table>"


@pytest.mark.parametrize(
    "source, expected",
    [
        ("", ""),
        ("just  text\n&lt;here&gt; 1 < 2", "just text <here> 1 < 2"),
        (
            '<p>a<b>b<br>c &amp;amp; <a href="x" title="1>2">d</a><p>e&nbsp;f',
            "ab\nc &amp; d\ne f",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p>yes<script>never',
            "yes",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        (
            '<p>seen<span style="display: none">unseen</span></p><div hidden>unseen</div>',
            "seen",
        ),
        (
            '<form><div class="with-sidebar"><h1>Head</h1><p>body</p><aside>side</aside></div></form>',
            "Head\nbody",
        ),
        (
            "<h1>Head</h1><div><p>one two</p><p>three four</p></div><div>x</div>",
            "Head\none two\nthree four",
        ),
        (
            "<div id=header><h1>Site</h1></div><main><header><h2>Head</h2></header><p>body</p></main>",
            "Head\nbody",
        ),
        (
            "<header><h1>Site</h1><p>motto</p></header><div class='cookie-notice'>We use cookies</div>"
            "<article><header><h1>Head</h1></header><p>body</p><ul><li>one<li>two</ul><div class=ad>buy</div>"
            "<form>Sign up</form><article>first!</article></article><div id=comments><p>a long, long reply</p></div>",
            "Head\nbody\none\ntwo",
        ),
    ],
)
def test_falls_back_to_markup_heuristics_without_template(source, expected):
    assert extract_article_text(tokenize_html(source), {}) == expected


def test_decodes_character_references_of_any_length():
    source = f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000} &#x{'0' * 5000}42;"
    assert extract_article_text(tokenize_html(source), {}) == "\ufffd A \ufffd B"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<h1>",
                "<article>",
                "<nav>",
                "<",
                '="',
                "x",
                "y",
            ]
        )
    ),
    st.randoms(),
)
def test_handles_arbitrary_markup_and_templates(fragments, rng):
    tokens = tokenize_html("".join(fragments))
    members = [
        TemplateMember(token.role, rng.randrange(3), rng.randrange(9), True, 1, 2, 0, 1)
        for token in tokens
    ]
    assert isinstance(
        extract_article_text(tokens, {member.role: member for member in members}), str
    )


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_SETTINGS])
def test_templates_extract_articles_without_semantic_markup(spark, session_settings):
    expected = [
        (
            n,
            f"https://One.example/{n}",
            make_page_without_hints(n),
            "\n".join(article(n)),
        )
        for n in range(20)
    ]
    expected += [
        (
            n,
            f"http://two.example:80/{n}",
            make_table_layout_page(n),
            "\n".join(article(n)),
        )
        for n in range(20, 32)
    ]
    expected += [
        (
            40,
            "https://mirror.example/",
            "<article><h1>Same</h1><p>text</p></article>",
            "Same\ntext",
        )
    ] * 6
    expected += [
        (41, None, None, ""),
        (None, "https://one.example/", "", ""),
        (42, "no url", "<p>alone", "alone"),
    ]
    expected += [
        (
            43,
            "https://deep.example/",
            "<div>" * 5000 + "<p>long " * 20_000,
            "\n".join(["long"] * 20_000),
        )
    ]
    assert (
        extract_article_text(tokenize_html(make_page_without_hints(4)), {})
        != expected[4][3]
    )
    with scoped_settings(spark, session_settings):
        extracted = extract_main_text(
            make_corpus_df(spark, [(*row[:3], "old") for row in expected], PAGE_SCHEMA)
        ).collect()
    assert Counter(row[:4] for row in extracted) == Counter(expected)


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_SETTINGS])
def test_detects_template_for_rare_layout_on_large_site(spark, session_settings):
    pages = [(make_page_without_hints(n), "\n".join(article(n))) for n in range(20)]
    pages += [
        (f"<article><h1>Item {n}</h1><p>On {n}</p></article>", f"Item {n}\nOn {n}")
        for n in range(3000)
    ]
    rows = [
        (n, f"https://one.example/{n}", source, "old")
        for n, (source, _) in enumerate(pages)
    ]
    with scoped_settings(spark, session_settings):
        extracted = extract_main_text(
            make_corpus_df(spark, rows, PAGE_SCHEMA)
        ).collect()
    assert sorted(row.page_id for row in extracted) == list(range(len(pages)))
    assert sum(row.text != pages[row.page_id][1] for row in extracted) == 0


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_corpus_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_job_extracts_articles_from_sample_data(spark, large_catalog_dir):
    expected = {}
    for page in jobs.read_corpus_table(spark, large_catalog_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        expected[page.page_id] = "\n".join(filter(None, texts))
    assert {
        row.page_id: row.text
        for row in jobs.page_texts(spark, large_catalog_dir).collect()
    } == expected
