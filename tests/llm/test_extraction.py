"""Tests for main text extraction, using synthetic sites with known article text."""

from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.dom import parse_page
from adtally.llm.extraction import extract_main_text, extract_cohort_texts
from adtally.llm.wrappers import SiteTemplate, layout, match_trees
from tests.llm.corpus import prose, with_conflicting_columns


def extract_page_texts(pages: list[str]) -> list[str]:
    return SiteTemplate([parse_page(page) for page in pages]).texts()


def article(n: int) -> list[str]:
    return [
        prose(5, (n, "title")),
        *(prose(20 + 9 * i, (n, i)) for i in range(1 + n % 4)),
    ]


def bare_page(n: int) -> str:
    """Build a page whose boilerplate can only be detected by comparing it with other pages."""
    title, *paragraphs = article(n)
    links = "".join(
        f"<li><a href=x>{prose(4, (n, i, 'link'))}</a>" for i in range(3 + n % 3)
    )
    notice = "<div>We use cookies to improve this site.</div>" if n % 2 else ""
    posts = "".join(
        f"<li><div>{prose(2, (n, i, 'who'))}</div><p>{prose(15, (n, i, 'post'))}</p></li>"
        for i in range(n % 6)
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"""<body>{notice}<div>{prose(300, "masthead")}</div><div><ul>{links}</ul></div>
        <div><h1>{title}</h1><div>{body}<p>Share this story with a friend.</p></div></div>
        <div><h3>Readers say</h3><ol>{posts}</ol></div><div>All rights reserved.</div>"""


def marked_page(n: int) -> str:
    """Build a page whose boilerplate varies per page and can only be detected from the markup."""
    title, *paragraphs = article(n)
    noise = [prose(60, (n, "noise", i)) for i in range(7)]
    return f"""<title>{title}</title><script>var end = "</p>";</script><header>{noise[0]}</header>
        <div class="topAd">{noise[1]}</div><main><article><h1>{title}</h1>
        <div class="ad-slot">{noise[2]}</div>{"".join(f"<p><b>{text}" for text in paragraphs)}
        <form><label>{noise[3]}</label></form><section id="comments"><article>{noise[4]}</article>
        </section></article><aside>{noise[5]}</aside></main><footer>{noise[6]}"""


@pytest.mark.parametrize(
    ("page", "count"),
    [(bare_page, 6), (bare_page, 40), (marked_page, 1), (marked_page, 9)],
)
def test_extracts_only_article_text(page, count):
    actual = extract_page_texts([page(n) for n in range(count)])
    assert actual == [" ".join(article(n)) for n in range(count)]


def test_supports_multiple_layouts_per_site():
    pages = [(bare_page if n % 3 else marked_page)(n) for n in range(24)]
    assert extract_page_texts(pages) == [" ".join(article(n)) for n in range(24)]


def test_tree_matching_preserves_order_and_prefers_equal_text():
    left = layout(parse_page("<div>a</div><div>b</div><ul><li>x</ul>"), 0)
    right = layout(
        parse_page("<div>b</div><table></table><ul><li>y<li>z</ul><div>a</div>"), 1
    )
    assert match_trees(left, right)[1] == [(1, 0, []), (2, 2, [(0, 0, [])])]


def test_duplicate_pages_and_shared_paragraphs_are_not_boilerplate():
    assert extract_page_texts([marked_page(1)] * 9 + [marked_page(2)])[0] == " ".join(
        article(1)
    )
    pages = [
        f"<article><p>{prose(30, n)}<p>{'Wire report.' * (n % 2)}" for n in range(20)
    ]
    assert extract_page_texts(pages)[1] == f"{prose(30, 1)} Wire report."
    assert extract_page_texts([f"<h1>News</h1><p>{prose(30, n)}" for n in (0, 1)])[
        0
    ].startswith("News")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F642; &amp;amp;", "a&b <i> é🙂 &amp;"),
        (
            "<p> one\n\t t<i>w</i>o<br>three </p><!-- no --><p>four",
            "one two three four",
        ),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul>f</article>", "a b c d e f"),
        (
            "<p>see <a href=x>this link</a></p><p hidden>no</p><style>p{}</style>",
            "see this link",
        ),
        ("<form><nav>menu</nav><h1>Title</h1><p>The body</p></form>", "Title The body"),
        ("<div>" * 3000 + "deep", "deep"),
        ("plain text</div>", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=["references", "spaces", "order", "inline", "form", "deep", "plain", "none"],
)
def test_html_to_text_rules(html, text):
    assert extract_page_texts([html]) == [text]


@pytest.mark.parametrize(
    "html",
    [
        "<nav><button>Menu</nav><article><p>The body</p></article>",
        "<header><svg><path d=x></header><p>The body",
        "<p>The <svg><svg></svg><text>label</text></svg>body",
        "<div><button><div>Open</div> the menu</button><p>The body</div>",
        "<p>The <button>stray</div> end</button>body",
    ],
)
def test_skipped_element_closes_at_end_tag_or_with_enclosing_block(html):
    assert extract_page_texts([html]) == ["The body"]


HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <article> <h1> <li> <td> <a href=x> <![x <!-- &# < word"
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=25).map(" ".join)


@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
@settings(deadline=None)
def test_malformed_html_yields_normalized_text_for_each_page(pages):
    texts = extract_page_texts(pages)
    assert len(texts) == len(pages) and all(
        text == " ".join(text.split()) for text in texts
    )


@pytest.mark.parametrize("host", ["a.example", ""])
def test_duplicate_rows_are_parsed_once_and_all_returned(host):
    page_ids = [0, *[1] * 300, 2, 2]
    pages = (
        {"id": n, "host": host, "cohort": 0, "html": marked_page(n)} for n in page_ids
    )
    with patch("adtally.llm.extraction.parse_page", wraps=parse_page) as parse_spy:
        actual = [(page["id"], page["text"]) for page in extract_cohort_texts(pages)]
    assert actual == [(n, " ".join(article(n))) for n in page_ids]
    assert parse_spy.call_count == 3


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    rows = [(n, f"https://user@Big.example:80/{n}", bare_page(n)) for n in range(120)]
    expected = [(*row[:2], " ".join(article(row[0]))) for row in rows]
    long_text = prose(200_000, 0)
    duplicate_rows = [(201, "http://b.example", "")] * 2
    rows += [(None, None, None), (200, "no url", f"<p>{long_text}"), *duplicate_rows]
    expected += [(None, None, ""), (200, "no url", long_text), *duplicate_rows]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual_df = extract_main_text(
        with_conflicting_columns(pages_df, "host", "cohort", "text"), cohort_pages=30
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
