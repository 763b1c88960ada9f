"""Tests for HTML parsing, line alignment and template removal. All pages are synthetic."""

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from seriesloom.llm.html_lines import FURNITURE, PROSE, UNDECIDED, extract_lines
from seriesloom.llm.page_diff import common_subsequence, extract_main_text
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_text, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_HTML = """<h1>Fish &amp; chips</h1><p>One <b>bold</b>ly
 <a href='/x?a>b'>linked</a>&nbsp;line<p>1 < 2&#33;<br>End</p>"""
HTML_FRAGMENTS = [
    *"<>/&#;='\" x",
    "<p>",
    "<div>",
    "</div>",
    "<h1>",
    "<td>",
    "<b>",
    "</b>",
    "<!--",
    "<nav>",
]
ARTICLE_LINES = ["Fish & chips", "One boldly linked line", "1 < 2!", "End"]
CONTENT_SLUGS = [
    "related-work",
    "binary-search",
    "social-policy",
    "navigation",
    "ad-hoc-networks",
]
BOILERPLATE_ATTRIBUTES = [
    "id=comments",
    "class=ad-slot-2",
    "class=related-posts",
    "class='wide social-share'",
    "role=navigation",
]


def render_page(body):
    """Wrap ``body`` in a template whose markup does not distinguish content from boilerplate."""
    return f"<div>Welcome, reader</div><div>Tips</div><div>{body}</div><div>Tips</div><div>Made by us</div>"


@pytest.mark.parametrize(
    "layout",
    [
        "{}",
        "<!DOCTYPE html><title>T</title><style>p{{}}</style><script>s='</p><p>x'</script><!-- <p>c -->{}<p class=",
        "<header>Site</header><nav><li>Home</nav><div class='ad'>Buy</div><article>{}</article><footer>Us</footer>",
        "<main>{}<form>Name<input><button>Go</button></form><div id=comments><article><p>First!</article></div></main>",
        "<body class='has-sidebar'><form><div class='with-sidebar'><div class='post-body'>{}</div><p>Else</div></form>",
        "<div class=x1><div class=x2><p>We use cookies</div><div class=x3>{}</div><div><p>Nice post</div></div>",
        "<article>{}<aside>Also</aside><p class='shareBar'>Share<p hidden>No</article><p>Elsewhere",
        "<article class='post has-comments'>{}</article><div id=related><article><h1>"
        + "More " * 30,
        "<main><header>{}</header></main><header>Site</header>",
        "<ul><li><a href='/'>Home</a> | <a href='/a'>About</a></ul>{}",
    ],
)
def test_detects_boilerplate_from_markup(layout):
    assert [
        text
        for text, role in extract_lines(layout.format(ARTICLE_HTML))
        if role != FURNITURE
    ] == ARTICLE_LINES


@pytest.mark.parametrize(
    ("inside", "role"),
    [
        *(
            (f'<section id="{name}"><p>Buy at 42 now</section>', UNDECIDED)
            for name in CONTENT_SLUGS
        ),
        ('<p>Buy at <span class="share-price">42</span> now', PROSE),
        ('<p>Buy at <a class="search" href="/">42</a> now', PROSE),
        *(
            (f"<div {attribute}><p>Buy at 42 now</div>", FURNITURE)
            for attribute in BOILERPLATE_ATTRIBUTES
        ),
    ],
)
def test_boilerplate_inside_article_requires_explicit_attribute(inside, role):
    assert extract_lines(
        f"<article class='category-social'><h2>Title</h2>{inside}</article>"
    ) == [
        ("Title", PROSE),
        ("Buy at 42 now", role),
    ]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, _ in extract_lines("".join(fragments))
    )


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_finds_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (a == b), lengths[i][j + 1], lengths[i + 1][j]
            )
    subsequence = [
        a for a, is_shared in zip(left, common_subsequence(left, right)) if is_shared
    ]
    remaining = iter(right)
    assert len(subsequence) == lengths[-1][-1] and all(
        a in remaining for a in subsequence
    )


def test_pairs_pages_and_removes_shared_template_lines(spark):
    quote = "<p>A saying that both quote.</p>"
    story = generate_text(1, 200)
    rows = [
        (0, "http://a.test/story", render_page(story)),
        (1, "http://a.test/story?from=feed", render_page(story)),
        (2, "http://a.test/story-print", render_page(story) + "<div>Printed</div>"),
        (3, "http://a.test/weather", render_page("Rain.<p>Tips</p>Sun.")),
        (
            4,
            "http://b.test/1",
            f"<article><p>One</p>{quote}<div>Thanks for reading</div></article>",
        ),
        (
            5,
            "http://b.test/2",
            f"<article><p>Two</p>{quote}<div>Thanks for reading</div></article>",
        ),
        (6, "http://alone.test/", "<nav>Menu</nav><div>Welcome, reader</div>"),
    ]
    pages = collect_by_id(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    assert [(pages[n].text, pages[n].partner_id) for n in (0, 1, 2)] == [
        (story, 3)
    ] * 2 + [(f"{story}\nPrinted", 3)]
    assert pages[3].text == "Rain.\nTips\nSun."
    assert pages[4].text == "One\nA saying that both quote."
    assert (pages[6].text, pages[6].partner_id) == ("Welcome, reader", None)
    assert (
        collect_by_id(
            extract_main_text(make_df(spark, rows, PAGES_SCHEMA), use_markup=False),
            "page_id",
        )[4].text
        == "One"
    )


def test_near_duplicate_pages_retain_article_text(spark):
    story = generate_text(1, 200)
    extra_text = generate_text(2, 60)
    poem = "<br>".join(generate_text(n, 3) for n in range(40))
    paired_bodies = {
        "http://a.test/story": story,
        "http://a.test/story-full": f"{story}<br>{generate_text(3, 900)}<br>Views 3",
        "http://a.test/story?c=1": f"{story}<br>{extra_text}",
        "http://a.test/weather": "Rain.",
    }
    unpaired_bodies = {
        "http://b.test/story": f"{story}<br>Views 1",
        "http://b.test/amp/story": f"{story}<br>Views 2",
        "http://c.test/story": story,
        "http://c.test/story-print": f"{story}<br>Printed",
        **{f"http://d.test/poem/{n}": f"{poem}<br>Views {n}" for n in range(9)},
        **{f"http://e.test/story/{n}": f"{story}<br>Views {n}" for n in range(9)},
    }
    rows = [(url, url, render_page(body)) for url, body in paired_bodies.items()] + [
        (url, url, unpaired_bodies[url]) for url in unpaired_bodies
    ]
    pages = collect_by_id(
        extract_main_text(
            make_df(spark, rows, "page_id string, url string, html string")
        ),
        "url",
    )
    assert {url: page.text for url, page in pages.items()} == {
        url: body.replace("<br>", "\n")
        for url, body in (paired_bodies | unpaired_bodies).items()
    }
    assert all(
        (page.partner_id is None) == (url in unpaired_bodies)
        for url, page in pages.items()
    )


def test_handles_edge_case_and_empty_inputs(spark):
    large_html = (
        "<div>" * 5000
        + "".join(f"<p>line {n}" for n in range(20_000))
        + "&#"
        + "9" * 5000
    )
    rows = [(None, None, html, 0) for html in EDGE_CASE_TEXTS] + [
        (1, "http://a.test/", large_html, 0)
    ] * 2
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, text int")
    expected = [" ".join((html or "").split()) for html in EDGE_CASE_TEXTS]
    expected += ["\n".join(f"line {n}" for n in range(20_000)) + "�"] * 2
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == sorted(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
