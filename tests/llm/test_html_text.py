"""Tests for main text extraction, using synthetic articles embedded in various HTML layouts."""

from collections import Counter
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duskwatt.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.texts import prose, projected_row_counts
from tests.llm.web_pages import BARE, MEANINGLESS, SEMANTIC, TELLING, random_page

MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}, more</a>" for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div class='{{0}}'><b>Reader {n}</b><p>{prose(50 + n, 30)}</p></div>"
    for n in range(6)
)
NOTE = prose(70, 20)

LAYOUTS = {
    "semantic tags": f"<header>{NOTE}</header><nav>{MENU}</nav><main><article>@</article>"
    f"<section id=comments>{COMMENTS.format('c')}</section></main><aside><p>{prose(71, 400)}</aside>"
    f"<form><p>{NOTE}<input name=q></form><footer><p>{NOTE}</footer>",
    "telling classes": f"<div class=cookieNotice>{NOTE}</div><div id=menu>{MENU}</div><div class=story>@</div>"
    f"<div class=comment-list>{COMMENTS.format('comment') * 5}</div><div class=site_footer>{NOTE}</div>",
    "meaningless classes": f"<div class=qa>{MENU}</div><div class=qb><p>{NOTE}</div><div class=qc><div class=qd>@</div>"
    f"<div class=qe>{COMMENTS.format('qf')}</div></div><div class=qg>{NOTE}</div>",
    "no classes": f"<div>{MENU}</div><div>@</div><div><p>{NOTE}<p>{NOTE}</div>",
    "a table": f"<table><tr><td colspan=3>{NOTE}<tr><td>{MENU}<td>@<td><h3>More</h3><p>{NOTE}<tr><td>{NOTE}</table>",
    "all inside a form": f"<form id=page><div class=nav>{MENU}</div><div class=x>@</div><footer>{NOTE}</footer></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    first, second, third = (prose(seed, 60) for seed in range(3))
    article = (
        f"<h1>A headline</h1><p>{first}</p><p>No.</p><div class='ad-slot'>{NOTE}</div><h2>Part two</h2><p>{second}"
        f"<ul><li>first<li>second</ul><blockquote>Said so</blockquote><table><tr><td>1<td>2</table><p>{third}</p>"
    )
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout].replace('@', article)}"
    expected = [
        "A headline",
        first,
        "No.",
        "Part two",
        second,
        "first",
        "second",
        "Said so",
        "1",
        "2",
        third,
    ]
    assert html_to_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    ("style", "share"),
    [(SEMANTIC, 0.99), (TELLING, 0.98), (MEANINGLESS, 0.85), (BARE, 0.85)],
)
def test_exact_match_rate_on_random_pages_meets_threshold(style, share):
    pages = [random_page(seed, style) for seed in range(300)]
    assert sum(
        html_to_main_text(html) == expected for html, expected in pages
    ) >= share * len(pages)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>Fish &amp; chips&#33; &#x1F600; &lt;b&gt; &amp;amp;",
            "Fish & chips! 😀 <b> &amp;",
        ),
        (
            "<p>  one\n\ttwo<br>three <b>fo</b>ur <a href=x>five</a> six </p>",
            "one two three four five six",
        ),
        ("<p><b>Open bold.<br><p>Next</b> one.</p>", "Open bold.\nNext one."),
        (
            "<script>a = '</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='a > b'>Yes.</P>",
            "Yes.",
        ),
        (
            "<p>Seen.<span hidden>no</span><button>no</button></p><p style='display: none'>No, no.</p>",
            "Seen.",
        ),
        ("If 1 < 2, plain text stays.", "If 1 < 2, plain text stays."),
        (f"<article><h1>Hi</h1></article><footer>{prose(1, 60)}</footer>", "Hi"),
        (
            "<article><header><h1>Title</h1></header><p>Body.<article>A reply.</article></article>",
            "Title\nBody.",
        ),
        (
            f"<div><header><h1>Logo</h1></header><div class=x><p>{NOTE}</div></div>",
            NOTE,
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{NOTE}</footer>", ""),
        (f"<p>Too big: &#{'9' * 5000};", "Too big: \ufffd"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert html_to_main_text(html) == text


HEAD, BODY = "<h1>Title</h1>", prose(4, 50)
STORY = f"{HEAD}<p>{BODY}</p>"

# Pages with misleading class names, IDs or landmarks, each paired with the text blocks expected after the headline.
MISLEADING_PAGES = {
    "a long box beside a short article": (
        f"<article>{HEAD}<p>Yes.</article><div><p>{prose(5)}</div>",
        ["Yes."],
    ),
    "loose notices": (
        f"<p>{NOTE}</p><article>{HEAD}<p>Yes.</article><div>{NOTE}</div>",
        ["Yes."],
    ),
    "the role of main": (
        f"<div role=main>{HEAD}<p>Yes.</div><div class=x><p>{NOTE}</div>",
        ["Yes."],
    ),
    "teasers": (
        f"<main><article>{STORY}</article><article><h3>Next</h3><p>{NOTE}</article></main>",
        [BODY],
    ),
    "two stories": (
        f"<article>{STORY}</article><article>{STORY}</article>",
        [BODY, "Title", BODY],
    ),
    "a headline in the sidebar": (
        f"<div>{STORY}</div><aside><article><h1>Next</h1><p>Soon.</article></aside>",
        [BODY],
    ),
    "names run together": (
        f"<div>{STORY}<div class=commentlist><p>{prose(5)}</div></div>",
        [BODY],
    ),
    "embedded services": (
        f"<article>{STORY}<div class=adslot>{NOTE}</div><div id=disqus_thread>{NOTE}",
        [BODY],
    ),
    "inline adverts": (
        f"<article>{STORY}<span class=ad>{NOTE}</span><ins class=ads>{NOTE}</ins><p>End",
        [BODY, "End"],
    ),
    "a comment in code": (
        f"<article>{STORY}<pre><span class=comment># one</span> x</pre>",
        [BODY, "# one x"],
    ),
    "a header in main": (
        f"<header>{NOTE}</header><main><header>{HEAD}</header><p>{BODY}</main>",
        [BODY],
    ),
    "the header of an entry": (
        f"<div><div class=entry-header>{HEAD}</div><div class=x><p>{BODY}</div></div>",
        [BODY],
    ),
    "a heading's id": (
        f"<article>{STORY}<h2 id=related-work>Related work</h2>",
        [BODY, "Related work"],
    ),
    "a linked heading": (
        f"<article>{STORY}<h2><a href=#two>Two</a></h2>",
        [BODY, "Two"],
    ),
    "a topic as a class": (
        f"<article>{HEAD}<div class='text category-social'><p>{BODY}</div>",
        [BODY],
    ),
}


@pytest.mark.parametrize("case", MISLEADING_PAGES)
def test_interprets_attributes_and_landmarks_in_context(case):
    html, expected_blocks = MISLEADING_PAGES[case]
    assert html_to_main_text(html).split("\n") == ["Title", *expected_blocks]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> <p> </p> <td> <li> <a <script> <div = ' \" &# x . /".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert all(line and line == line.strip() for line in text.splitlines())


def test_handles_null_duplicate_long_and_deeply_nested_pages(pages_of):
    long_text = prose(3, 100_000)
    pages = [
        (1, "u", None, ""),
        (None, None, "<p>No id.", "No id."),
        (2, "u", "<p>Twice.", "Twice."),
        (2, "u", "<p>Twice.", "Twice."),
        (
            3,
            "u",
            "".join(f"<p>{escape(line)}" for line in long_text.split("\n")),
            long_text,
        ),
        (4, "u", "<div><b>" * 20_000 + "Deep down.", "Deep down."),
        (5, "u", "<a " * 50_000, ""),
    ]
    actual = projected_row_counts(
        extract_main_text(pages_of([page[:3] for page in pages])),
        "page_id",
        "url",
        "text",
    )
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in pages)
