"""Tests for main text extraction, using synthetic pages with malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import collect_ordered_by_id, documents

PROSE = (
    "It was the first time in years that the river had frozen, and all of the town came. "
    * 3
)
LINES = [
    "The frozen river",
    PROSE.strip(),
    "Nobody fell.",
    f"Later: {PROSE.strip()}",
    "The end.",
]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 4 + "</ul>"
COOKIE_NOTICE = "We use cookies so that you can have the best of our site, and that is all there is to it."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article>"
        f"<section class=comments><article><p>{PROSE * 9}</article></section></main>©",
        f"<div id=cookieBanner>{COOKIE_NOTICE}</div><div class='post has-sidebar'>{BODY}</div>"
        f"<div class=side-bar><p>Weather</div><div class=comment-list><p>{PROSE}</p></div>",
        f"<div>{COOKIE_NOTICE}</div>{MENU}<div>{BODY}</div><div>{MENU}</div><div>Imprint</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td>Buy now!<tr><td>Imprint</table>",
        f"<form>{MENU}<div class=sidebar-layout>{BODY}<aside>{PROSE}</aside></div></form>",
        f"<article><p>A teaser.</article><div>{BODY}</div><form><p>{COOKIE_NOTICE}<button>Go</form>",
        f"<div>{BODY}</div><div><h3>3 Comments</h3><div><p>{PROSE}</p></div></div>",
        f"<div>{COOKIE_NOTICE * 3}</div><div>{BODY}</div><div><div>Ann</div><p>{PROSE}</p></div>",
        f"{MENU}<div>Buy now!</div>{BODY}<div>{COOKIE_NOTICE}</div>",
        "<article>"
        + BODY.replace(
            "<p>Nobody", f"<div class=ad>{COOKIE_NOTICE}</div>{MENU}<p>Nobody"
        ),
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_main_text(page).split("\n") == LINES


def test_short_block_is_classified_by_adjacent_blocks():
    between_prose = extract_main_text(
        f"<div><p>{PROSE}</div><div><p>Quite so</div><div><p>{PROSE}</div>"
    )
    between_menus = extract_main_text(
        f"<div><p>{PROSE}</div>{MENU}<div><p>Quite so</div>{MENU}"
    )
    assert "Quite so" in between_prose and "Quite so" not in between_menus


def test_keeps_trailing_list_in_article_wrapped_in_form():
    page = f"<form>{MENU}<div><p>{PROSE}<ul><li>Skates<li>Tea</ul></div><div>Imprint</div></form>"
    assert extract_main_text(page).split("\n") == [LINES[1], "Skates", "Tea"]


def test_handles_html_entities_whitespace_and_hidden_elements():
    page = """\ufeff<title>Tab</title><style>p{}</style><article><header><h1>A &amp; B</h1></header>
        <script>write("</p>no")</script><p>caf&eacute;&nbsp;&#x1F331;\t&lt;b&gt; un<b>bro</b>ken<br>
        line, <a href=x>a link</a> inside<!-- no --><span hidden>no</span><br>
        <br>next <a href="cut"""
    assert (
        extract_main_text(page)
        == "A & B\ncafé 🌱 <b> unbroken line, a link inside\nnext"
    )


def test_extracts_text_without_spaces_or_stop_words():
    chinese = "今天河水结冰了，镇上的人都来看。" * 15
    assert extract_main_text(f"{MENU}<p>{chinese}</p>{MENU}") == chinese
    assert (
        extract_main_text(f"<article><p>{'x | y ' * 50}</article>")
        == ("x | y " * 50).strip()
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!['\"=&#;- x", "p", "a", "br", "<div>", "</p>", "script", "99"]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


def test_handles_edge_cases_on_spark(spark):
    pages = [None, "", MENU, BODY, BODY, "<div>" * 50_000 + BODY, f"<p>{PROSE}" * 4000]
    pages.append(f"<article>&#{'9' * 5000};</article>")
    expected = ["", "", "", *["\n".join(LINES)] * 3, "\n".join([LINES[1]] * 4000), "�"]
    assert collect_ordered_by_id(documents(spark, pages), main_text("text")) == expected
    assert collect_ordered_by_id(documents(spark, []), main_text("text")) == []
