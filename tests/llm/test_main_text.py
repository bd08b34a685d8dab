"""Main text of made-up pages."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>A title</h1><p>First &amp; <b>bold</b>\n text.<p>Second<br>line, with <a href='/x'>a link</a>.</p>"
EXPECTED = "A title First & bold text. Second line, with a link."


def test_article_without_what_surrounds_it():
    around = {
        "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>B</a></ul></nav>": "",
        "<header><p>The site of many words that are not an article at all</p></header>": "",
        "<div class='cookie-notice'>We use cookies and other words</div>": "",
        "<script>var t = '</p>';</script><style>p{}</style><!-- <p>no</p> -->": "",
        "<form><label>Your name</label><input name=q><button>Go</button></form>": "",
    }
    page = f"<html><head><title>T</title></head><body>{''.join(around)}<article>{ARTICLE}"
    page += "<section id=comments><p>I am a reader with an opinion.</p></section></article>"
    page += "<aside><p>Other stories</p></aside><footer>&copy; us</footer></body></html>"
    assert main_text(page) == EXPECTED


def test_pages_without_an_article_element():
    long = "These are the words of a story that goes on for quite a while, " * 3
    page = f"<div><a href=1>One</a></div><div><p>{long}<p>Short.<p>{long}</div><div><a href=2>Two</a></div>"
    assert main_text(page) == " ".join([*long.split(), "Short.", *long.split()])


def test_names_and_forms_around_an_article_do_not_hide_it():
    for name in ("has-sidebar", "no-sidebar", "single has-header-image", "search"):
        assert main_text(f"<body class='{name}'><article>{ARTICLE}</article></body>") == EXPECTED
        assert main_text(f"<div class='{name}'><main>{ARTICLE}</main></div>") == EXPECTED
    titled = ARTICLE.replace("<h1>A title</h1>", "<header class='entry-header'><h1>A title</h1></header>")
    assert main_text(f"<article>{titled}</article>") == EXPECTED
    long = ("These are the words of a story that goes on for quite a while, " * 3).strip()
    menu = "<nav><a href=1>One</a></nav>"
    assert main_text(f"<form id=page>{menu}<div><p>{long}<p>Short.<p>{long}</div></form>") == f"{long} Short. {long}"
    assert main_text(f"<form>{menu}<article>{ARTICLE}</article></form>") == EXPECTED
    assert main_text(f"<form><p>Get our letters every week</form><article><p>{long}</article>") == long
    comments = "<div id=comments><article><p>I am a reader.</article></div>"
    assert main_text(f"<article>{ARTICLE}{comments}</article>") == EXPECTED


def test_topics_of_a_post_do_not_hide_it():
    for name in ("post category-social tag-privacy", "hentry tag-cookie-notice", "post related"):
        assert main_text(f"<article class='{name}'>{ARTICLE}</article>") == EXPECTED
    assert main_text(f"<div class='post category-social tag-privacy'>{ARTICLE}</div>") == EXPECTED
    comment = "<ol class='comment-list'><li><article class='comment-body'><p>I am a reader with a view.</article></ol>"
    assert main_text(f"<article class='post tag-login'>{ARTICLE}</article>{comment}") == EXPECTED
    menu = "<div class='social share'><p>Tell your friends about this</div>"
    assert main_text(f"<article class='post'>{ARTICLE}{menu}</article>") == EXPECTED


def test_broken_markup():
    assert main_text("<article><p>cut &am") == "cut &am"
    assert main_text("<article><p>open <b") == "open"
    assert main_text("<article><p>kept<p class=ad>bought<p>kept too") == "kept kept too"
    assert main_text("</div></p>") == main_text("") == main_text("<script>x") == ""


@settings(deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<a href=x>", "</a>", "<article>", "<div class='ad'>", "</", "<!--", "w ", "&lt;", '"', "<b"])))
def test_any_markup_is_read(parts):
    main_text("".join(parts))


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", f"<article>{ARTICLE}"), (3, "u", f"<article>{ARTICLE}")]
    rows.append((4, "u", "<article>" + "<p>é x" * 50_000))
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=lambda r: r[0])
    assert [r[2:] for r in got[:4]] == [("", 0), ("", 0), (EXPECTED, len(EXPECTED)), (EXPECTED, len(EXPECTED))]
    assert got[4][3] == 4 * 50_000 - 1
    assert extract_main_text(pages.limit(0)).count() == 0
