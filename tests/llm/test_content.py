"""Main texts of small pages made up for the tests."""

from __future__ import annotations

import time

from telemart.llm.content import main_text, main_text_of


def test_keeps_the_article_and_nothing_else():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>"; if (a<b) {}</script></head><body>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="top-ad">Buy!</div>
    <div id="main"><h1>Caf&eacute; &amp; bar</h1><p>First, with <b>bold</b>\n  text.<br>Next line.<p>Unclosed <i>second. <ul><li>one item here<li>two items here</ul>
    <div class="comments"><p>Reader, comment.</p></div></div><aside>More, to read.</aside><form>Name <input></form><footer>&copy; X</footer></body>"""
    assert main_text(page) == "Café & bar\nFirst, with bold text. Next line.\nUnclosed second.\none item here\ntwo items here"


SENTENCES = "Some words, and then more of them. " * 9


def test_long_articles_keep_their_short_parts():
    for n in (1, 5, 11, 200):
        story = f"<div>{f'<p>{SENTENCES}</p>' * n}</div>"
        page = f"<article><h1>Title words.</h1><section><p>By A</p></section>{story}<blockquote><p>So it is</p></blockquote></article>"
        assert main_text(page).split("\n") == ["Title words.", "By A", *[SENTENCES.strip()] * n, "So it is"]


def test_text_outside_the_article_counts():
    story = "\n".join([SENTENCES.strip()] * 6)
    paragraphs = f"<p>{SENTENCES}</p>" * 6
    teaser = "<article><h3>Next</h3><p>Read this too.</p></article>"
    assert main_text(f"<body><div><h1>Title</h1>{paragraphs}</div>{teaser}</body>") == f"Title\n{story}"
    assert main_text(f"<body>{teaser}<div><h1>Title</h1><div>{paragraphs}</div></div></body>") == f"Title\n{story}"
    assert main_text(f"<body><h1>Title</h1><article>{paragraphs}</article><div>All rights reserved.</div></body>") == f"Title\n{story}"
    assert main_text(f"<body><div><p>{SENTENCES}</p></div><article>{paragraphs}</article></body>") == f"{SENTENCES.strip()}\n{story}"


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<script>x") == ""
    assert main_text("just text &lt; more") == "just text < more"
    assert main_text("<article><p>Cut off &amp") == "Cut off &"
    assert main_text("<div>" * 2000 + "deep, text" + "</div>" * 2000) == "deep, text"
    assert main_text('<p title="open>a</p><p>b, c.</p>').endswith("b, c.")
    pages = spark.createDataFrame([(None,), ("<p>a</p>",)], "html string")
    assert {r[0] for r in pages.select(main_text_of(pages["html"])).collect()} == {"", "a"}


STORY = f"<p>{SENTENCES}</p>" * 4
TEXT = "\n".join([SENTENCES.strip()] * 4)


def test_names_lower_a_score_but_rule_nothing_out():
    menu = '<div class="menu"><a href="/">Home</a> and more, here</div>'
    for name in ("site has-sidebar", "layout no-sidebar", "sidebar", "widget"):
        assert main_text(f'<body><div class="{name}">{menu}<div>{STORY}</div></div></body>') == TEXT
    assert main_text(f"<body><form>{menu}<article>{STORY}</article><footer><p>All rights, reserved.</p></footer></form></body>") == TEXT
    post = f'<div class="post"><div class="entry-header"><h1>A title</h1></div><div>{STORY}</div></div>'
    assert main_text(f'<body><header><h1>The Site</h1></header>{post}</body>') == "A title\n" + TEXT


def test_link_lists_and_comments_in_an_article_go():
    links = '<ul><li><a href="/s">Buy shoes</a></li><li><a href="/h">Buy hats, now</a></li></ul>'
    comments = f'<section id="comments"><p>{SENTENCES * 3}</p></section>'
    linked = '<p>See <a href="/x">the study</a></p>'
    assert main_text(f"<article><h1>T</h1>{STORY}{linked}{links}{comments}</article>") == f"T\n{TEXT}\nSee the study"


def test_deep_pages_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>" * 160_000 + "deep, text") == "deep, text"
    assert main_text("<div>a" * 100_000).count("a") == 100_000
    assert main_text("<p><table>" + "<div>" * 100_000 + "<li>b") == "b"
    assert time.process_time() - start < 30
