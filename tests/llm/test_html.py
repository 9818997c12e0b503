"""Main text of pages written for the test, and of the stored pages' articles."""

from __future__ import annotations

import html
import re
import time

import pytest

from hornero.llm import html as pages
from hornero.llm.tables import read_table

# Made-up page with every kind of part that isn't the article.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
<body><header><a href=/>Site name and a slogan that runs for a while</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everyone who reads it.</div>
<div id="content"><article><header><h1>Big &amp; small</h1></header>
<p>First   paragraph with <b>bold</b> and <a href=x>linked</a> words, long enough to count as text.
<p>Short.<br>After a break.</p><div class="share-buttons">Share this</div>
<ul><li>an item<li>another item</ul><table><tr><td>cell</td><td>next</td></tr></table>
<form><label>Mail</label><input name=m></form>
<p>Caf&eacute; &#8211; last paragraph of the story, also with a good number of words in it.</p></article>
<section class="comments"><p>Reader: what a very long comment this is, with many words and no tags at all.</p></section></div>
<aside>Sidebar text</aside><div class="ad">Buy now, buy a lot, and then buy some more of it today.</div>
<footer>&copy; Somebody</footer></body></html>"""
TEXT = (
    "Big & small First paragraph with bold and linked words, long enough to count as text. Short. "
    "After a break. an item another item cell next Café – last paragraph of the story, also with a "
    "good number of words in it."
)


def test_article_only():
    assert pages.extract_text(PAGE) == TEXT


@pytest.mark.parametrize("mark", ["section", "div"])
def test_without_an_article_element(mark):
    page = PAGE.replace("<article>", f"<{mark}>").replace("</article>", f"</{mark}>").replace("<header><h1>", "<h1>")
    assert pages.extract_text(page) == TEXT


@pytest.mark.parametrize("name", ["layout has-sidebar", "page nav-open", "search-results"])
@pytest.mark.parametrize("mark", ["article", "section"])
def test_wrappers_named_after_what_is_beside_the_article(name, mark):
    page = PAGE.replace('<div id="content">', f'<div class="{name}"><div id="with-comments">') + "</div>"
    page = page.replace("</section></div>", "</section></div></div>")
    if mark != "article":
        page = page.replace("article>", f"{mark}>").replace("<header><h1>", "<h1>")
    assert pages.extract_text(page) == TEXT


def test_comments_marked_as_articles_stay_out():
    comment = "<article><p>Reader: a made-up comment of some length, with many words.</p></article>"
    page = PAGE.replace('<section class="comments">', f'<section class="comments">{comment * 9}')
    assert pages.extract_text(page) == TEXT
    assert pages.extract_text(page.replace('<div id="content">', "<main>").replace("</section></div>", "</section></main>")) == TEXT


@pytest.mark.parametrize("page", [None, "", " \n", "<html><body></body></html>", "<p", "<!-- only -->"])
def test_pages_without_text(page):
    assert pages.extract_text(page) == ""


def test_plain_text_and_long_pages():
    assert pages.extract_text("just <b>some\n text") == "just some text"
    long = "<p>" + "word " * 100_000 + "</p>"
    assert len(pages.extract_text(f"<article>{long}</article>")) == 499_999


def test_stored_pages(spark, medium):
    found = {row.page_id: row for row in pages.page_texts(spark, medium).collect()}
    stored = read_table(spark, medium, "pages").collect()
    assert len(found) == len(stored)
    for page in stored:
        article = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", re.sub(r"</?b>", "", article))
        text = " ".join(html.unescape(" ".join(blocks)).split())
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (text, len(text))


STORY = "A made-up story about a lake, a boat and an old map. " * 12


def test_stories_in_several_elements_stay_whole():
    parts = [f"<p>{STORY}First.</p>", f"<p>{STORY}Second.</p>"]
    layouts = [
        "<nav>Home</nav><article>{}</article><article>{}</article><footer>End</footer>",
        "<nav>Home</nav><article>{}</article><div>{}</div><footer>End</footer>",
        "<nav>Home</nav><div>{0}{0}{0}</div><div>{1}</div><footer>End</footer>",
    ]
    for layout in layouts:
        text = pages.extract_text(layout.format(*parts))
        assert "First." in text and "Second." in text and "Home" not in text and "End" not in text


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        pages.extract_text("<div>word " * n + "</span>" * n)
        return time.process_time() - start

    seconds(1000)
    # 16 times the page; time that grows with its square would be 256 times as long.
    assert seconds(32_000) < 100 * max(seconds(2000), 0.005)
