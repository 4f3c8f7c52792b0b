"""The main text of made-up pages in many layouts."""

from __future__ import annotations

import pytest

from editcorpus.llm.main_text import main_text

STORY = "<h1>Rain ahead</h1><p>" + "word " * 40 + "</p><p>Short &amp; sweet.</p><p>" + "more " * 40 + "</p>"
TEXT = "Rain ahead " + "word " * 40 + "Short & sweet. " + ("more " * 40).strip()
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
ASIDE = "<p>" + "aside " * 20 + "</p>"
COMMENT = "<p>" + "I like this a lot. " * 30 + "</p>"

LAYOUTS = {
    "sidebar named on the main part": f'<main class="content with-sidebar">{STORY}</main><div class="sidebar">{ASIDE}</div>',
    "comments named on the article": f'<article class="post comments-open">{STORY}</article><div id="comments">{COMMENT}</div>',
    "comments as articles": f'<article>{STORY}</article><section class="comments"><article>{COMMENT}</article><article>{COMMENT}</article></section>',
    "short replies as articles inside": f"<article>{STORY}<article>Nice!</article><article>Thanks.</article></article>",
    "related stories as articles": f"<article>{STORY}</article><aside><article>{ASIDE}</article></aside>",
    "teaser marked, story not": f"{MENU}<article><h2>Sun</h2><p>Read how it was.</p></article><div>{STORY}</div>",
    "teasers after the story": f"<article>{STORY}</article><article>Sun again</article><article>Snow again</article>",
    "form around the page": f'<form id="page"><nav>{MENU}</nav><div>{STORY}</div><footer>&copy; us</footer></form>',
    "form around all but a notice": f'<p>Welcome.</p><form><div class="ad">{ASIDE}</div>{STORY}</form>',
    "no marked parts": f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}</div>",
    "side part never closed": f'<div class="ad">Buy now<article>{STORY}</article>',
    "article inside main": f"<main>{MENU}<article>{STORY}</article></main><footer>{ASIDE}</footer>",
    "linked headline": f'<nav>{MENU}</nav><article>{STORY.replace("Rain ahead", "<a href=x>Rain ahead</a>")}</article>',
    "notice inside the story": f'<article>{STORY.replace("<p>Short", "<div class=cookie-notice>" + ASIDE + "</div><p>Short")}</article>',
    "table layout": f"<table><tr><td>{MENU}</td><td>{STORY}</td></tr></table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout(layout):
    found = main_text(f"<html><head><title>Rain</title></head><body>{LAYOUTS[layout]}</body></html>")
    assert found.removeprefix("Welcome. ") == TEXT


def test_pages_without_a_story():
    assert main_text(MENU) == main_text(f'<div id="comments">{COMMENT}</div>') == main_text("<article></article>") == ""
    assert main_text("<article>a</article>") == "a"
    assert main_text("<form><p>All there is.</p></form>") == "All there is."
