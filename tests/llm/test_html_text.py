"""Main text of pages that the test builds around known articles."""

import random

import pytest

from keyflow.llm.html_text import extract_pages, main_text

BEFORE = """<!DOCTYPE html><html><head><title>Site: story</title><style>p{margin:0}</style></head><body class="menu-open"><script>if (a</p>b) x("</div>");</script>
<header><h2>The Site</h2><a href="/">home</a></header><nav><ul><li><a href="/a">World</a></li><li>Sport</li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for you. <button>Fine</button></p></div><!-- ad > 1 --><div class=ad>Buy <div>two</div> lamps today</div>"""
AFTER = """<section id="comments"><h3>Comments</h3><p>I liked this long story about rivers, thank you so much for writing it down.</p></section>
<aside>Most read stories of the week</aside><form>Your mail <input name=m> <select><option>daily</option></select></form><footer>&copy; The Site</footer></body></html>"""


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_article_between_everything_else(container):
    rng = random.Random(1)
    for blocks in (1, 2, 9):
        text = [" ".join(rng.choices(["river", "stone", "lamp", "öl", "a", "b"], k=rng.randint(18, 60))) for _ in range(blocks)]
        text[0] += " R&D <3"
        body = "<h1>" + text[0].replace("&", "&amp;").replace("<", "&lt;") + "</h1>" + "<div class='ad'>Buy now</div>".join(f"<p> {t.replace(' ', chr(10), 2)}\n" for t in text[1:])
        assert main_text(f"{BEFORE}<{container}>{body}</{container}>{AFTER}") == "\n".join(text)


def test_short_and_broken_pages():
    assert main_text(BEFORE + "<article><h1>Ab</h1><p>C.<p><b>D</b>e<br>f</article>" + AFTER) == "Ab\nC.\nDe f"
    assert main_text("just text &amp more") == "just text & more"
    assert main_text("<article><p>cut off in a tag <a href='x") == "cut off in a tag"
    assert main_text("") == main_text("<p></p><!-- never closed") == main_text(BEFORE + AFTER) == ""
    assert main_text("<article><p>" + "x" * 2_000_000) == "x" * 2_000_000
    assert main_text("<" * 50_000 + "<article>'\"" + "<p a=\"" * 5_000) == "'\""


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form action='/'"])
@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_wrapper_around_the_page(wrapper, container):
    story = "The river rose over the stones and carried the lamps away. " * 12
    page = f"<{wrapper}><nav>Home</nav><{container}><p>{story}</p></{container}><div class='sidebar'>Most read</div></{wrapper.split()[0]}>"
    assert main_text(page) == story.strip()


def test_missing_end_tags():
    assert main_text("<article><p class='share'>Share this<p>One.</p><p>Two.</p></article>") == "One.\nTwo."
    assert main_text("<article><ul><li class='promo'>Buy<ul><li>now</ul><li>One.<li>Two.</ul><p>Three.</article>") == "One.\nTwo.\nThree."
    assert main_text("<article><ul><li class='promo'>Buy</ul><p>One.</article>") == "One."


def test_all_parts_of_the_article():
    assert main_text("<main><h1>Title</h1><p>Lead</p><article><p>A long first part.</p></article><article>Second</article></main><p>Else") == "Title\nLead\nA long first part.\nSecond"
    comments = "<div id='comments'><article class='comment'>" + "I liked it. " * 30 + "</article></div>"
    assert main_text("<article>Story</article>" + comments) == "Story"


def test_table(spark):
    rows = [(1, "u", "<p>one</p>", 5), (1, "u", "<p>one</p>", 5), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_pages(pages)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "one", 3), (1, "u", "one", 3), (None, None, "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0
