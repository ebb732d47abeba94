"""Main text of made-up pages, and of stored pages against their article element."""

import html
import os
import re
import time

from sparkbooks.llm import page_text
from sparkbooks.sources.tables import read_table

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><header>Site</header>
<div class="cookie-notice">We use cookies</div><main><header><h1>A &amp; B</h1></header><p>One<b> two<br>three <p>Four&nbsp;&#53;
<script>var a="</p>";</script><ul><li>x<li>y</ul><section id="comments"><p>First!</p></section></main><aside>Side</aside><form>Mail</form></body>"""


def test_parts_of_one_page():
    assert page_text.Page(PAGE).text(set()) == "A & B\n\nOne two three\n\nFour 5\n\nx\n\ny"
    assert page_text.Page("no tags < here & there").text(set()) == "no tags < here & there"
    assert page_text.Page("").text(set()) == ""


def test_a_form_around_the_page_is_no_form_of_it():
    inner = "<form>Search</form><article><h1>A</h1><p>Story</p><form>Comment here</form></article>"
    assert page_text.Page(f"<body><form action=x>{inner}</form></body>").text(set()) == "A\n\nStory"
    assert page_text.Page("<body><form><nav>Home</nav><div>Story</div></form><form>Mail</form></body>").text(set()) == "Story"


def test_a_teaser_beside_the_story_is_not_the_main_part():
    page = "<body><div><p>A long story that fills the page</p></div><article>Also read</article></body>"
    assert page_text.Page(page).text(set()) == "A long story that fills the page\n\nAlso read"
    assert page_text.Page(page.replace("article", "main")).text(set()) == "Also read"


def test_deeply_nested_pages_take_time_in_proportion():
    started = time.monotonic()
    for tag in ("b", "div", "p", "article", "h2", 'section id="share"', "form", "td"):
        page = page_text.Page(f"<{tag}>x" * 100_000 + "</i></div>")
        page.keys()
        page.text({1})
    assert time.monotonic() - started < 120


def test_columns_may_have_any_name(spark):
    row = ("http://a.example/", "<p>x", "1", "2", "3", "4")
    pages = spark.createDataFrame([row], "url string, html string, _host string, host string, template string, _template string")
    got = page_text.with_main_text(pages)
    assert got.columns == [*pages.columns, "text"] and tuple(got.first()) == (*row, "x")


def test_template_of_a_host_is_removed(spark):
    body = lambda i: f"<body><div>Welcome to our site</div><div><p>Story {i} is told here</p></div><div>All rights <b>kept</b></div></body>"
    rows = [(i, "http://a.example/x", body(i), "kept") for i in range(12)] + [(i, "http://b.example/y", body(i), "kept") for i in range(12, 15)]
    rows += [(20 + i, "http://c.example/", body(99), None) for i in range(30)] + [(60, None, None, None), (61, "not a url", "<p>x", None), (None, "http://a.example", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.with_main_text(pages)
    assert got.columns == pages.columns
    got = {r.page_id: r.text for r in got.collect()}
    whole = "Welcome to our site\n\nStory {} is told here\n\nAll rights kept"
    assert all(got[i] == f"Story {i} is told here" for i in range(12))
    assert all(got[i] == whole.format(i) for i in range(12, 15)) and got[25] == whole.format(99)
    assert (got[60], got[61], got[None]) == ("", "x", "")
    assert page_text.with_main_text(pages.limit(0)).count() == 0


def test_boxes_that_a_site_repeats_inside_its_articles_are_removed(spark):
    box = '<div class="x1"><h3>Join us</h3><p>Get our letter</p></div>'
    quote = lambda i: "<blockquote>To be or not to be</blockquote>" if i % 4 == 0 else ""
    page = lambda i, n: f"<script>{n}</script><main><h2>References</h2><p>Story {i}</p>{quote(i)}{box}</main>"
    rows = [(i, "http://a.example/", page(i, 0)) for i in range(60)] + [(100 + n, "http://b.example/", page(1, n)) for n in range(20)]
    got = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"References\n\nStory {i}" + ("\n\nTo be or not to be" if i % 4 == 0 else "") for i in range(60))
    assert all(got[100 + n] == "References\n\nStory 1\n\nJoin us\n\nGet our letter" for n in range(20))


def test_a_large_host_keeps_what_some_of_its_articles_share(spark):
    shared = lambda i: "<h2>References</h2><p>A passage that many quote</p>" if i % 5 == 0 else ""
    rows = [(i, "http://a.example/", f"<body><div>Our site</div><p>Story {i}</p>{shared(i)}</body>") for i in range(2000)]
    got = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id}" + ("\n\nReferences\n\nA passage that many quote" if r.page_id % 5 == 0 else "") for r in got)


def test_names_that_only_contain_a_listed_word_keep_their_text():
    kept = '<section id="related-work"><p>A</p></section><h2 id="social-impact">B</h2><div class="market-share">C</div><h2 id="comments">D</h2>'
    titled = '<section id="notice"><h2>Notice</h2><p>E</p></section>'
    gone = '<div class="comment-list">F</div><div class="shareButtons">G</div><div id="sidebar-1">H</div><p><span id="share">J</span></p><section id="comments"><h2>3 comments</h2><p>I</p></section>'
    for page in ("<main>{}</main>", "<body>{}</body>"):
        assert page_text.Page(page.format(kept + titled + gone)).text(set()) == "A\n\nB\n\nC\n\nD\n\nNotice\n\nE"


def test_stored_pages_keep_their_whole_article(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pages = {r.page_id: r.html for r in read_table(spark, root, "pages").collect()}
    got = page_text.page_texts(spark, root).collect()
    assert len(got) == len(pages)
    for r in got:
        blocks = re.split(r"</?(?:p|h1)>", re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1])
        words = [" ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in blocks]
        assert r.text == "\n\n".join(filter(None, words)) and r.n_chars == len(r.text)
