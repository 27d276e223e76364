import time

import pytest

from pathweave.llm import site_style as style

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style></head><body class="home">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id="leftSidebar"><p>Side</div>
<article class="post"><header><h1>Fish &amp; chips &#233;</h1></header><p>One <b>bold</b>er   word<p>Two<br>lines &lt;b&gt;
<div class="ad">Buy now</div><script>if (a < b) document.write("<p>no</p>")</script><form><p>Name</p></form>
<ul><li>first<li>second</ul><!-- <p>hidden</p> --> 3 < 4 <span hidden>gone</span>end</article>
<section class="comments"><article><p>Great post!</article></section><footer>&copy; me</footer></body></html>"""


def text(page):
    return style.main_text(style.page_blocks(page), {})


def test_only_the_article_is_left():
    assert text(PAGE) == "Fish & chips é One bolder word Two lines <b> first second 3 < 4 end"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("plain text &amp; more", "plain text & more"),
        ("<p>unclosed <b>bold <p>next</i></div> text", "unclosed bold next text"),
        ("<div title='a > b'>x</div><!-- never closed <p>y", "x"),
        ("<p>a</p>" * 3 + "<script>var x", "a a a"),
        ("<nav>menu<p>more</nav>rest", "rest"),
        ("<p>Before</p><svg class=i /><p>After</p><svg viewBox='0 0'><path d='M0'/><text>x</text></svg>end", "Before After end"),
        ("<" * 5000 + "a \"" * 5000, "<" * 5000 + 'a "' * 5000),
    ],
)
def test_broken_markup(page, expected):
    assert text(page) == expected


def test_branches_that_repeat_across_a_site_are_removed(spark):
    def page(i, host):
        return f"<html><body><div class=x1><p>Welcome to our site</p><p>Call us today</p></div><div class=x2><p>Story {host} {i} of many</p></div></body></html>"

    rows = [(i, f"https://www.big.example/{i}", page(i, "big")) for i in range(40)]
    rows += [(100 + i, f"http://small.example/{i}", page(i, "small")) for i in range(3)]
    rows += [(200, None, page(0, "none")), (201, "https://big.example/x", None), (202, "no url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS page", "2 AS styles", "3 AS host")
    extracted = style.extract_pages(pages)
    assert extracted.select("page.*").columns == pages.columns
    texts = {r["page"]["page_id"]: r["text"] for r in extracted.collect()}
    assert len(texts) == len(rows)
    assert all(texts[i] == f"Story big {i} of many" for i in range(40))
    assert texts[100] == "Welcome to our site Call us today Story small 0 of many"
    assert texts[200].endswith("Story none 0 of many") and texts[201] == texts[202] == ""
    assert style.extract_pages(pages.limit(0)).count() == 0


def test_site_boxes_in_articles_go_and_text_beside_a_teaser_stays(spark):
    def page(i):
        return f"<body><article><p>Teaser {i}</p><div class=x1><p>Read our magazine</p></div></article><div class=x2><p>Long story {i}</p></div></body>"

    rows = [(i, f"https://site.example/{i}", page(i)) for i in range(20)]
    # Copies of one page do not make its text part of the template.
    rows += [(100 + i, f"https://site.example/copy{i}", page(0)) for i in range(60)]
    extracted = style.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r["page"]["page_id"]: r["text"] for r in extracted.collect()}
    assert texts == {i: f"Teaser {i if i < 100 else 0} Long story {i if i < 100 else 0}" for i in texts} and len(texts) == 80


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<div class='content has-sidebar'><article><p>The story</p></article><div class=sidebar>Side</div></div>", "The story"),
        ("<div class='elementor-widget-container'><article>The story</article></div>", "The story"),
        ("<article><div class='entry-header'><h1>Heading</h1></div><p>The story</p></article>", "Heading The story"),
        ("<div class='content has-sidebar'><p>A long story without an article</p></div><div id=sidebar>Side</div>", "A long story without an article"),
        ("<div class=promo-text>First part</div><div class=promo-text>Second part</div><div class=ad>Buy</div>", "First part Second part"),
    ],
)
def test_names_alone_do_not_remove_the_story(page, expected):
    assert text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<form id=aspnetForm><article>The story</article><div><label>Name</label> Send</div></form>", "The story Send"),
        ("<form id=aspnetForm><p>A long story without an article</p></form><p>More</p>", "A long story without an article More"),
        ("<article>Short</article><form><p>Subscribe to our long letters, which come every week</p></form>", "Short"),
        ("<article>The story<form><p>Subscribe</p></form></article>", "The story"),
    ],
)
def test_forms_are_judged_by_what_they_hold(page, expected):
    assert text(page) == expected


def test_time_grows_with_the_length_of_deeply_nested_pages():
    page = "".join(f"<div class=x{i % 7}>w{i}</i>" for i in range(50_000))
    started = time.process_time()
    blocks = style.page_blocks(page)
    assert len(style.style_nodes(blocks)) == 50_000
    assert style.main_text(blocks, {}).split() == [f"w{i}" for i in range(50_000)]
    assert time.process_time() - started < 20


def test_the_more_pages_repeat_a_box_the_less_important_it_is(spark):
    rows = [(n, i, f"https://site{n}.example/{i}", f"<div class=box>Call us</div><p>Story {i}</p>") for n in (2, 4, 8, 16) for i in range(n)]
    pages = spark.createDataFrame(rows, "n int, page_id int, url string, html string")
    low = {r["host"]: min(x["importance"] for x in r["styles"]) for r in style.unimportant_styles(pages).collect()}
    assert 1 < low["site4.example"] < 1.6 and low["site16.example"] < low["site8.example"] < 1
