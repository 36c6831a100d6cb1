import pytest

from touchline.llm.page_text import extract_pages, main_text

# Made-up pages in layouts that the labelled ones do not have.
SIDE = """<body><div class="site-header"><h1>Shop</h1></div><div id="menu"><ul><li><a href="/">One</a></li></ul></div>
<div class="main-content"><div class="article"><h2>Old &amp; new</h2><p>First line
 of it.<div class="share"><a>Send this to a friend today</a></div><p>Second<br>line &#8211; end.<form><label>Your mail address here please</label></form></div></div>
<aside><h2>More to read on this site</h2><p>Some other text that is quite long but stands aside.</p></aside>
<section id="comments"><article class="comment"><p>I was here first and I liked it.</p></article></section><footer><p>All rights kept.</p></footer>"""


def test_keeps_the_article_only():
    assert main_text(SIDE) == "Old & new\nFirst line of it.\nSecond line – end."


def test_boxes_inside_an_article_do_not_cut_it():
    share = '<div class="share"><ul>' + "<li>Send</li>" * 5 + "</ul></div>"
    related = '<div class="related"><ul>' + '<li><a href="/">Read this too</a></li>' * 10 + "</ul></div>"
    page = f"<body><article><h1>Two words</h1>{share}<p>{'word ' * 30}</p>{related}<p>The end.</p></article></body>"
    assert main_text(page) == "\n".join(["Two words", " ".join(["word"] * 30), "The end."])


ARTICLE = "<h1>A day out</h1><p>We left the house at seven and took the early train.</p>{}<p>In the evening we came home by bus.</p>"
TEXT = "A day out\nWe left the house at seven and took the early train.\nIn the evening we came home by bus."


@pytest.mark.parametrize("box", [
    '<div class="advertisement"><p>Fresh bread every day at your baker.</p></div>',
    '<div class="adsbygoogle">Fresh bread every day at your baker.</div>',
    '<div style="color:red; display: none">Only a program reads this line of text.</div>',
    '<p hidden>Only a program reads this line of text.</p>',
])
def test_boxes_that_are_no_text_of_the_article(box):
    assert main_text(f"<body><article>{ARTICLE.format(box)}</article></body>") == TEXT


@pytest.mark.parametrize("after", [
    '<ol class="comment-list"><li><p>I took the same train and found it very slow.</p></li><li><p>So did I, never again.</p></li></ol>',
    '<div id="respond"><h3>Say something</h3><p>Fields with a star have to be filled in.</p></div>',
])
def test_comments_behind_the_article(after):
    assert main_text(f"<body><article>{ARTICLE.format('')}</article>{after}</body>") == TEXT


def test_menu_and_copyright_in_plain_elements():
    menu = '<div><a href="/">Start</a> <a href="/t">All our trips</a> <a href="/p">Pictures</a></div>'
    assert main_text(f"<body>{menu}<div>{ARTICLE.format('')}</div><div>© 2020 The travellers</div></body>") == TEXT


def test_links_within_an_article_stay():
    linked = '<p><a href="/x">The timetable of the early train</a></p>'
    assert "The timetable of the early train" in main_text(f"<article>{ARTICLE.format(linked)}</article>")


def test_plain_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    assert main_text("<p>a < b and b > c<p>d") == "a < b and b > c\nd"
    assert main_text("<article><p>text <!-- no end") == "text"
    assert main_text("<article>" + "<p>word</p>" * 20_000) == "\n".join(["word"] * 20_000)


def test_rows_and_clashing_columns(spark):
    rows = [(1, "u", "<main><p>a</p></main>", "x"), (1, "u", "<main><p>a</p></main>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_pages(pages).collect()), key=str)
    assert got == [(1, "u", "a", 1), (1, "u", "a", 1), (None, None, "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0
