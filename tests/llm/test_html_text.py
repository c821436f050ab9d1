import pytest

from seriescast.llm.html_text import extract_main_text, main_text

WORDS = "Plain running text with enough words that a window of lines is dense, and so it goes on for a while."

#: Pages made up for the tests.
ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p>";</script></head><body>'
    '<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy</div>'
    "<article><h1>Head &amp; line</h1><p><b>First\n  part.<br>Same block.<p>Short.</p>{}<p>1 < 2</p></article>"
    '<section id="comments"><p>Reader says a long thing here.</p></section><footer>&copy; x</footer></body></html>'
)
SOUP = (
    '<div><a href="/1">One</a></div><div><a href="/2">Two</a></div><div><a href="/3">Three</a></div><div><a href="/4">Four</a></div>'
    f"<div>Head</div><div>{WORDS}</div><div>Short.</div><div>{WORDS}</div>"
    '<div><a href="/5">Five</a></div><div><a href="/6">Six</a></div><div><a href="/7">Seven</a></div><div>Imprint</div>'
)


def test_article_without_furniture():
    page = ARTICLE.replace("{}", '<form>Mail <input name="m"></form><aside><p>Other</p></aside>')
    assert main_text(page) == "Head & line\n\nFirst part. Same block.\n\nShort.\n\n1 < 2"


def test_text_between_surge_and_dive_of_unmarked_lines():
    assert main_text(SOUP) == f"Head\n\n{WORDS}\n\nShort.\n\n{WORDS}"


def test_short_text_between_running_text_stays():
    advert = "<div class='ad'><p>Buy</p><p>this</p><p>now</p><p>here</p></div>"
    page = f"<div><a href='/'>Home</a></div><div><p>{WORDS}</p>{advert}<p>A short turn.</p>{advert}<p>{WORDS}</p></div>"
    assert main_text(page) == f"{WORDS}\n\nA short turn.\n\n{WORDS}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("<p></p>", ""), ("<script>x", ""), ("no markup", "no markup"), ("<p>cut off<div cla", "cut off"),
        ("<p>a&nbsp;b &#233;&lt;b&gt;", "a b é<b>"), ('<p title="a > b">c', "c"), ("<nav>never closed<article><p>kept", "kept"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_pages_take_linear_time():
    assert len(main_text("<p>" + "word " * 400_000)) == 1_999_999
    assert main_text('<a href="' * 30_000) == ""
    assert len(main_text("<p>line</p>" * 50_000)) == 50_000 * 6 - 2


def test_table_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", "<p>a", "y"), (None, None, "", None)], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "", "a"]


@pytest.mark.parametrize("name", ["entry-content no-sidebar", "elementor-widget elementor-widget-text-editor", "has-share", "page-widget"])
@pytest.mark.parametrize("around", ["{}", "<article><h1>Heading</h1>{}</article>"])
def test_layout_names_do_not_hide_the_text(name, around):
    text = "Running text of a made-up page, long enough to be what the page is about. " * 3
    page = around.format(f"<div class='{name}'><p>{text}</p></div>") + "<div class='ad'>Buy now</div>"
    assert text.strip() in main_text(page) and "Buy" not in main_text(page)
