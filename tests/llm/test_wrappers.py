"""Main text of pages in layouts that the tests make up."""

import pytest

from epilake.llm.wrappers import extract_text

HEAD = "<!DOCTYPE html><html><head><title>T {n}</title><style>p{{margin:0}}</style></head><body>"
NAV = "<nav><ul><li><a href='/a'>Home</a></li><li>News {n}</li></ul></nav><!-- ad --><div class='ad'>Buy {n}!</div>"
FOOT = "<footer>&copy; {n}</footer></body></html>"
ARTICLE = "<h1>Title {n}</h1><p><b>Bold  {n}<br><p>Tom &amp; Ann\n {n} <a href='#'>link</a> &lt;x&gt;</p><script>x('</p>')</script>"

LAYOUTS = {
    "plain.example": HEAD + NAV + "<article>" + ARTICLE + "</article>" + FOOT,
    "div.example": HEAD + "<header><h1>Site</h1></header>" + NAV + "<div id=page-{n}><div class='entry-content'>" + ARTICLE
    + "<div class='share'>Share {n}</div><form>Mail <input></form></div><aside>Also {n}</aside>"
    + "<section id='comments'><p>A reader says more than the article has {n} {n} {n} {n} {n}</p></section></div>" + FOOT,
    "bare.example": HEAD + "<div class='cookie-notice'>We use cookies {n}</div>" + ARTICLE + FOOT,
    "cut.example": HEAD + NAV + "<main>" + ARTICLE.replace("</p>", "") .replace("<script>x('')</script>", ""),
    "template.example": HEAD + NAV + "<article>" + ARTICLE + "<div class=box>Read us daily</div></article>" + FOOT,
}


def text(n):
    return f"Title {n}\nBold {n}\nTom & Ann {n} link <x>"


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (100 * i + n, f"https://{host}/{n}", layout.format(n=n), "clash")
        for i, (host, layout) in enumerate(LAYOUTS.items())
        for n in range(8)
    ]
    rows += [(900, "https://plain.example/x", None, ""), (901, None, "", ""), (902, "no url", "just text &amp; more", None)]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    return extract_text(table.repartition(3)).collect()


@pytest.mark.parametrize("host", LAYOUTS)
def test_article_without_the_rest(found, host):
    first = 100 * list(LAYOUTS).index(host)
    assert {r.page_id - first: r.text for r in found if first <= r.page_id < first + 100} == {n: text(n) for n in range(8)}


def test_odd_pages(found):
    texts = {r.page_id: (r.text, r.n_chars) for r in found if r.page_id >= 900}
    assert texts == {900: ("", 0), 901: ("", 0), 902: ("just text & more", 16)}
    assert len(found) == 8 * len(LAYOUTS) + 4


def texts_of(spark, pages):
    table = spark.createDataFrame([(n, f"https://one.example/{n}", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_text(table).collect()}


def test_texts_with_the_same_long_start_are_kept(spark):
    start = "the same words open every report " * 10
    pages = [f"<body><article><h1>Title {n}</h1><div class=box>{start}then number {n}</div></article></body>" for n in range(8)]
    assert texts_of(spark, pages) == {n: f"Title {n}\n{start}then number {n}" for n in range(8)}


@pytest.mark.parametrize("size", [4, 8])
def test_subheadings_that_all_pages_share_are_kept(spark, size):
    pages = [f"<body><article><h1>Soup {n}</h1><h2>Ingredients</h2><p>{n} leeks</p></article></body>" for n in range(size)]
    assert texts_of(spark, pages) == {n: f"Soup {n}\nIngredients\n{n} leeks" for n in range(size)}


@pytest.mark.parametrize("size", [1, 6])
def test_pages_without_an_end_of_the_head(spark, size):
    pages = [f"<html><head><meta charset=x><title>T</title><body><article><p>Text {n}</article>" for n in range(size)]
    assert texts_of(spark, pages) == {n: f"Text {n}" for n in range(size)}


def test_stray_quotation_marks_in_tags(spark):
    parts = ["<p title=don't>one", "<p title='a > b'>two</p>", "<p data-x=\"it's\" '>three", "<p>it's four</p>"]
    assert texts_of(spark, [f"<body><article>{''.join(parts)}</article></body>"]) == {0: "one\ntwo\nthree\nit's four"}


def test_names_that_tell_what_a_text_is_about(spark):
    kept = "<section class='social-history'>Old days</section><p class=share-price>Up 3</p>"
    left_out = "<div class='share-buttons'>Send</div><div class='ad-slot top'>Buy</div><div id=comments>Nice</div>"
    assert texts_of(spark, [f"<body><article><p>News</p>{kept}{left_out}</article></body>"]) == {0: "News\nOld days\nUp 3"}


def test_long_page_and_equal_elements(spark):
    long = "<body><article>" + "".join(f"<p class=a{n}>line {n}</p>" for n in range(20_000)) + "</article></body>"
    twice = "<body><article><p>same</p></article><article><p>same</p></article></body>"
    assert texts_of(spark, [long]) == {0: "\n".join(f"line {n}" for n in range(20_000))}
    assert texts_of(spark, [twice]) == {0: "same\nsame"}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
