"""Main text of made-up pages."""

from __future__ import annotations

from shopsight.llm.main_text import PageWeights, extract, learn_weights, main_texts

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var x = "</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">All our many pages</a></li></ul></nav>
<div class="ad">Buy now and never pay again for the best of all things today.</div>
{open}<h1>Title &amp; more</h1><p>First <b>bold</b>ly said,<br>then   more.<p>Second one: 1 &lt; 2{close}
<section class="comments"><p>I like this very much indeed and wrote it here at length.</p></section>
<footer>&copy; somebody, with all rights and some wrongs reserved</footer></body></html>"""
TEXT = "Title & more\nFirst boldly said, then more.\nSecond one: 1 < 2"


def test_the_article_is_found_with_and_without_its_element(spark):
    pages = [PAGE.format(open="<article>", close="</article>")] * 30
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    weights = learn_weights(table)
    assert weights.shares["div.ad"] == 0
    assert extract(pages[0], weights) == TEXT
    assert extract(PAGE.format(open="<div>", close="</div>"), weights) == TEXT


def test_lists_and_tables_of_an_article_stay_on_pages_with_list_menus(spark):
    links = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(9))
    clutter = f"<table><tr><td>{links}</td></tr></table><section><ul>{links}</ul></section><div>{links}</div>"
    menus = [f"<nav><div><ul>{links}</ul>{clutter}</div></nav>", f"<ul>{links}</ul>", f"<div><ul>{links}</ul>{clutter}</div>"]
    start, end = "<h1>How to bake</h1><p>" + "word " * 30 + "</p>", "<p>" + "more " * 30 + "</p>"
    parts = "<ul><li>two eggs</li></ul><section><div>some flour</div></section><table><tr><td>an</td><td>oven</td></tr></table>"
    expected = ["How to bake", " ".join(["word"] * 30), "two eggs", "some flour", "an oven", " ".join(["more"] * 30)]
    for menu in menus:
        page = "<body>" + menu + "{}" + start + "{}" + end + "{}<footer><ul>" + links + "</ul></footer></body>"
        rows = [(i, "u", page.format("<article>", "", "</article>")) for i in range(30)]
        weights = learn_weights(spark.createDataFrame(rows, "page_id long, url string, html string"))
        for mark in (("<article>", "</article>"), ("<div>", "</div>"), ("", "")):
            assert extract(page.format(mark[0], parts, mark[1]), weights).split("\n") == expected


def test_short_text_beside_adverts_inside_the_article_stays():
    advert = '<div class="ad"><div class="share">Buy this now</div></div><aside>And this</aside>'
    long = "word " * 40
    body = f"<h1>Short headline</h1>{advert}<p>{long}</p>{advert}<section><p>{long}</p></section>{advert}<p>The end.</p>"
    expected = ["Short headline", long.strip(), long.strip(), "The end."]
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ('<div class="text">', "</div>"), ("", "")):
        page = f"<head><title>Site</title></head><body><nav>Menu</nav>{start}{body}{end}<footer>Imprint</footer></body>"
        assert extract(page, PageWeights({})).split("\n") == expected
    inner = f"<article><h1>Short headline</h1>{advert}<div><p>{long}</p></div>{advert}<p>The end.</p></article><p>Imprint</p>"
    assert extract(inner, PageWeights({})).split("\n") == [expected[0], expected[1], expected[3]]


def test_usual_clutter_is_known_without_labelled_pages():
    assert extract(PAGE.format(open="<main>", close="</main>"), PageWeights({})) == TEXT


def test_odd_pages(spark):
    pages = [None, "", "plain words only", "<p>cut <b", "<nav>menu</nav>", "<p>a&nbsp;b</p><p>" + "long " * 50_000, "<!-- open", '<p title="a>b">x y</p>']
    table = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = [r.text for r in sorted(main_texts(table, learn_weights(table)).collect())]
    assert found[:5] == ["", "", "plain words only", "cut", ""]
    assert found[5] == "a b\n" + " ".join(["long"] * 50_000)
    assert found[6:] == ["", "x y"]
