"""Main text of made-up pages."""

import pytest

from shelfwise.llm.page_text import extract_text, host_paths, page_text

MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul></nav>"
COMMENT = "<div class='c-entry'><p>" + "I think that this is quite wrong and here is why. " * 20 + "</p></div>"


def page(article: str, number: int = 1, after: str = "") -> str:
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = '</p>';</script></head><body>"
            f"<header>Site name</header>{MENU}<div class='cookie-notice'>We use cookies</div>"
            f"<div class='wrap has-sidebar'><div class='post-{number} big'>{article}</div>{after}</div>"
            f"<div id='sideBar' class='sidebar'>Popular today</div><footer>Imprint</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("no   markup &amp; all\n", "no markup & all"), ("<p>a<p>b<br>c<b>d</b>e", "a b cde"),
    (page("<h1>Title</h1><p>One &lt;two&gt;&nbsp;three.</p><form>Your mail</form><p>Four"), "Title One <two> three. Four"),
    ("<article><h1>Name</h1><p>Text</p><section id='comments'><p>Nice!</p></section></article>", "Name Text"),
    ("<div><p class='ad'>Buy<p>Read</div><script>x", "Read"),
    ("<div>" * 3_000 + "deep" + "</b></p>" * 3_000, "deep"),
])
def test_one_page(html, text):
    assert page_text(html, []) == text


def test_pages_follow_their_host(spark):
    """Long comments without telling names outweigh one page's article, but not the votes of the other pages."""
    rows = [(i, f"https://User@News.example:80/{i}", page(f"<p>Article {i} " + "with some text. " * 9 + "</p>", i)) for i in range(9)]
    rows += [(9, "http://news.example/9?x", page("<p>Short article.</p>", 9, COMMENT)), (9, None, "plain"), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 host", "2 paths", "3 text")
    assert [tuple(r) for r in host_paths(pages).where("host > ''").collect()] == [("news.example", ["/div.wrap/div.post-#", "/div.wrap/div.c-entry"])]
    found = {(r.page_id, r.url): (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert len(found) == 12
    assert found[9, "http://news.example/9?x"] == ("Short article.", 14)
    assert found[9, None] == ("plain", 5) and found[None, ""] == ("", 0)
    assert found[3, "https://User@News.example:80/3"][0].startswith("Article 3 with some text.")
    assert extract_text(pages.limit(0)).count() == 0
