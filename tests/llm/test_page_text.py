"""Articles come out of pages whole, without what surrounds them."""

from __future__ import annotations

import random
import time
from html import escape

from snapline.llm import page_text

WORDS = "river stone wind märz été 中文 a<b R&D \"so\" it's 5 > 3".split(" ")

#: Made-up templates: before and after the paragraphs of an article, with a number that differs by page.
TEMPLATES = {
    "plain.example": ('<nav><a href="/">Home</a></nav><div class="ad">Buy now, pay later!</div><article><h1>{title}</h1>', "</article><footer>All rights reserved</footer>"),
    "blog.example": (
        '<header><h2>My blog</h2></header><div id="wrap"><div class="post-{n} entry"><h1>{title}</h1>',
        '<form>Mail <input name=x></form></div><div class="comments"><p>First!<p>Me too, and I have a lot more to say than the article has.</div>'
        '<div class="sidebar-left"><ul><li>Popular posts</ul></div></div><!-- <p>old</p> -->',
    ),
    "table.example": ('<table><tr><td class=menu>Start<td class=text><h1>{title}</h1>', '<tr><td colspan=2>&copy; us</table><script>var x = "<p>not text</p>"</script>'),
}


def _page(host: str, n: int, rng: random.Random) -> tuple[str, str]:
    lines = [" ".join(rng.choices(WORDS, k=rng.randint(30, 60))) for _ in range(rng.randint(3, 6))]
    head, tail = TEMPLATES[host]
    paragraphs = "".join(f"<p>{escape(line).replace(' ', rng.choice((' ', '  ', chr(10))), 5)}" + rng.choice(("", "</p>", "<br>")) for line in lines[1:])
    html = f"<!DOCTYPE html><html><head><title>{escape(lines[0])}</title></head><body>" + head.format(n=n, title=escape(lines[0])) + paragraphs + tail
    return html, "\n".join(lines)


def test_articles_of_different_templates_come_out_whole(spark):
    rng = random.Random(3)
    made = [(i, host, *_page(host, i, rng)) for i, host in enumerate(rng.choices(list(TEMPLATES), k=120))]
    pages = spark.createDataFrame([(i, f"https://{host}/{i}", html, "x", "y") for i, host, html, _ in made], "page_id long, url string, html string, text string, container string")
    got = {r["page_id"]: r for r in page_text.main_text(pages).collect()}
    assert {i: got[i]["text"] for i, *_ in made} == {i: text for i, _, _, text in made}
    assert {r["container"] for r in got.values()} == {"y"}


def test_the_host_s_other_pages_tell_where_a_short_article_is(spark):
    page = '<body><div class="x{0}"><p>{1}</div><div class="legal"><p>' + "These terms apply to all visitors of this site. " * 5 + "</div>"
    html = [page.format(i, "Long article. " * 300) for i in range(5)] + [page.format(9, "Short.")]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    assert got[5] == "Short." and got[0] == ("Long article. " * 300).strip()


def test_odd_pages(spark):
    rows = [(1, None, "<p>No host"), (2, "u", None), (3, "http://h/", ""), (3, "http://h/", ""), (None, "http://h/", "just text &amp"), (5, "http://h/", "<p>" + "long " * 400_000), (6, None, "<body><nav>Menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS row", "3 AS path")
    got = sorted((r["page_id"] or 0, r["text"]) for r in page_text.main_text(pages).collect())
    assert got == [(0, "just text &"), (1, "No host"), (2, ""), (3, ""), (3, ""), (5, ("long " * 400_000).strip()), (6, "")]
    assert page_text.main_text(pages.limit(0)).collect() == []


def test_broken_markup_takes_linear_time():
    began = time.perf_counter()
    for text in ("<a " * 200_000, "<div>" * 100_000, "<!--" * 200_000, "<p title=\"" * 100_000, "<script>" * 100_000, "</div>" * 100_000, "< " * 200_000):
        page_text.text_within(text, None)
    assert time.perf_counter() - began < 20
