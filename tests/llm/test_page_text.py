"""Main text of pages: markup, site templates, and rows of every odd kind."""

import random

from rivulet.llm.page_elements import read_page
from rivulet.llm.page_text import main_text

SCHEMA = "page_id long, url string, html string, text string, host string, page string, blocks string"


def article(html: str) -> list[str]:
    page = read_page(html)
    return [block for block, own in zip(page.blocks, page.article, strict=True) if own]


def test_markup_around_the_article_is_left_out():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="page with-menu"><form action="/"><main><article class="post">
    <header><h1>Head&shy;line &amp; more</h1></header><!-- <p>no</p> --><p>One <b>bold</b>er&nbsp;word<br>line
    <p title="a > b">x &lt; y<aside>Aside</aside><div class="ad-slot">Buy</div><ul><li>item<li>other</ul>
    <form><label>Mail</label><input value="no"><button>Send</button></form></article></main></form></div>
    <section id="comments"><article><p>First!</p></article></section><div class="sidebar">Side</div>
    <footer>Legal</footer></body></html>"""
    assert article(html) == ["Head­line & more", "One bolder word line", "x < y", "item", "other"]


def test_pages_without_a_marked_article():
    assert article("<p>a<p>b<script>no") == ["a", "b"]
    assert article("<div class=nav>no</div><div id='c'>text<div hidden>no</div> more") == ["text", "more"]
    assert article("plain &amp text") == ["plain & text"]
    assert article("a <b>c</p> d <!-- open") == ["a c d"]
    assert article("1 < 2 <> </> <3") == ["1 < 2 <> <3"]
    assert article("") == [] == article("<html><body></body></html>") == article("<a href=\"never closed>x</a>")


def test_deep_and_broken_markup_takes_no_longer_than_its_length():
    assert article("<div>" * 50_000 + "x" + "</b></div>" * 60_000) == ["x"]
    assert article("<p><b>" * 50_000 + "x") == ["x"]
    assert article("<!-- " * 100_000) == []
    assert article("<a b=' " * 50_000) == []
    assert article("<ul><li>y" * 20_000) == ["y"] * 20_000


def test_templates_go_and_articles_stay(spark):
    rng = random.Random(5)

    def words(n: int) -> str:
        return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(n))

    rows, want = [], {}
    licence = "All rights of this text belong to everyone"
    for number in range(60):
        host = ("one.example", "two.example", None)[number % 3]
        own = [words(30), words(12)]
        box = f"<div class=x1>Read {host} every day<div>and tell others</div></div>"
        html = f"<div>{box}<div><p>{own[0]}</p></div><div><p>{own[1]}</p></div></div><div>Made with care by {host}</div>"
        rows.append((number, host and f"https://u@{host.upper()}:80/{number}?q=//x", html, "", "", "", ""))
        want[number] = own if host else [f"Read {host} every day", "and tell others", *own, f"Made with care by {host}"]
    same = f"<div>The same article</div><div>{words(40)}</div>"
    for number in range(60, 80):  # one article on many pages isn't a template
        rows.append((number, "http://one.example/", same, None, None, None, None))
        want[number] = read_page(same).blocks
    for number in range(80, 100):  # nor is a passage that marked articles share
        own = words(20)
        rows.append((number, "//two.example", f"<article><p>{own}</p><p>{licence}</p></article>", "", "", "", ""))
        want[number] = [own, licence]
    rows += [(100, "http://one.example", None, "", "", "", ""), (None, "no url", "<p>x", "", "", "", ""), (100, None, "", "", "", "", "")]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    odd = [(100, ""), (100, ""), (None, "x")]
    for options in ({}, {"max_broadcast": 3}):  # the second way is for more templates than fit a task
        found = main_text(pages, **options)
        assert found.columns == ["page_id", "url", "text"]
        found = [(r.page_id, r.text) for r in found.collect()]
        assert sorted(found, key=str) == sorted([(n, "\n".join(t)) for n, t in want.items()] + odd, key=str)


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
