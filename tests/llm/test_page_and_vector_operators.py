"""Page and vector operators; all pages, hosts and vectors are made up."""

import html

import numpy as np

from panelspark.llm.main_text import extract_main_text, main_text
from panelspark.llm.url_rules import judge_urls
from panelspark.llm.vector_search import nearest_neighbours


def test_main_text():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now, it is a very good thing.</div>
    <article><h1>A &amp; B</h1><p><b>First   paragraph<br>goes on for a while, as they do.<p>Short.</p></article>
    <section id="comments"><p>A reader liked this article very much.</p></section><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst paragraph goes on for a while, as they do.\n\nShort."
    assert main_text("") == main_text("<p></p>") == main_text("<nav>only a menu</nav>") == ""
    assert main_text("<div><p>No article element, yet a text.</p></div>") == "No article element, yet a text."


def test_names_count_as_a_whole():
    article = "<h1>A headline</h1><p>The first paragraph of an article, as long as such paragraphs are.</p><p>The end.</p>"
    text = "A headline\n\nThe first paragraph of an article, as long as such paragraphs are.\n\nThe end."
    assert main_text(f'<div class="content with-sidebar">{article}</div>') == text
    assert main_text(f'<div class="page-wrapper"><div class="site-nav">Home News</div>{article}<div id="site_footer">Imprint</div></div>') == text
    assert main_text(f'<article>{article}<p class="share-price">Shares fell.</p></article>') == text + "\n\nShares fell."
    assert main_text(f'<p class="notice">We use cookies<p>{article}') == text
    assert main_text(f'<ul><li class="ad">Buy<li>{article}</ul>') == text


def test_wrappers_keep_the_article():
    page = '<form><div class="modal"><p>Close</p><article><p>The article.</p></article></div><div class="comments"><article><p>Nice!</p></article></div></form>'
    assert main_text(page) == "The article."


def test_text_outside_a_small_region():
    """A ``main`` element with little text does not hide a long text beside it."""
    text = "\n\n".join(f"Paragraph {k} has many words, and all of them belong to the text of the page." for k in range(9))
    paragraphs = "".join(f"<p>{t}</p>" for t in text.split("\n\n"))
    assert main_text(f"<main><p>Loading</p></main><div>{paragraphs}</div>") == text


def test_articles_among_everything_else():
    """Pages put together at random from an article and what surrounds one."""
    draw = np.random.default_rng(8)
    words = "sun river stone bread winter garden letter window paper road &amp; caf&eacute; 5&lt;7".split()
    extras = ["<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>", '<div class="ad">Buy this thing now, it is the very best of all things.</div>',
              "<aside><p>Most read today</p></aside>", '<div id="cookie-notice"><p>We use cookies.</div>', "<footer>&copy; All of us</footer>", "<script>var p = '<p>x</p>';</script>",
              "<form><input name=q><button>Search</button></form>", '<section class="comments"><p>I liked this article, and I read it twice.</p></section>', "<header><h2>The Paper</h2></header>"]
    for _ in range(60):
        blocks = [" ".join(draw.choice(words, draw.integers(1, 60))) for _ in range(draw.integers(1, 12))]
        article = "".join(f"<p>\n {b.replace(' ', '  ', 1)}" + draw.choice(["</p>", ""]) for b in blocks)
        before, after = ("".join(draw.choice(extras, draw.integers(0, 5))) for _ in range(2))
        element = draw.choice(["article", "main", "div"])
        page = f"<html><head><title>T</title></head><body>{before}<{element}>{article}</{element}>{after}</body></html>"
        assert main_text(page) == html.unescape("\n\n".join(blocks)), page


def test_pages_of_any_length_and_empty_tables(spark):
    long = "word " * 300_000
    pages = spark.createDataFrame([(1, f"<p>{long}</p>", "t")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, long.strip(), len(long) - 1)]
    assert extract_main_text(pages.limit(0)).columns == ["page_id", "text", "n_chars"] and extract_main_text(pages.limit(0)).count() == 0


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x&#33;</p>", 5), (2, None, None, 6)], "page_id long, url string, html string, n_chars long")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, "u", "x!", 2), (2, None, "", 0)]


def test_url_rules(spark):
    listed = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/a/b", "block")], "rule string, verdict string")
    expected = {
        "http://WWW.Example.NET/en/1?q=/x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://other.net/en/": ("other.net", "/en/", "net/", "block"),
        "https://other.net": ("other.net", "", None, "allow"),
        "https://internet/x": ("internet", "/x", None, "allow"),
        "https://x.org/a/b#top": ("x.org", "/a/b", "org/a/b", "block"),
        "https://x.org/a/bc": ("x.org", "/a/bc", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in [*expected, "https://other.net/en/"]], "url string, rule string, found int")
    got = judge_urls(pages, listed).collect()
    assert len(got) == 10 and all(tuple(r[2:]) == expected[r.url] and r.found == 1 for r in got)
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 12)) * draw.uniform(0.5, 2, (900, 1))
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0]), (None, [1.0] * 12), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0"), wanted=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 900, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(900), -score))[:10]
        assert sorted(found[q]) == list(range(1, 11))
        assert all(abs(s - score[v]) < 1e-12 for v, s in found[q].values())
        hits += len({v for v, _ in found[q].values()} & set(best.tolist()))
    assert hits >= 0.9 * 450 and len(found) == 45
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_nearest_neighbours_of_uneven_vectors(spark, many_tasks):
    """Lengths that differ a thousandfold, and vectors of mostly zeros: none of the nearest is missed."""
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(1200, 32)) * draw.lognormal(0, 1.5, (1200, 1))
    vectors[600:] *= draw.random((600, 32)) < 0.1
    vectors[:, 0] += 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0"), wanted=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    for q in range(0, 1200, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert [found[q][k] for k in range(1, 11)] == np.lexsort((np.arange(1200), -score))[:10].tolist()
