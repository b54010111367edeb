"""Main text of web pages that the test builds around known articles (all texts are made up)."""

import random
from html import escape

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm.main_text import dense_lines, extract, main_text

AROUND = ['<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></ul></nav>', "<header><h2>The Site</h2></header>",
          '<div class="ad">Buy these fine things today and save.</div>', '<aside><p>Most read: a list of other stories.</p></aside>',
          '<div id="cookie-notice">We use cookies. <button>Fine</button></div>', "<!-- <p>old text</p> -->",
          '<form action="/s"><label>Search</label><input name="q"><select><option>All</select></form>',
          '<script>document.write("<p>no text</p>")</script><style>p > b { margin: 0 }</style>',
          '<section class="comments"><article><p>' + "I read this and liked it a lot. " * 9 + "</p></article></section>"]


def words(rng, n):
    return " ".join(rng.choice(["the", "sea", "Größe", "a<b", "R&D", "«oui»", "x"]) for _ in range(n))


@pytest.mark.parametrize("element", ["article", 'main class="with-sidebar"', "div", "td"])
def test_articles_come_back_whole(element):
    rng = random.Random(element)
    for _ in range(60):
        blocks = [words(rng, rng.choice([1, 2, 9])), *(words(rng, rng.choice([1, 3, 40, 200])) for _ in range(rng.randrange(1, 7))),
                  words(rng, 80)]
        body = f"<h1>{escape(blocks[0])}</h1>" + "".join(
            rng.choice(["<p>{}</p>", "<p>{}", "<div><b>{}</b></div>", "<ul><li>{}</li></ul>"]).format(escape(b).replace(" ", "\n ", 1))
            for b in blocks[1:])
        tag = element.split()[0]
        before, after = (rng.sample(AROUND, 4) for _ in range(2))
        page = "<html><head><title>Other</title></head><body>" + "".join(before) + f"<{element}>{body}</{tag}>" + "".join(after)
        if tag == "td":
            page = page.replace("<td>", "<table><tr><td>").replace("</td>", "</table>")
        assert extract(page + rng.choice(["", "<footer>&copy; Us</footer></body></html>", "<footer>Us</foo"])) == " ".join(blocks)


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain  text", "plain text"), ("<p>a</p>b<br>c<i>d</i>", "a b cd"), ("<article><p>x &amp &lt;b&gt;</article>", "x & <b>"),
    ("<nav>only a menu</nav>", ""), ("<nav><a>menu</a><article>text</article>", "text"), ("<![x<p>a", "a"), ("<p>a</b></i></div> b", "a b"),
    ("<article>one<article>a reply</article></article>", "one"), ("<article><header>Title</header>text</article>", "Title text"),
    ("<div>" * 3000 + "deep", "deep"), ("<article>" + "word " * 200_000 + "</article>", ("word " * 200_000).strip())])
def test_odd_pages(page, text):
    assert extract(page) == text


def test_clusters_split_where_both_means_are_equally_near():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 40):
        ratios = rng.choice([1.0, 3.0, 80.0, 200.0], n)
        padded = [ratios[0]] * 2 + list(ratios) + [ratios[-1]] * 2
        weights = [np.exp(-k * k / 2) for k in (-2, -1, 0, 1, 2)]
        smooth = np.array([sum(w * padded[k + j] for j, w in enumerate(weights)) / sum(weights) for k in range(n)])
        dense = dense_lines(ratios)
        assert dense.any()
        if not dense.all():
            assert smooth[dense].min() > smooth[~dense].max()
            middle = (smooth[dense].mean() + smooth[~dense].mean()) / 2
            assert smooth[~dense].max() <= middle + 1e-9 or smooth[dense].min() >= middle


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "<p>é  a</p>", "z")], "page_id long, html string, text string")
    got = pages.select("page_id", main_text(F.col("html")).alias("found")).collect()
    assert [tuple(r) for r in got] == [(1, ""), (1, ""), (2, "é a")]
    assert pages.where("page_id > 5").select(main_text(F.col("html"))).collect() == []
