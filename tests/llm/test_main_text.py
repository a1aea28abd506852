import re
from html import unescape

import pytest

from feastline.llm import main_text


@pytest.fixture(scope="module")
def model(spark, sf_small):
    return main_text.learn(spark.read.parquet(f"{sf_small}/pages.parquet"))


def article_of(html):
    inner = re.search(r"<article>(.*?)(</article>|$)", html, re.S)[1]
    return " ".join(unescape(re.sub("<[^>]*>", "", re.sub("</?(p|h1|br)>", " ", inner))).split())


def test_whole_table_gives_the_articles(spark, sf_mid):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()}
    got = main_text.page_texts(spark, sf_mid).collect()
    assert len(got) == len(pages)
    assert all(r.text == article_of(pages[r.page_id]) and r.n_chars == len(r.text) for r in got)


# Pages made up for the test.
PAGE = """<body><div class="cookie-banner">We use cookies to improve this page.</div><div id="menu"><ul><li><a href="/">Home</a></li>
<li><a href="/b">About us</a></li></ul></div><div class="post-content"><h1>A  title</h1><p>First&nbsp;words &amp; more, with a
<a href="x">li</a>nk.</p><p>Second paragraph, which says a little more than the first.</p></div>
<div class="comments"><p>I do not agree with this at all, said a reader.</p></div><footer>All rights reserved</footer></body>"""


def test_odd_pages(spark, model):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<<<>&#xZZ;</p></div>"), (5, "<div>" * 3000 + "deep"), (1, PAGE), (None, "<!-- only a comment -->")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, html string, text string")
    got = main_text.extract(pages, model).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert texts[1] == "A title First words & more, with a link. Second paragraph, which says a little more than the first."
    assert texts[2] == texts[3] == texts[None] == ""


def test_children_of_dropped_elements_are_dropped():
    kept = main_text.decode([-1, 0, 1, 0, 3], main_text.np.array([1.0, -5.0, 2.0, -1.0, 3.0]))
    assert kept.tolist() == [True, False, False, True, True]


def test_learning_without_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert main_text.extract(pages, main_text.learn(pages)).count() == 0
