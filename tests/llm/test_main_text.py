"""Main text of web pages: held-out made-up pages, odd markup, and the block features."""

import pytest

from panelcast.llm.main_text import extract_main_text, text_blocks, train_block_tree


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


def texts(spark, tree, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    return [row["text"] for row in extract_main_text(rows, tree).orderBy("page_id").collect()]


# Made-up pages with other elements and names than the labelled ones.
FURNISHED = """<html><head><title>Title</title><style>p > a {x: y}</style></head><body class="has-sidebar">
<header><h1>The Paper</h1></header><nav><ul><li><a href="/1">Sport</a></li><li><a href="/2">Arts</a></li></ul></nav>
<div id="cookieBanner">We use cookies to make this page better for everybody who reads it.</div>
<article><header><h1>Snow &amp; ice</h1></header><p>It snowed
for   three days.</p><p>Then it stopped.<script>var a = "</p>";</script></p>
<div class="ad-slot">Buy boots.</div><ul><li>Stay home</li><li>Keep&nbsp;warm</li></ul>
<form><label>Mail</label><input type="text"><button>Send</button></form></article>
<section class="comments"><article><p>I like snow very much, and so do all the children in our street, who built a man of it.</p></article></section>
<aside><p>Also in the paper today: a long report on how the harbour was built by hand.</p></aside>
<footer>&copy; The Paper</footer></body></html>"""


def test_keeps_the_article_alone(spark, tree):
    assert texts(spark, tree, [FURNISHED]) == [
        "Snow & ice\n\nIt snowed for three days.\n\nThen it stopped.\n\nStay home\n\nKeep warm"
    ]


def test_pages_without_named_elements_are_judged_by_words_and_links(spark, tree):
    long = "The mill on the hill was built by four brothers who had never seen one before and learned it from a book."
    page = f"<div><a href=a>Home</a> <a href=b>Shop</a></div><div>{long}</div><div>{long}</div><div><a href=c>More mills</a></div>"
    assert texts(spark, tree, [page]) == [f"{long}\n\n{long}"]


def test_odd_pages(spark, tree):
    long = "<article>" + "<p>word</p>" * 50_000
    pages = [None, "", "no markup", "<article>", "<article><p>open", "<article>a &lt;b&gt; &#x41;&notaref; <", long, "<article><p>open"]
    got = texts(spark, tree, pages)
    assert got[:2] == ["", ""] and got[3] == ""
    assert got[4] == got[7] == "open"
    assert got[5] == "a <b> A¬aref; <"
    assert got[6] == "\n\n".join(["word"] * 50_000)


def test_empty_table_and_clashing_columns(spark, tree):
    rows = spark.createDataFrame([(1, "<article>new</article>", "old", 7.0)], "page_id long, html string, text string, words double")
    assert extract_main_text(rows, tree).collect() == [(1, "<article>new</article>", "new", 7.0)]
    assert extract_main_text(rows.limit(0), tree).count() == 0


def test_blocks_know_their_neighbours():
    blocks = text_blocks("<nav><a href='/'>one two</a></nav><main>three <b>fo</b>ur<br>five<p>six<p>seven")
    assert [block[0] for block in blocks] == ["one two", "three four five", "six", "seven"]
    assert blocks[1][1:] == (3.0, 0.0, 2.0, 1.0, 1.0, 0.0, 1.0, 0.0)
    assert blocks[0][-2:] == (0.0, 1.0)


@pytest.mark.parametrize("piece", ["<a \"", "<a =\"", "<", "<p>", "<div>", "</p>", "<script ", "<!--", "&"])
def test_broken_markup_of_any_length_is_read_in_one_pass(piece):
    assert isinstance(text_blocks("<div>" * 20_000 + piece * 100_000), list)
