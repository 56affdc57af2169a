"""Extraction of the main text of web pages, by a decision tree over flat text blocks.

A page is cut into blocks of running text. Each block is known by its number of words and its share of linked words,
those of the blocks before and after it, and what kind of element it lies in. A decision tree tells article from
furniture. It is trained on a small table of labelled blocks, ``LABELLED_PAGES`` unless the caller has another one.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "article", "furniture"]
BLOCK = "struct<text: string, " + ", ".join(f"{name}: double" for name in FEATURES) + ">"

# Elements whose content is never text of the page: read raw up to their end, or full of other elements.
RAW = "script|style|title|textarea|iframe|noframes"
UNSEEN = frozenset("noscript template svg math select button object canvas audio video".split())
# Elements that stand within a line; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset("nav header footer aside form menu dialog head".split())
# Words in the class, id or role of elements that hold something other than the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "discussion footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*)({ATTRIBUTES})>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Made-up pages as (piece of HTML, whether its text belongs to the article), one block of text to a piece.
LABELLED_PAGES = [
    [
        ("<nav><a href='/'>Home</a> <a href='/news'>News</a> <a href='/shop'>Shop</a></nav>", False),
        ("<div class='ad'>Buy two lamps and pay for one of them today.</div>", False),
        ("<article><h1>River floods the old town</h1>", True),
        ("<p>After three days of rain the river left its bed on Monday and filled most cellars of the old town.</p>", True),
        ("<p>Nobody was hurt.</p>", True),
        ("<p>Read what <a href='/mayor'>the mayor said</a> about the dam.</p>", True),
        ("<div class='related'><a href='/storm'>Storm of last year</a></div>", False),
        ("<p>The water is expected to fall by the weekend, and schools will open again next week.</p></article>", True),
        ("<footer>Copyright of the town paper, all rights reserved.</footer>", False),
    ],
    [
        ("<header>The Daily Example, since the year of the great fire</header>", False),
        ("<aside>Our letter brings you the best stories of the week every Sunday, free of charge and without adverts, "
         "and you can leave the list again at any time with one click on the last line.</aside>", False),
        ("<main><h2>Soup</h2>", True),
        ("<p>Salt.</p>", True),
        ("<p><a href='/stock'>How to make stock</a></p>", True),
        ("<p>Cut the onions into thin slices and fry them slowly in butter until they are brown and sweet all through.</p>", True),
        ("<form>Tell us your address so that we can send you more recipes</form>", False),
        ("<section id='comments'><p>I tried this yesterday with leeks in place of onions, and my whole family asked for more. "
         "My son, who never eats soup, even wants to take some of it to school tomorrow.</p>", False),
        ("<p>Nice.</p></section></main>", False),
    ],
    [
        ("<div><a href='/a'>Start</a> <a href='/b'>Topics</a> <a href='/c'>Contact us</a></div>", False),
        ("<div><a href='/log'>Log in</a></div>", False),
        ("<div>The bridge over the narrow valley took eleven years to build and cost twice as much as was planned at first.</div>", True),
        ("<div>Engineers had to blast through harder rock than the early drillings had shown, and two winters stopped all work.</div>", True),
        ("<div>It opens in May.</div>", True),
        ("<div>Trains will cross it at full speed, which makes the trip between both cities shorter by almost an hour.</div>", True),
        ("<div><a href='/x'>More about trains</a> <a href='/y'>More about bridges</a></div>", False),
        ("<div>All rights reserved</div>", False),
    ],
    [
        ("<div class='cookie-notice'>We and our partners store small files on your device to show you better pages, to count visits "
         "and to learn which stories you like. You can change your mind later. Do you agree?</div>", False),
        ("<div>Menu</div>", False),
        ("<div><a href='/one'>One</a> <a href='/two'>Two</a></div>", False),
        ("<p>Bees find their way home by the sun, and on cloudy days by the pattern of light that only they can see.</p>", True),
        ("<p>A new study follows single bees with tiny senders, which weigh less than a grain of rice, over many miles.</p>", True),
        ("<div class='sidebar'>Most read this week by people who also like animals, gardens and long walks in the woods: how "
         "foxes raise their young, why owls fly without a sound, and what a hedge needs in spring</div>", False),
        ("<div><a href='/imprint'>Imprint</a></div>", False),
    ],
    [
        ("<div>Welcome</div>", False),
        ("<td><a href='/tea'>Tea</a> <a href='/coffee'>Coffee</a></td>", False),
        ("<td>Tea was first grown for its leaves in the hills, where monks drank it to stay awake through the night.</td>", True),
        ("<td>Traders carried it west in bricks, which kept for years and could be paid with in any town on their way.</td>", True),
        ("<td><a href='/top'>Top</a></td>", False),
    ],
    [
        ("<td><a href='/maps'>Maps</a></td>", False),
        ("<td>This map shows all wells that were dug before the last war, and who was allowed to draw water from them.</td>", True),
        ("<td>Print</td>", False),
    ],
]


def text_blocks(html: str) -> list[tuple]:
    """The blocks of a page in order: text, then ``FEATURES``.

    Character references are decoded and white space becomes single blanks. Elements left open end with their parent.
    """
    blocks: list[list] = []
    line: list[str] = []
    linked, in_link, unseen, place = 0, False, 0, 0
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]
    depths: Counter[str] = Counter()

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not unseen:
            text = unescape(raw)
            line.append(text)
            if in_link:
                linked += len(text.split())

    def finish() -> None:
        nonlocal linked
        words = "".join(line).split()
        if words:
            _, article, furniture = open_elements[-1]
            share = min(linked / len(words), 1.0)
            blocks.append([" ".join(words), float(len(words)), share, float(article), float(furniture)])
        line.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        add(html[place : token.start()])
        place = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if name in UNSEEN:
            unseen = max(unseen - 1, 0) if closing else unseen + (not token[4].endswith("/"))
        if unseen or name in UNSEEN:
            continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            line.append(" ")
        if not name or name in INLINE:
            continue
        finish()
        if closing:
            while depths[name] and (ended := open_elements.pop()[0]):
                depths[ended] -= 1
                if ended == name:
                    break
        elif name not in VOID:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_elements[-1][0] == name:
                depths[open_elements.pop()[0]] -= 1  # these end where the next one starts
            _, article, furniture = open_elements[-1]
            named = NAMED.findall(token[4]) if name not in ("html", "body") else []
            marks = {part.lower() for value in named for part in PARTS.findall(value)}
            # The head of an article holds its title; elsewhere a header is the page's.
            furniture = furniture or (name in FURNITURE and not (article and name == "header")) or not MARKS.isdisjoint(marks)
            open_elements.append((name, article or name in ARTICLE, furniture))
            depths[name] += 1
    add(html[place:])
    finish()
    around = [(0.0, 0.0), *((block[1], block[2]) for block in blocks), (0.0, 0.0)]
    return [
        (text, words, links, *around[i], *around[i + 2], article, furniture)
        for i, (text, words, links, article, furniture) in enumerate(blocks)
    ]


def train_block_tree(spark: SparkSession, pages: list[list[tuple[str, bool]]] | None = None, max_depth: int = 5):
    """Decision tree (MLlib) for ``FEATURES``, trained on labelled pages of the form of ``LABELLED_PAGES``."""
    rows = []
    for page in pages or LABELLED_PAGES:
        blocks = text_blocks("".join(piece for piece, _ in page))
        for block, (_, label) in zip(blocks, page, strict=True):
            rows.append((float(label), Vectors.dense(block[1:])))
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max(32, len(rows)), seed=1).fit(table)


def is_article(tree, block: Column) -> Column:
    """The decision of ``tree`` for ``block``, as a column expression."""

    def decide(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        low = block[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(low, decide(node.leftChild())).otherwise(decide(node.rightChild()))

    return decide(tree._call_java("rootNode"))


def extract_main_text(pages: DataFrame, tree=None, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text``, the article in the column ``html``; a column that has this name already is replaced.

    Blocks follow in page order with an empty line between them. Null or empty HTML and pages without an article give
    an empty text. Every page is read whole, in one pass, and repeated rows get equal texts.
    """
    tree = tree or train_block_tree(pages.sparkSession)

    @F.pandas_udf(f"array<{BLOCK}>")
    def blocks(column: pd.Series) -> pd.Series:
        names = ["text", *FEATURES]
        return column.map(lambda page: [dict(zip(names, block, strict=True)) for block in text_blocks(page or "")])

    kept = F.filter(blocks(F.col(html)), lambda block: is_article(tree, block))
    return pages.withColumn(text, F.array_join(F.transform(kept, lambda block: block["text"]), "\n\n"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
