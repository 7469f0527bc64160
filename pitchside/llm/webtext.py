"""Main text of web pages.

A page becomes a tree of its block elements. Boosted trees give each node the odds that it
belongs to the article, from text and link density of its subtree, the words in its class,
id and role, depth and siblings. Single verdicts could contradict each other (a kept
paragraph in a dropped menu), so the tree is decoded from the top: a node stays if it and
all nodes above it probably belong to the article.

The model is fitted once per job on annotated layouts that ``sample_page`` composes from
usual page parts; pages need no labels.
"""

from __future__ import annotations

import random
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.boosting import BoostedTrees
from pitchside.llm.corpus import table

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
SILENT = set("script style title noscript template iframe object svg select button textarea".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag closes these open elements by itself.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
             "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
TAGS = ["div", "p", "section", "article", "main", "nav", "aside", "header", "footer", "form", "ul", "li", "h1", "h2", "h3",
        "table", "td", "blockquote", "figure", "body"]
# Words in class, id and role that site templates use for what isn't the article ...
OUTSIDE = ["nav", "menu", "breadcrumb", "header", "footer", "sidebar", "aside", "widget", "ad", "ads", "advert",
           "advertisement", "sponsor", "banner", "promo", "cookie", "consent", "notice", "alert", "popup", "modal",
           "newsletter", "subscribe", "signup", "login", "search", "form", "comment", "comments", "reply", "disqus",
           "share", "social", "related", "recommended", "tags", "pagination", "copyright", "legal", "toolbar", "masthead"]
# ... and for what is.
INSIDE = ["article", "content", "main", "post", "entry", "story", "body", "text", "page", "prose", "lead", "summary"]


class Node:
    __slots__ = ("tag", "words", "parent", "depth", "place", "children", "text", "own", "linked", "keep")

    def __init__(self, tag, words, parent, keep=None):
        self.tag, self.words, self.parent, self.keep = tag, words, parent, keep
        self.depth = parent.depth + 1 if parent else 0
        self.place = len(parent.children) if parent else 0
        self.children, self.text, self.own, self.linked = [], [], 0, 0
        if parent:
            parent.children.append(self)


class PageTree(HTMLParser):
    """Block nodes in page order and the text runs between their borders. Unclosed and
    wrongly nested tags are tolerated: an end tag closes the nearest open element it fits.

    The head needs no end tag. Its elements are empty or silent by themselves, and any other
    text already belongs to the page. One left open ends with the head."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Node("html", (), None)
        self.nodes, self.open, self.runs = [root], [root], []
        self.silent, self.links, self.fresh, self.head = None, 0, True, False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.head and tag == "body" and self.silent != "title":  # a title may speak of tags
            self.silent = None
        if self.silent or tag in ("html",):
            return
        if tag == "head":
            self.head = True
        elif tag in SILENT:
            self.silent, self.depth = tag, 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            self.fresh, self.head = True, False
            if tag in EMPTY:
                return
            closed = CLOSED_BY.get(tag, {"p"})
            while self.open[-1].tag in closed:
                self.open.pop()
            attrs = dict(attrs)
            words = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
            keep = attrs.get("data-keep")
            self.open.append(Node(tag, tuple("".join(c if c.isalnum() else " " for c in words).split()), self.open[-1],
                                  None if keep is None else keep == "1"))
            self.nodes.append(self.open[-1])

    def handle_endtag(self, tag):
        if tag == "head" and self.head:
            self.silent, self.head = None, False
        elif self.silent:
            if tag == self.silent:
                self.silent = None
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.fresh = True
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if self.silent:
            return
        if self.fresh:
            self.runs.append((self.open[-1], []))
            self.fresh = False
        self.runs[-1][1].append(data)
        size = len(data.strip())
        self.open[-1].own += size
        self.open[-1].linked += size * self.links


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node; subtree sums are gathered from the leaves up."""
    n = len(nodes)
    number = {id(node): k for k, node in enumerate(nodes)}
    parent = np.array([number[id(node.parent)] if node.parent else 0 for node in nodes])
    text, linked, below = (np.array([getattr(x, a) for x in nodes], float) if a else np.ones(n) for a in ("own", "linked", ""))
    for k in range(n - 1, 0, -1):
        for sums in (text, linked, below):
            sums[parent[k]] += sums[k]
    page = max(text[0], 1)
    rows = np.zeros((n, 10 + len(TAGS) + 4))
    rows[:, 0], rows[:, 1], rows[:, 2] = np.log1p(text), text / below, linked / np.maximum(text, 1)
    rows[:, 3], rows[:, 4] = text / page, np.log1p(below)
    outside, inside, tags = set(OUTSIDE), set(INSIDE), {t: i for i, t in enumerate(TAGS)}
    for k, node in enumerate(nodes):
        up = node.parent
        rows[k, 5], rows[k, 6] = node.depth, node.place
        rows[k, 7] = len(up.children) if up else 1
        rows[k, 8], rows[k, 9] = node.own, len(node.children)
        if node.tag in tags:
            rows[k, 10 + tags[node.tag]] = 1
        rows[k, -4] = sum(w in outside for w in node.words)
        rows[k, -3] = sum(w in inside for w in node.words)
        if up:  # nearest marks of the ancestors
            rows[k, -2] = max(rows[parent[k], -2], rows[parent[k], -4], up.tag in ("nav", "aside", "footer", "form"))
            rows[k, -1] = max(rows[parent[k], -1], rows[parent[k], -3], up.tag in ("article", "main"))
    return rows


def decode(nodes: list[Node], log_odds: np.ndarray) -> set[int]:
    """Ids of the nodes that are more likely than not kept together with all nodes above them.

    The odds hold given a kept parent, so the chance of a whole path is their product. It
    can only fall on the way down: nothing below a dropped node is ever kept.
    """
    own = (-np.logaddexp(0, -log_odds)).tolist()
    path = {id(nodes[0]): 0.0}
    for node, chance in zip(nodes[1:], own[1:]):
        path[id(node)] = path[id(node.parent)] + chance
    return {node for node, chance in path.items() if chance >= np.log(0.5)}


def sample_page(rng: random.Random) -> str:
    """A made-up page whose elements say in ``data-keep`` whether they belong to the article."""
    def prose(low, high):
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def block(tag, keep, inner, words=()):
        css = f' class="{"-".join(rng.sample(words, min(len(words), rng.randint(1, 2))))}"' if words and rng.random() < 0.85 else ""
        return f'<{tag} data-keep="{int(keep)}"{css}>{inner}</{tag}>'

    def links():
        items = "".join(block("li", False, f"<a>{prose(1, 3)}</a>") for _ in range(rng.randint(2, 12)))
        return block("ul", False, items)

    def aside():
        inner = rng.choice([links, lambda: prose(2, 30), lambda: block("p", False, prose(3, 40)),
                            lambda: block("h3", False, prose(1, 4)) + "".join(block("p", False, prose(3, 50))
                                                                              for _ in range(rng.randint(1, 6)))])()
        tag = rng.choice(["div", "div", "div", "section", "nav", "aside", "footer", "header", "form"])
        plain = tag not in ("div", "section")
        return f'<{tag} data-keep="0" class="{rng.choice(OUTSIDE)}">{inner}</{tag}>' if not plain or rng.random() < 0.5 \
            else block(tag, False, inner)

    def part():
        return rng.choice([
            lambda: block("p", True, prose(1, 120)), lambda: block("p", True, prose(5, 200)),
            lambda: block("p", True, f"{prose(3, 60)} <a>{prose(1, 5)}</a> {prose(0, 30)}"),
            lambda: block("h2", True, prose(1, 8)), lambda: block("blockquote", True, prose(5, 60)),
            lambda: block("ul", True, "".join(block("li", True, prose(2, 30)) for _ in range(rng.randint(2, 6)))),
            lambda: block("table", True, block("tr", True, "".join(block("td", True, prose(1, 6)) for _ in range(3)))),
            lambda: block("div", True, block("p", True, prose(5, 80)), INSIDE)])()

    title = block("h1", True, prose(1, 14))
    if rng.random() < 0.2:
        title = block("header", True, title)
    parts = [title, *(part() for _ in range(rng.randint(0, 12)))]
    if rng.random() < 0.3:
        parts.insert(rng.randint(1, len(parts)), aside())
    tag = rng.choice(["article", "article", "main", "div", "section"])
    story = f'<{tag} data-keep="1"' + (f' class="{rng.choice(INSIDE)}"' if tag in ("div", "section") else "") + f'>{"".join(parts)}</{tag}>'
    if rng.random() < 0.3:
        story = block(rng.choice(["div", "main"]), True, story + (aside() if rng.random() < 0.5 else ""), INSIDE)
    return ('<body data-keep="1">' + "".join(aside() for _ in range(rng.randint(0, 4))) + story
            + "".join(aside() for _ in range(rng.randint(0, 4))) + "</body>")


def fit_model(pages: int = 600, seed: int = 3) -> BoostedTrees:
    """Fit on annotated sample pages. Only nodes whose parent is kept count: the rest follows."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        nodes = PageTree(sample_page(rng)).nodes
        use = [k for k, node in enumerate(nodes) if k and (node.parent.keep is not False)]
        rows.append(features(nodes)[use])
        labels += [nodes[k].keep for k in use]
    return BoostedTrees().fit(np.concatenate(rows), np.array(labels, float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    trees = [PageTree(html or "") for html in pages]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([features(t.nodes) for t in trees]))
    texts, start = [], 0
    for tree in trees:
        kept = decode(tree.nodes, odds[start:start + len(tree.nodes)])
        start += len(tree.nodes)
        blocks = (" ".join("".join(run).split()) for node, run in tree.runs if id(node) in kept)
        texts.append("\n\n".join(b for b in blocks if b))
    return texts


def main_text(spark: SparkSession, html: Column, pages_at_once: int = 64) -> Column:
    """The article's text: one line per block, blocks apart by an empty line. Null and empty
    pages, and pages without an article, give an empty text."""
    model = spark.sparkContext.broadcast(fit_model())

    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for k in range(0, len(pages), pages_at_once):
            texts += main_texts(pages[k:k + pages_at_once].to_pylist(), model.value)
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", main_text(spark, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
