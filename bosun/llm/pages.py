"""The main text of web pages: boosted trees over the nodes of a page, decoded down the tree.

Trees score every block element and every run of text in it: how much text lies below it and how
dense it is, how much of that is links, its tag and the words in its class, id and role, its depth
and its place among its siblings. Decoding then looks for the likeliest consistent choice: a node is
kept whole, dropped whole, or mixed, and only a mixed node's children may choose for themselves. So
one odd paragraph doesn't fall out of an article, nor one good sentence out of a menu.

No page is labelled. The trees learn from made-up layouts of many kinds, with and without telling
tags and class names, filled with the text of a bounded sample of the given pages."""

from __future__ import annotations

import random
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm import trees
from bosun.llm.plans import limit_batches, sample_by_hash

FILLER_PAGES, FILLER_BYTES = 200, 100_000
LAYOUTS = 500
_MIXED = -2.5

_INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
              "img picture source data ruby rb rt rp nobr "
              "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
              "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_ALONE = set("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = set("script style noscript template title svg iframe object textarea select button canvas audio video datalist annotation annotation-xml".split())
#: What follows these is no markup until they are closed.
_RAW = {"script", "style"}
_ASIDE_TAGS = set("nav footer aside form menu dialog".split())
_TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in attributes that tell what a part of a page is for.
_ASIDE_WORDS = set("ad ads adv advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice gdpr alert nav navigation "
                   "navbar menu breadcrumb breadcrumbs sidebar widget footer masthead topbar toolbar comment comments reply replies disqus discussion "
                   "respond share sharing social related recommended newsletter subscribe signup login search popup modal contentinfo complementary "
                   "copyright pagination pager tags".split())
_MAIN_WORDS = set("article articlebody main content entry post story body text page".split())
_TAGS = {"#text": 1, "li": 2, "ul": 2, "ol": 2, "dl": 2, "header": 3, "h1": 4, "h2": 4, "h3": 4, "p": 5}


class _Reader(HTMLParser):
    """Block elements and runs of text in page order. A node's parent comes before it.

    Some elements aren't read. `unclosed` has the numbers of those that no tag of their own closes
    before an element around them ends; given as `forgotten`, they are passed over and what follows is read."""

    def __init__(self, forgotten: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.words, self.text, self.links = [-1], ["#page"], [()], [""], [0]
        self.open, self.pieces, self.linked, self.in_link, self.unread = [0], [], 0, 0, []
        self.forgotten, self.unclosed, self.around, self.skipped = forgotten, set(), [], 0

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def end_block(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self._add("#text", (), text, min(self.linked, len(text)))
        self.pieces, self.linked = [], 0

    def _add(self, tag, words, text="", links=0):
        for column, value in zip((self.parent, self.tag, self.words, self.text, self.links), (self.open[-1], tag, words, text, links)):
            column.append(value)

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.unread:
            self.unread, self.around = [], []
        if tag in _UNREAD:
            self.skipped += 1
            self.around.append((tag, self.skipped))
            if self.skipped not in self.forgotten:
                self.unread.append(tag)
            return
        if tag not in _ALONE and tag not in _INLINE:
            self.around.append((tag, 0))
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in _ALONE or tag in _INLINE or self.unread:
            if tag == "hr":
                self.end_block()
        else:
            self.end_block()
            while self.tag[self.open[-1]] in ({"p"} | _CLOSED_BY.get(tag, set())):
                self.open.pop()
            told = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
            self._add(tag, tuple("".join(c if c.isalpha() else " " for c in told).split()))
            self.open.append(len(self.tag) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag not in _UNREAD:
            self.handle_starttag(tag, attrs)

    def end_around(self, tag):
        """Ends the last open element of this tag, with all that are still open in it."""
        for i in range(len(self.around) - 1, -1, -1):
            if self.around[i][0] == tag:
                self.unclosed.update(number for _, number in self.around[i + 1:] if number)
                del self.around[i:]
                break

    def handle_endtag(self, tag):
        if tag not in _ALONE and tag not in _INLINE:
            self.end_around(tag)
        if tag in _UNREAD:
            if tag in self.unread:
                del self.unread[self.unread.index(tag):]
        elif tag == "a":
            self.in_link = 0
        elif tag not in _INLINE and tag not in _ALONE and not self.unread:
            self.end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[i]] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.unread:
            self.pieces.append(data)
            self.linked += len(data) * self.in_link


def read_page(html: str) -> _Reader:
    reader = _Reader()
    reader.feed(html)
    unclosed = reader.unclosed | {number for tag, number in reader.around if number and tag not in _RAW}
    if unclosed:
        reader = _Reader(frozenset(unclosed))
        reader.feed(html)
    reader.close()
    reader.end_block()
    return reader


def _counts(page: _Reader, passed_before: int) -> tuple[list, ...]:
    """Figures of each node and what lies below it; parents are counted from `passed_before`."""
    n, parent = len(page.tag), page.parent
    chars, links = [len(t) for t in page.text], list(page.links)
    runs, paragraphs = [int(t == "#text") for t in page.tag], [int(t in _TEXT_TAGS) for t in page.tag]
    nodes, stops = [1] * n, [t.count(". ") + t.count(", ") + t.endswith(".") if t else 0 for t in page.text]
    children, turn, depth, before = [0] * n, [0] * n, [0] * n, [0] * n
    aside, main, aside_above, main_above = ([0] * n for _ in range(4))
    passed = 0
    for i, (up, tag, words) in enumerate(zip(parent, page.tag, page.words)):
        before[i], passed = passed, passed + chars[i]
        if i:
            turn[i], depth[i] = children[up], depth[up] + 1
            children[up] += 1
            aside_above[i], main_above[i] = aside_above[up] or aside[up], main_above[up] or main[up]
        if tag != "#text":
            aside[i], main[i] = int(tag in _ASIDE_TAGS), int(tag in ("article", "main"))
            if words:
                aside[i] += 2 * (not _ASIDE_WORDS.isdisjoint(words))
                main[i] += 2 * (not _MAIN_WORDS.isdisjoint(words))
    for i in range(n - 1, 0, -1):
        up = parent[i]
        chars[up] += chars[i]
        links[up] += links[i]
        runs[up] += runs[i]
        paragraphs[up] += paragraphs[i]
        nodes[up] += nodes[i]
        stops[up] += stops[i]
    above = [max(0, up) + passed_before for up in parent]
    return (above, chars, links, runs, paragraphs, nodes, stops, children, turn, depth, before, aside, main, aside_above, main_above,
            [max(1, chars[0])] * n)


def node_features(pages: list[_Reader]) -> np.ndarray:
    """One row of figures for each node of some pages, one page after another."""
    counts, nodes_before = [], 0
    for page in pages:
        counts.append(_counts(page, nodes_before))
        nodes_before += len(page.tag)
    (up, chars, links, runs, paragraphs, nodes, stops, children, turn, depth, before, aside, main, aside_above, main_above, total) = (
        np.array([v for column in columns for v in column], np.int64) for columns in zip(*counts))
    tags = np.array([_TAGS.get(t, 0) for page in pages for t in page.tag])
    linked, size = links / np.maximum(chars, 1), chars / np.maximum(runs, 1)
    return np.column_stack([
        np.log1p(chars), linked, np.log1p(size), np.log1p(chars / nodes), np.log1p(runs), paragraphs / nodes, stops / np.maximum(chars, 1) * 100,
        chars / total, before / total, np.minimum(depth, 12), np.log1p(children[up]), turn / np.maximum(children[up], 1),
        aside, main, aside_above, main_above, aside[up], main[up], linked[up], np.log1p(size[up]), chars / np.maximum(chars[up], 1),
        *(tags == t for t in range(1, 6))])


def choose(page: _Reader, kept: np.ndarray) -> str:
    """The text of the likeliest consistent choice, given the probability of each node to be main text."""
    yes, no = np.log(np.clip(kept, 1e-4, 1)).tolist(), np.log(np.clip(1 - kept, 1e-4, 1)).tolist()
    n = len(yes)
    mixed = [_MIXED] * n
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        yes[up] += yes[i]
        no[up] += no[i]
        mixed[up] += max(yes[i], no[i], mixed[i] if page.tag[i] != "#text" else -np.inf)
    choice, blocks = [None] * n, []
    for i in range(n):
        above = choice[page.parent[i]] if i else None
        choice[i] = above if above is not None else None if page.tag[i] != "#text" and mixed[i] > max(yes[i], no[i]) else yes[i] >= no[i]
        if choice[i] and page.text[i]:
            blocks.append(page.text[i])
    return "\n\n".join(blocks)


def _layout(rng: random.Random, filler: list[str]) -> tuple[str, list[bool]]:
    """A made-up page and, for each run of text in it, whether it is main text."""
    out, labels = [], []
    named = rng.random() < 0.75

    def short():
        return " ".join(rng.choice(filler).split()[:rng.randint(1, 9)]) or "x"

    def put(text, main, tag=None, extra=""):
        if text.split():
            labels.append(main)
            out.append(f"<{tag}{extra}>{escape(text)}</{tag}>" if tag else escape(text))

    def box(tags, names, fill):
        tag = rng.choice(tags) if named or rng.random() < 0.5 else "div"
        name = f' {rng.choice(("class", "id"))}="{rng.choice(names)}"' if tag in ("div", "section", "ul") and (named or tag == "section") else ""
        out.append(f"<{tag}{name}>")
        fill()
        out.append(f"</{tag}>")

    def menu():
        out.append("<ul>")
        for _ in range(rng.randint(3, 12)):
            labels.append(False)
            out.append(f'<li><a href="/">{escape(" ".join(short().split()[:3]))}</a></li>')
        out.append("</ul>")

    def talk():
        for _ in range(rng.randint(1, 6)):
            out.append(rng.choice(['<div class="comment">', "<li>", "<div>"]))
            put(rng.choice(filler), False, rng.choice(["p", "div"]))
            out.append("</div>")

    def line(inside=None):
        put(rng.choice(filler) if rng.random() < 0.3 else short(), False, inside)

    aside = [
        (["nav", "div"], ["nav", "menu", "navbar", "main-menu"], menu), (["aside", "div"], ["sidebar", "widget", "related"], menu),
        (["aside", "div"], ["sidebar", "related-posts"], lambda: line("p")), (["div"], ["ad", "ads", "banner", "advert", "sponsored"], line),
        (["div", "section"], ["cookie-notice", "consent", "notice", "alert"], lambda: line(rng.choice(["p", "span"]))),
        (["form"], ["search"], lambda: line(rng.choice(["label", "p"]))), (["section", "div"], ["comments", "discussion", "replies"], talk),
        (["div"], ["newsletter", "share", "social"], line)]

    def article():
        title = rng.random() < 0.85
        if title and rng.random() < 0.3:
            out.append("<header>")
            put(short(), True, "h1")
            out.append("</header>")
        elif title:
            put(short(), True, "h1")
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            kind = rng.random()
            text = rng.choice(filler) if kind < 0.75 else short()
            put(text, True, "p" if kind < 0.9 else rng.choice(["h2", "blockquote", "li", "div", "pre"]))
            if rng.random() < 0.05:
                box(*rng.choice(aside[3:]))

    out.append("<html><body>")
    if rng.random() < 0.4:
        box(["header", "div"], ["header", "masthead", "topbar"], lambda: line(rng.choice(["p", "div", "h2"])))
    for part in rng.sample(aside, rng.randint(0, 3)):
        box(*part)
    wrapped = rng.random() < 0.3
    out.append("<div>" * wrapped)
    box(["article", "article", "main", "div", "section"], ["content", "article-body", "post", "entry-content", "story", "main"], article)
    for part in rng.sample(aside, rng.randint(0, 3)):
        box(*part)
    out.append("</div>" * wrapped)
    if rng.random() < 0.85:
        box(["footer", "div"], ["footer", "copyright"], lambda: line(rng.choice([None, "p"])))
    return "".join(out), labels


def fit_pages(pages: DataFrame, layouts: int = LAYOUTS) -> trees.Trees:
    """Trees trained on made-up layouts that hold text of at most FILLER_PAGES pages."""
    rows = sample_by_hash(pages.where(F.octet_length("html").between(1, FILLER_BYTES)).select("html"), FILLER_PAGES, "html").collect()
    filler = sorted({t for r in rows for t in read_page(r["html"]).text if t}) or ["Some words, and more of them."]
    rng, x, y = random.Random(11), [], []
    for _ in range(layouts):
        html, labels = _layout(rng, filler)
        page = read_page(html)
        main, runs = np.zeros(len(page.tag)), np.zeros(len(page.tag))
        at = [i for i, t in enumerate(page.tag) if t == "#text"]
        main[at], runs[at] = labels, 1
        for i in range(len(page.tag) - 1, 0, -1):
            main[page.parent[i]] += main[i]
            runs[page.parent[i]] += runs[i]
        pure = (runs > 0) & ((main == 0) | (main == runs))
        x.append(node_features([page])[pure])
        y.append(main[pure] > 0)
    return trees.fit(np.concatenate(x), np.concatenate(y), depth=5, trees=80)


def main_text(html: Column, model: trees.Trees) -> Column:
    """The main text of a page, its blocks in page order with an empty line between them; "" if there is none.

    White space inside a block is one space. Null counts as an empty page."""
    limit_batches()

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 64):
            pages = [read_page(h or "") for h in column.slice(first, 64).to_pylist()]
            kept = model.score(node_features(pages))
            ends = np.cumsum([len(p.tag) for p in pages])
            out += [choose(p, kept[end - len(p.tag):end]) for p, end in zip(pages, ends)]
        return pa.array(out, pa.string())
    return extract(html)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text(F.col("html"), fit_pages(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
