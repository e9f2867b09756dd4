"""The main text of web pages: the article without menus, adverts, notices, comments and the like.

A page becomes a tree of its block elements, with the text runs between their
tags as leaves.  Gradient-boosted trees score every node: does it hold main
text?  They see its depth, how much text, markup and links are below it, how it
compares with its siblings, and the names of its element, its classes and those
around it.  The answers are then settled for the page as a whole: of all choices
in which no node is kept without the one around it, the likeliest is taken.

The scorer is trained on pages laid out from texts of the table itself, with
parts tagged and named as site builders do, and on the table's own pages that
mark their article.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.boosting import Trees, train

#: The most pages to learn from, and the longest of them in characters; as many are laid out from their texts.
MOST_PAGES, LONGEST_PAGE = 250, 50_000

#: Names of elements and classes that the scorer knows, at most.
MOST_NAMES = 90

#: How much likelier than not a part of a kept element must be no main text to be dropped from it, in log-odds.
RELUCTANCE = 2.0

#: Elements that don't end a run of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Elements whose content is never shown as text.
UNSEEN = set("head iframe noscript object script select style svg template textarea title".split())
#: Elements of a page's head; any other ends it.
IN_HEAD = EMPTY | UNSEEN
#: Elements that end an open one of the same kind, up to the element that holds them.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


@dataclass
class Page:
    """A page's nodes in the order of their start: every list has an entry for each, and node 0 holds all others."""

    parents: list[int]
    ends: list[int]
    names: list[tuple[str, ...]]
    texts: list[str | None]
    linked: list[int]


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([0], [0], [("page",)], [None], [0])
        self.open, self.tags, self.counts = [0], ["page"], Counter()
        self.run: list[str] = []
        self.link = self.in_links = self.unseen = 0

    def _add(self, parent: int, names: tuple[str, ...], text: str | None, linked: int) -> int:
        p = self.page
        for column, value in zip((p.parents, p.ends, p.names, p.texts, p.linked), (parent, len(p.parents) + 1, names, text, linked), strict=True):
            column.append(value)
        return len(p.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split()) if self.run else ""
        if text:
            self._add(self.open[-1], ("text",), text, min(self.in_links, len(text)))
        self.run, self.in_links = [], 0

    def _pop(self) -> str:
        self._end_run()
        self.page.ends[self.open.pop()] = len(self.page.parents)
        tag = self.tags.pop()
        self.counts[tag] -= 1
        self.unseen -= tag in UNSEEN
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag == "a":
            self.link = 1
        if self.counts["head"] and not self.counts["body"] and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in INLINE or tag in EMPTY:
            return
        self._end_run()
        if self.tags[-1] == "p":
            self._pop()
        if self.counts[tag] and tag in ITEMS:
            k = len(self.tags) - 1
            while self.tags[k] != tag and self.tags[k] not in ITEMS[tag]:
                k -= 1
            while self.tags[k:] and self.tags[k] == tag:
                self._pop()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        names = (tag, *(f".{n}" for n in re.findall("[a-z]+", named.lower())[:20]))
        self.open.append(self._add(self.open[-1], names, None, 0))
        self.tags.append(tag)
        self.counts[tag] += 1
        self.unseen += tag in UNSEEN
        self.link = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only empty elements end themselves

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if self.counts[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.in_links += self.link * len(data)


def parse(html: str | None) -> Page:
    """The tree of a page; missing end tags are filled in, those without a start are ignored."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    while parser.open:
        parser._pop()
    return parser.page


def features(pages: list[Page], names: dict[str, int]) -> list[np.ndarray]:
    """An array for each feature, with a value for each node of all pages."""
    starts = np.cumsum([0, *(len(p.parents) for p in pages)])
    joined = lambda name: np.concatenate([np.asarray(getattr(p, name), dtype=np.int64) + at for p, at in zip(pages, starts, strict=False)])
    parents, ends, n = joined("parents"), joined("ends"), int(starts[-1])
    top = np.repeat(starts[:-1], np.diff(starts))
    texts = [t or "" for p in pages for t in p.texts]
    own = np.arange(n)
    leaf = np.fromiter(map(bool, texts), bool, n)

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[ends] - sums[own]

    chars = below(np.fromiter(map(len, texts), np.float64, n))
    links = below(np.concatenate([np.asarray(p.linked, dtype=np.float64) for p in pages]))
    stops = below(np.fromiter((t.count(".") + t.count(",") for t in texts), np.float64, n))
    runs, elements = below(leaf), below(~leaf)

    def around(nodes: np.ndarray) -> np.ndarray:
        """How many of the given nodes each node lies within."""
        return np.cumsum(np.bincount(nodes + 1, minlength=n + 1) - np.bincount(ends[nodes], minlength=n + 1))[:n]

    inner = own != top
    siblings = np.bincount(parents[inner], minlength=n)[parents]
    kinds: dict[str, int] = {}
    kind = np.fromiter((kinds.setdefault(x[0], len(kinds)) for p in pages for x in p.names), np.int64, n)
    _, same, counts = np.unique(parents * (len(kinds) + 1) + kind, return_inverse=True, return_counts=True)
    link_share, density = links / np.maximum(chars, 1), chars / (1 + elements)
    out = [
        around(own), np.log1p(chars), link_share, np.log1p(density), np.log1p(chars / np.maximum(runs, 1)), stops / np.maximum(chars, 1),
        np.log1p(runs), chars / np.maximum(chars[top], 1), chars / np.maximum(chars[parents], 1), siblings, counts[same] / np.maximum(siblings, 1),
        (own - parents) / np.maximum(ends[parents] - parents, 1), (own - top) / np.maximum(ends[top] - top, 1),
        link_share[parents], np.log1p(density[parents]), np.log1p(chars[parents] / np.maximum(runs[parents], 1)),
    ]
    nodes: list[list[int]] = [[] for _ in names]
    for i, found in enumerate(x for p in pages for x in p.names):
        for name in found:
            if name in names:
                nodes[names[name]].append(i)
    for found in nodes:
        at = np.unique(np.array(found, dtype=np.int64))
        out += [np.isin(own, at, assume_unique=True), around(at) > 0]
    return out


def settle(page: Page, scores: list[float]) -> list[bool]:
    """The likeliest choice of nodes that keeps none without the one around it."""
    gains = list(scores)
    for i in range(len(gains) - 1, 0, -1):
        gains[page.parents[i]] += max(gains[i], -RELUCTANCE)
    kept = [gains[0] > 0]
    for i in range(1, len(gains)):
        kept.append(kept[page.parents[i]] and gains[i] > -RELUCTANCE)
    return kept


@dataclass
class Extractor:
    names: dict[str, int]
    trees: Trees

    def texts(self, html: list[str | None]) -> list[str]:
        """The main text of each page: its kept runs in page order, joined by spaces."""
        pages = [parse(h) for h in html]
        if not pages:
            return []
        scores, at, out = self.trees.scores(features(pages, self.names)).tolist(), 0, []
        for page in pages:
            kept = settle(page, scores[at : at + len(page.parents)])
            at += len(page.parents)
            out.append(" ".join(t for t, k in zip(page.texts, kept, strict=True) if t and k))
        return out


# -- learning ---------------------------------------------------------------------

#: Parts of a page beside its article: the elements they are, names that they go by, and what they hold.
PARTS = {
    "menu": ("nav ul div", "menu nav navigation navbar breadcrumb topics", "links"),
    "header": ("header div", "header masthead banner top site branding", "links short"),
    "footer": ("footer div", "footer bottom copyright colophon legal", "short links"),
    "sidebar": ("aside div", "sidebar aside widget related recommended popular", "links short long"),
    "notice": ("div section aside", "cookie notice consent alert gdpr popup modal", "short long"),
    "advert": ("div aside ins", "ad ads advert advertisement sponsored promo", "short long"),
    "form": ("form div", "form search subscribe newsletter login signup", "fields"),
    "comments": ("section div ol", "comments comment respond replies discussion disqus", "long short"),
    "share": ("div ul", "share social tags meta byline author", "links short"),
}
#: Elements and names of what holds an article.
ARTICLE = ("article main div section", "article post entry content story main text body page")


def _laid_out(rng: random.Random, texts: list[str]) -> tuple[str, set[str]]:
    """A page with some of the texts as its article and others in the parts around and within it; and the article's."""
    texts = rng.sample(texts, min(len(texts), 60))
    safe = lambda t: t.replace("&", "&amp;").replace("<", "&lt;")
    plain = rng.random() < 0.15  # no names at all

    def element(tags: str, names: str, inner: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        name += rng.choice(["", "", "-" + rng.choice("box wrapper area inner list item block container".split())])
        given = "" if plain or rng.random() < (0.1 if tag == "div" else 0.5) else f' {rng.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{given}>{inner}</{tag}>"

    def part(kind: str) -> str:
        tags, names, holds = PARTS[kind]
        what, out = rng.choice(holds.split()), []
        for _ in range(rng.randint(1, 8 if what == "links" else 3)):
            words = texts.pop().split() if len(texts) > 8 else ["more"]
            short = safe(" ".join(words[: rng.randint(1, 9)]))
            if what == "links":
                out.append(rng.choice(["<li><a href='#'>{}</a></li>", "<a href='#'>{}</a> "]).format(short))
            elif what == "fields":
                out.append(f"<label>{short}</label><input name='q'><button>{short}</button>")
            else:
                out.append(rng.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(short if what == "short" else safe(" ".join(words))))
        return element(tags, names, "".join(out))

    around = {k: part(k) for k in PARTS if rng.random() < 0.5}
    within = [part(k) for k in ("advert", "share", "form", "comments", "notice") if rng.random() < 0.12]
    own = texts[: rng.choice([1, 2, 4, 8, 16, 40])]
    title = own[0] if own else ""
    blocks = [f"<{t}>{safe(x)}</{t}>" for x in own[1:] for t in [rng.choice(["p"] * 12 + ["h2", "blockquote", "li", "pre"])]]
    for extra in within:
        blocks.insert(rng.randint(len(blocks) // 2, len(blocks)), extra)
    head = rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<p>{}</p>"]).format(safe(title))
    article = element(*ARTICLE, head + "".join(blocks))
    if rng.random() < 0.3:
        article = element("div main section", "container wrapper content page row", article + "".join(around.pop(k, "") for k in ("sidebar", "comments")))
    before = "".join(around.pop(k, "") for k in ("header", "menu", "notice", "advert"))
    return f"<html><body>{before}{article}{''.join(around.values())}</body></html>", set(own)


def _marked(page: Page) -> set[int] | None:
    """The text runs of the page's only article element, without parts that are named as something else; null if it has none."""
    articles = [i for i, x in enumerate(page.names) if x[0] == "article"]
    if len(articles) != 1:
        return None
    other = {f".{n}" for _, names, _ in PARTS.values() for n in names.split()} | {"nav", "aside", "footer", "form"}
    inside, i = set(), articles[0] + 1
    while i < page.ends[articles[0]]:
        if other.intersection(page.names[i]):
            i = page.ends[i]
            continue
        inside |= {i} if page.texts[i] else set()
        i += 1
    return inside


def learn(html: list[str], seed: int = 13) -> Extractor:
    """Train on given pages that mark their article and on as many laid out from the texts of all."""
    rng = random.Random(seed)
    found = [parse(h) for h in html]
    texts = sorted({t for p in found for t in p.texts if t}) or ["Some text.", "More of it, for want of pages.", "The end."]
    examples = [(p, inside) for p in found if (inside := _marked(p)) is not None]
    for _ in range(max(len(html), 50)):
        page, own = _laid_out(rng, texts)
        page = parse(page)
        examples.append((page, {i for i, t in enumerate(page.texts) if t in own}))
    yes = []
    for page, inside in examples:
        main = np.zeros(len(page.parents) + 1)
        main[[i + 1 for i in inside]] = 1
        sums = np.cumsum(main)
        yes.append(sums[page.ends] > sums[np.arange(len(page.parents))])
    pages = [p for p, _ in examples]
    counts = Counter(name for p in pages for x in p.names for name in set(x))
    names = {name: k for k, (name, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:MOST_NAMES])}
    return Extractor(names, train(features(pages, names), np.concatenate(yes)))


def learn_from(pages: DataFrame, html_column: str = "html") -> Extractor:
    """Learn from at most MOST_PAGES pages of a table, of at most LONGEST_PAGE characters each, chosen by a hash of their content."""
    html = pages.select(F.col(html_column).alias("html")).where(F.length("html").between(1, LONGEST_PAGE))
    share = min(1.0, 4 * MOST_PAGES / max(1, pages.count()))
    by = F.xxhash64(F.substring("html", 1, 4000))
    chosen = html.where(F.pmod(by, F.lit(1_000_000)) < round(share * 1_000_000)).orderBy(by, "html").limit(MOST_PAGES)
    return learn([r["html"] for r in chosen.collect()])


def main_text(html: Column | str, extractor: Extractor) -> Column:
    """The main text of a page; empty for a null or empty page and for one without any.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one.
    """

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([t for part in _small(pages) for t in extractor.texts(part)], pa.string())

    return of(html)


def _small(pages: pa.Array, most: int = 1 << 19) -> Iterator[list[str | None]]:
    """Pages in lists of about so many characters, but at least one page."""
    part, size = [], 0
    for page in pages:
        part.append(page.as_py())
        size += len(part[-1] or "")
        if size > most:
            yield part
            part, size = [], 0
    yield part
