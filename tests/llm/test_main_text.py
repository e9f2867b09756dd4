"""Main text of pages: the parser, the choice of nodes, the trees, and held-out pages."""

from __future__ import annotations

import html
import itertools
import random
import re

import numpy as np
import pytest

from tripmart.llm import boosting, main_text


@pytest.fixture(scope="module")
def pages(spark, sf001) -> list[str]:
    return [r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]


def article(page: str) -> str:
    """The text of a page's article element, taken with patterns."""
    blocks = re.split("<(?:/?p|/?h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1])
    return " ".join(" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks if re.sub("<[^>]*>", "", b).strip())


def test_pages_not_learned_from(pages):
    extractor = main_text.learn(pages[:100])
    assert extractor.texts(pages[100:]) == [article(p) for p in pages[100:]]
    rng = random.Random(1)
    texts = sorted({t for p in pages[100:] for t in main_text.parse(p).texts if t})
    right = total = 0
    for _ in range(100):  # laid out in ways that the pages above don't use
        page, own = main_text._laid_out(rng, texts)
        runs = [t for t in main_text.parse(page).texts if t]
        found = extractor.texts([page])[0]
        right += sum((t in own) == (t in found) for t in runs)
        total += len(runs)
    assert right / total > 0.9


def test_table_with_odd_pages(spark, pages):
    odd = [None, "", "   ", "no markup", "<", "<div" * 1000, "<div>" * 20_000 + "deep", "<script>never closed", "&amp &am &#65; <p>"]
    rows = spark.createDataFrame([(i, h, "x") for i, h in enumerate(odd + pages[:20])], "page_id bigint, html string, text string")
    extractor = main_text.learn_from(rows)
    found = dict(rows.select("page_id", main_text.main_text("html", extractor)).collect())
    assert [found[i] for i in (0, 1, 2, 7)] == [""] * 4
    assert [found[i + len(odd)] for i in range(20)] == [article(p) for p in pages[:20]]
    assert main_text.learn([]).texts([None]) == [""]


def test_parser_fills_in_missing_tags():
    page = main_text.parse("<title>No</title><p>One <b>word<br>and</b>\n&eacute;&am<p>two<ul><li>a<li>b<ul><li>c</ul></ul></p>d<style>p{}</style><!-- e -->")
    assert [t for t in page.texts if t] == ["One word and é&am", "two", "a", "b", "c", "d"]
    depth = lambda i: 0 if i == 0 else 1 + depth(page.parents[i])
    assert [depth(i) for i, t in enumerate(page.texts) if t] == [2, 2, 3, 3, 5, 1]


def test_settled_choice_is_the_likeliest():
    rng = random.Random(2)
    for _ in range(50):
        parents = [0] + [rng.randrange(i) for i in range(1, 9)]
        scores = [rng.gauss(0, 3) for _ in parents]
        page = main_text.Page(parents, [], [], [], [])

        def worth(kept: tuple[bool, ...]) -> float:
            if any(k and not kept[p] for k, p in zip(kept, parents, strict=True)):
                return -np.inf
            dropped = sum(not k and kept[p] for k, p in zip(kept[1:], parents[1:], strict=True))
            return sum(s for s, k in zip(scores, kept, strict=True) if k) - main_text.RELUCTANCE * dropped

        best = max(itertools.product([False, True], repeat=9), key=worth)
        assert main_text.settle(page, scores) == list(best)


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(3)
    x = list(rng.normal(size=(4, 4000)))
    yes = (x[0] > 0) ^ (x[2] > 0.5)
    model = boosting.train([c[:3000] for c in x], yes[:3000])
    assert ((model.scores([c[3000:] for c in x]) > 0) == yes[3000:]).mean() > 0.95
    assert boosting.train(x, np.array([])).scores(x).tolist() == [0.0] * 4000
