"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

from tripmart.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_of_all_words(spark):
    """Words made up of few letters, so that many are near; runs of one letter; very long words."""
    rng = random.Random(4)
    counts = {"".join(rng.choices("abéz", k=rng.randint(6, 9))): int(10 ** rng.uniform(0, 5)) for _ in range(1500)}
    counts |= {"a" * 50: 7, "a" * 51: 70, "a" * 50 + "b": 70, "b" * 20_000: 3, "b" * 19_999: 30, "aaaaaaaa": 9, "aaaaaaa": 90, "漢字漢字漢字漢": 5, "漢字漢字漢字字": 50, "ending": 10**9}
    rows = [(w, n) for w, n in counts.items() if n > 1] + [("abababab", 1), ("abababab", 1), (None, 5)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint").repartition(5)).collect()
    totals = {w: sum(n for x, n in rows if x == w) for w, _ in rows if w and len(w) >= 7}
    neighbours = {w: [v for v in totals if v != w and near(w, v)] for w in totals}
    forms = {}
    for w, others in neighbours.items():
        best = min(others, key=lambda v: (-totals[v], v), default=None)
        forms[w] = best if best and totals[best] >= 10 * totals[w] else None

    def root(w: str) -> str:
        while forms[w]:
            w = forms[w]
        return w

    assert any(forms[forms[w]] for w in forms if forms[w])
    assert {tuple(r) for r in found} == {(w, forms[w], root(w), n, len(neighbours[w]), totals.get(forms[w])) for w, n in totals.items()}
    assert len(found) == len(totals)


def test_counting_words(spark):
    texts = ["Letters LETTERS letters-letter", None, "", "übergangs ÜBERGANGS 漢字漢字漢字漢 abc1234567", "x" * 100_000]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert dict(map(tuple, found)) == {"letters": 3, "übergangs": 1, "Übergangs": 1, "x" * 100_000: 1}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
