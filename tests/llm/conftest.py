"""The session and folders of the other tests serve these, too."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Texts made up for the tests: odd, empty, very long, repeated and nearly equal ones.
def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lnrst')}{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "a b", "x" * 30_000, "éß 漢字 😀   don't  stop\n\n"]
    for n in (30, 60, 200, 3000):
        base = [rng.choice(words) for _ in range(n)]
        texts.append(" ".join(base))
        texts.append(" ".join(base))
        texts.append(" ".join(base[: n - max(1, n // 40)] + ["Changed"]))
        texts.append(" ".join(base[: n // 2] + [rng.choice(words) for _ in range(n // 2)]))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with further columns, named as the operators name their own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component string, size int").repartition(3).cache()
