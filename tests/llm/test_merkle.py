"""The Merkle manifest against a plain version that holds whole trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripmart.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for every leaf, its siblings from the bottom up."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(at):
            siblings[i] += [level[place ^ 1]] if place ^ 1 < len(level) else []
        level = [sha("".join(level[k : k + 2])) for k in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], siblings


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_of_all_rows(spark, levels):
    """Groups of one row, of full blocks and of many levels; null and equal ids; values with the names of added columns."""
    groups = {None: 3, "": 1, "a": 64, "b": 37, "é": 5, "z": 17, "c": 1}
    rows = [(i * 7 % 101 if i else None, g, f"text {g} {i}" if i % 5 else None, "x") for g, n in groups.items() for i in range(n)]
    rows.append((3, "b", "another text with an id seen before", "x"))
    docs = spark.createDataFrame(rows, "id int, lang string, text string, root string").repartition(4)
    docs = docs.withColumn("leaf", merkle.row_digest("id", "lang", "text"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves: dict[str | None, list[tuple]] = {}
    for i, lang, text, _ in rows:
        leaves.setdefault(lang, []).append((i is not None, i, sha(part(i) + part(lang) + part(text))))
    trees = {g: tree([x[2] for x in sorted(leaves[g])]) for g in sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))}
    root, upper = tree([r for r, _ in trees.values()])
    expected = sorted(
        (leaf, subroot, root, sha("".join(own + above)))
        for (g, (subroot, siblings)), above in zip(trees.items(), upper, strict=True)
        for (_, _, leaf), own in zip(sorted(leaves[g]), siblings, strict=True)
    )
    proven = merkle.with_proofs(docs, "leaf", "lang", "id", levels=levels)
    assert proven.columns == ["id", "lang", "text", "leaf", "subroot", "root", "proof"]
    found = proven.select("leaf", "subroot", "root", merkle.proof_digest("proof"), merkle.folded("leaf", "proof").alias("again")).collect()
    assert sorted(tuple(r[:4]) for r in found) == expected
    assert {r["again"] for r in found} == {root}
    forged = proven.select(merkle.folded(F.sha2("leaf", 256), "proof").alias("r")).distinct().collect()
    assert root not in {r["r"] for r in forged}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a" * 64)], "id int, leaf string").withColumn("lang", F.lit(None).cast("string"))
    row = merkle.with_proofs(one, "leaf", "lang", "id").first()
    assert (row["subroot"], row["root"], row["proof"]) == ("a" * 64, "a" * 64, [])
    assert merkle.with_proofs(one.limit(0), "leaf", "lang", "id").count() == 0
    same = merkle.with_proofs(one.union(one).union(one), "leaf", "lang", "id").select(merkle.folded("leaf", "proof").alias("r"), "root").distinct()
    assert [r["r"] == r["root"] for r in same.collect()] == [True]
