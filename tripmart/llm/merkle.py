"""A Merkle manifest: one digest for a whole table, and for every row the proof that it belongs to it.

Every group of rows has a binary tree over its rows in order, and the groups'
roots have one over them.  A row's proof lists the siblings on its way to the
root, so a single row can be checked against the root without the others.

The trees are computed by time-forward processing.  A node's label is its
level and place, so children come before parents.  Nodes send their digests to
the labels of their parents through a priority queue ordered by label, and a
node is computed when its label is the smallest left.  The queue is external:
messages within a block of ``2 ** LEVELS`` nodes stay in one task, those to
higher levels are written as a table and dealt by label to the next sweep.
The sweeps are then run in reverse, from the root to the rows, and each node
sends the end of the proof to its children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import written

#: Levels of a tree that one task computes at a time, over so many nodes: 2 ** LEVELS.
LEVELS = 10


def row_digest(*columns: Column | str) -> Column:
    """SHA-256, as lower-case hex, of a row's values: each its UTF-8 byte count, a colon and itself, or - if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof."""
    other = lambda step: F.substring(step, 2, 64)
    step = lambda own, s: F.sha2(F.when(s.startswith("<"), F.concat(other(s), own)).otherwise(F.concat(own, other(s))), 256)
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, step)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of a proof's siblings, from the row to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), ""), 256)


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with their place ``at``, from 0, in the given order; it must leave no ties.

    Sorted ranges are counted where they lie, so only one count for each range reaches the driver.
    """
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    found = written(found, "ordered")
    part = F.shiftright("at", 33)
    sizes = sorted(found.groupBy(part.alias("part")).count().collect())
    offsets, before = [], 0
    for number, size in sizes:
        offsets.append((number, before - (number << 33)))
        before += size
    shifts = rows.sparkSession.createDataFrame(offsets, "part bigint, shift bigint")
    return found.join(F.broadcast(shifts), part == F.col("part")).withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _forward(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digests of all nodes, by label, over a block's lowest ones."""
    queue = [(0, i, 0, digest) for i, digest in enumerate(digests)]
    nodes: dict[tuple[int, int], str] = {}
    while queue:
        level, i, _, own = heappop(queue)
        if level:
            while queue and queue[0][:2] == (level, i):
                own += heappop(queue)[3]
            own = hashlib.sha256(own.encode()).hexdigest()
        nodes[level, i] = own
        if level < levels:
            heappush(queue, (level + 1, i // 2, i, own))
    return nodes


def _backward(nodes: dict[tuple[int, int], str], levels: int, end: list[str]) -> Iterator[list[str]]:
    """The proofs of a block's lowest nodes, in order: each sibling with its side, then the proof of the block's top."""
    queue = [(-levels, 0, end)]
    while queue:
        level, i, proof = heappop(queue)
        if not level:
            yield proof
            continue
        for child in (2 * i, 2 * i + 1):
            if (-level - 1, child) in nodes:
                sibling = nodes.get((-level - 1, child ^ 1))
                side = "<" if child % 2 else ">"
                heappush(queue, (level + 1, child, [side + sibling if sibling else "", *proof]))


def _top(block: pa.Table) -> pa.Table:
    block, levels = block.sort_by("at"), block["levels"][0].as_py()
    top = _forward(block["digest"].to_pylist(), levels)[levels, 0]
    n, at = -(-block["n"][0].as_py() >> levels), block["at"][0].as_py() >> levels
    return pa.table({"tree": block["tree"][:1], "n": [n], "at": [at], "digest": [top]})


def _proven(block: pa.Table, tops: pa.Table) -> pa.Table:
    block, levels = block.sort_by("at"), block["levels"][0].as_py()
    nodes = _forward(block["digest"].to_pylist(), levels)
    proofs = pa.array(_backward(nodes, levels, tops["proof"][0].as_py()), pa.list_(pa.string()))
    return block.drop_columns("levels").append_column("proof", proofs).append_column("subroot", pa.array([tops["subroot"][0].as_py()] * len(block), pa.string()))


def _in_blocks(nodes: DataFrame, levels: int):
    """Nodes grouped with those that share their top: so many levels higher, or their tree's root."""
    whole = F.col("n") <= 1 << levels
    height = F.when(F.col("n") == 1, 0).when(whole, F.length(F.bin(F.col("n") - 1))).otherwise(levels)
    return nodes.withColumn("levels", height).groupBy("tree", F.when(whole, 0).otherwise(F.shiftright("at", levels)).alias("block"))


NODE = "tree bigint, n bigint, at bigint, digest string"


def _sweeps(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes (tree, n, at, digest) of each sweep, the last of which has one node for each tree."""
    sweeps = [nodes]
    while not sweeps[-1].where("n > 1").isEmpty():
        found = _in_blocks(sweeps[-1].select("tree", "n", "at", "digest"), levels).applyInArrow(_top, NODE)
        sweeps.append(written(found, "tops"))
    return sweeps


def _delivered(sweeps: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first sweep with their proofs, from those of the last one's (tree, at, proof, subroot)."""
    for k in range(len(sweeps) - 2, -1, -1):
        nodes = sweeps[k]
        schema = nodes.schema.simpleString()[7:-1] + ",proof:array<string>,subroot:string"
        proofs = _in_blocks(nodes, levels).cogroup(proofs.groupBy("tree", F.col("at").alias("block"))).applyInArrow(_proven, schema)
        proofs = written(proofs, "proofs") if k else proofs
    return proofs


def with_proofs(rows: DataFrame, digest: str, group: str, *order: str, levels: int = LEVELS) -> DataFrame:
    """Every row with ``subroot``, the root of its group's tree, ``root``, that of all groups, and its ``proof``.

    Leaves are the values of ``digest``; a group's rows are taken in ascending
    ``order``, and groups in that of their name, as bytes, null first.  Rows that
    tie are taken by digest.  While a tree has more than one node left, every two
    consecutive ones, or a single last one, become the SHA-256 of their digests
    as hex text; a lone leaf is its own root.  A proof has a step for each level:
    ``<`` or ``>``, the side that the sibling is on, and its digest, or an empty
    text for a node without one.  A task computes ``levels`` levels at a time.  All columns of ``rows`` are returned; the three
    new names replace any equal ones.  An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.col(digest).alias("digest"),
        F.col(group).cast("string").alias("name"),
        F.struct(*order).alias("key"),
        F.monotonically_increasing_id().alias("tie"),
    )
    # Written first: the ranges are found by a pass of their own.
    ordered = written(packed, "leaves")
    ordered = _numbered(ordered, F.asc_nulls_first("name"), F.asc_nulls_first("key"), F.asc("digest"), F.asc("tie"))
    groups = written(ordered.groupBy("name").agg(F.min("at").alias("tree"), F.count("*").alias("n")), "groups")
    leaves = ordered.join(groups.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
    leaves = written(leaves.select("tree", "n", (F.col("at") - F.col("tree")).alias("at"), "digest", "row"), "leaves")
    sweeps = _sweeps(leaves, levels)

    # The groups' roots are the leaves of the last tree: a group's tree is named by the place of its first row, which has their order.
    subroots = _numbered(sweeps[-1].select(F.col("tree").alias("group"), "digest"), F.asc("group"))
    subroots = written(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(groups.count()).cast("bigint").alias("n"), "at", "digest", "group"), "subroots")
    upper = _sweeps(subroots, levels)
    top = upper[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    none = F.array().cast("array<string>")
    proofs = upper[-1].select(*(["group"] if len(upper) == 1 else []), "tree", "at", none.alias("proof"), F.lit(None).cast("string").alias("subroot"), "digest")
    proofs = _delivered(upper, proofs, levels).select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof", F.col("digest").alias("subroot"))
    proofs = written(proofs, "group-proofs")
    if len(sweeps) == 1:  # only groups of one row
        found = leaves.join(proofs.drop("at"), "tree")
    else:
        found = _delivered(sweeps, proofs, levels)
    return found.select(*(F.col("row")[c].alias(c) for c in kept), "subroot", root.alias("root"), "proof")
