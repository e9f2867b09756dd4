"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import written


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node of a batch to the smallest node it reaches there; a batch at a time bounds the memory."""
    for batch in batches:
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("a", "b")]
        nodes, ends = np.unique(np.concatenate(columns), return_inverse=True)
        parent = list(range(len(nodes)))

        def root(x: int, parent: list[int] = parent) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        half = batch.num_rows
        for x, y in zip(ends[:half].tolist(), ends[half:].tolist(), strict=True):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        roots = np.array([root(x) for x in range(len(nodes))], dtype=np.int64)
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[x], batch.schema.types[0]) for x in (linked, roots[linked])], names=["a", "b"])


def _to_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """One star step over (node, other) pairs: hang others on the smallest node around."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if keep_larger_only:
        links = links.where("b > a")
    return links.join(least, "a").select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    ``links`` has two columns of numbers or of strings, taken in any direction;
    rows with a null or a node linked to itself are ignored, and nodes without
    other links do not appear in the result ``node, component``.  Alternates the large-star and
    small-star steps until the table no longer changes, which takes about as
    many rounds as the logarithm of the longest path.  The smallest neighbour is
    pre-aggregated in each task, and a node with very many links is split by the
    skewed-join handling of adaptive execution.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    trees = written(links.mapInArrow(_forest, links.schema).distinct(), "links")
    state = None
    while True:
        both = trees.union(trees.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_larger_only=True).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large.where("a > b"), keep_larger_only=False)
        trees = written(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "links"
        )
        now = trees.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return trees.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                trees.select("b", "b").distinct()
            )
        state = now
