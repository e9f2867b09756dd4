"""Vectors of nearly the same direction, by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) = epsilon
apart, and projecting them on principal axes brings none further apart.  The
vectors are sorted by their epsilon-wide grid cells on the leading axes and cut
into blocks, one file each, and these into intervals.  Starting from the interval
that holds all of them, pairs of intervals are split into pairs of their parts, and
pairs whose bounding boxes are more than epsilon apart are dropped; only what is
left is compared.

The tasks that compare blocks read them from the shared work folder, where every
vector is stored once: sending them along with each pair would need disk in
proportion to the square of their number.  Files are opened with ``pyarrow.fs``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import components, written

#: Vectors in the smallest interval.
INTERVAL = 1024

#: Leading axes that order the vectors, and axes on which intervals have bounding boxes.
GRID_AXES, BOX_AXES = 6, 16

#: Components in a block, whose number of vectors follows from their length but is that of an interval at least.
BLOCK = 2**19

#: Parts that a run of blocks is split into, as bits.
PART_BITS = 6

#: Most tasks that compare blocks.
TASKS = 2000


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of components of all unit vectors in a partition."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch["vector"])
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            total = x.T @ x + (0 if total is None else total)
    if total is not None:
        i, j = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])


def _principal_axes(classes: DataFrame, dimensions: int) -> np.ndarray:
    """The leading eigenvectors of the second moments of all unit vectors, as columns."""
    sums = classes.select("vector").mapInArrow(_moments, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    moments = np.zeros((dimensions, dimensions))
    for i, j, v in sums.collect():  # dimensions squared, whatever the number of vectors
        moments[i, j] = v
    return np.linalg.eigh(moments)[1][:, ::-1][:, :BOX_AXES]


def _cells(axes: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                cells = np.floor((x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes[:, :GRID_AXES] / epsilon).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "cell"])

    return run


def _intervals(axes: np.ndarray):
    """Cut the sorted vectors of a partition, a block, into intervals, each one row with its bounding box."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held = TaskContext.get().partitionId(), []
        one = lambda values, kind: pa.array([values], kind)

        def interval(rows: pa.Table) -> pa.RecordBatch:
            vectors = rows["vector"].combine_chunks()
            x = _matrix(vectors)
            box = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes
            return pa.RecordBatch.from_arrays(
                [
                    one(block, pa.int64()),
                    one(box.min(0), pa.list_(pa.float64())),
                    one(box.max(0), pa.list_(pa.float64())),
                    one(rows["id"].to_numpy().astype(np.int64).tobytes(), pa.binary()),
                    one(rows["copies"].to_numpy().astype(np.int64).tobytes(), pa.binary()),
                    one(vectors.flatten().to_numpy().tobytes(), pa.binary()),
                ],
                names=["block", "low", "high", "ids", "copies", "vectors"],
            )

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= INTERVAL:
                rows = pa.Table.from_batches(held)
                yield interval(rows.slice(0, INTERVAL))
                held = rows.slice(INTERVAL).to_batches()
        if sum(b.num_rows for b in held):
            yield interval(pa.Table.from_batches(held))

    return run


def _close_pairs(intervals: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (x, y), x <= y, whose boxes are at most epsilon apart, found from the whole down to the parts."""
    boxes = intervals.select("block", "low", "high")
    top = boxes.agg(F.max("block")).first()[0]
    levels = max(1, math.ceil(top.bit_length() / PART_BITS))
    pairs = None
    for level in range(levels - 1, -1, -1):
        part = F.shiftright("block", PART_BITS * level)
        parts = boxes.groupBy(part.alias("part")).agg(
            *(F.min(F.get("low", F.lit(k))).alias(f"low{k}") for k in range(BOX_AXES)), *(F.max(F.get("high", F.lit(k))).alias(f"high{k}") for k in range(BOX_AXES))
        )
        x, y = (parts.select(F.shiftright("part", PART_BITS).alias(f"{s}_of"), *(F.col(c).alias(f"{s}_{c}") for c in parts.columns)) for s in "xy")
        if pairs is None:
            pairs = x.join(y, F.col("x_of") == F.col("y_of"))  # the parts of the one interval that holds all
        else:
            pairs = pairs.join(x, F.col("x") == F.col("x_of")).join(y, F.col("y") == F.col("y_of"))
        gaps = (F.greatest(F.lit(0.0), F.col(f"x_low{k}") - F.col(f"y_high{k}"), F.col(f"y_low{k}") - F.col(f"x_high{k}")) for k in range(BOX_AXES))
        apart = sum((F.coalesce(gap, F.lit(0.0)) ** 2 for gap in gaps), F.lit(0.0))
        pairs = pairs.where((F.col("x_part") <= F.col("y_part")) & (apart <= epsilon**2 + 1e-9)).select(
            F.col("x_part").alias("x"), F.col("y_part").alias("y")
        )
    return pairs


def _least_reached(linked: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows x and columns y of a table of links, the smallest id that each reaches in it."""
    most = np.iinfo(np.int64).max
    while True:
        new_y = np.minimum(y, np.where(linked, x[:, None], most).min(0))
        new_x = np.minimum(x, np.where(linked, new_y[None, :], most).min(1))
        if (new_x == x).all() and (new_y == y).all():
            return x, y
        x, y = new_x, new_y


class _Interval:
    """Vectors with their unit vectors in single precision, their links so far and the smallest id known to be reached by each."""

    def __init__(self, row: dict, kind: type) -> None:
        self.low, self.high = np.array(row["low"]), np.array(row["high"])
        self.ids, self.copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], kind).reshape(len(self.ids), -1)
        x = self.vectors.astype(np.float64)
        self.norms = np.linalg.norm(x, axis=1)
        self.units = (x / self.norms[:, None]).astype(np.float32)
        self.links, self.least = np.zeros(len(self.ids), np.int64), self.ids.copy()


def _read_block(paths: list[str], kind: type) -> list[_Interval]:
    found = []
    for uri in paths:
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as file:
            found += [_Interval(row, kind) for row in pq.ParquetFile(file).read().to_pylist()]
    return found


def _link(x: _Interval, y: _Interval, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count the links between two intervals; yields pairs of ids that these links newly connect."""
    # Single precision finds what may be linked: its error is below this margin.  Double precision decides.
    margin = (x.units.shape[1] + 8) * 2.0**-23
    near = x.units @ y.units.T >= np.float32(min_cosine - margin)
    if x is y:
        np.fill_diagonal(near, False)
    i, j = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(i):
        return
    u, v = x.vectors[i].astype(np.float64), y.vectors[j].astype(np.float64)
    linked = u @ v.T >= min_cosine * x.norms[i][:, None] * y.norms[j][None, :]
    if x is y:
        linked &= i[:, None] != j[None, :]
    x.links[i] += linked @ y.copies[j]
    if x is not y:
        y.links[j] += x.copies[i] @ linked
    before = x.least[i], y.least[j]
    for side, k, old, new in zip((x, y), (i, j), before, _least_reached(linked, *before), strict=True):
        changed = new < old
        if changed.any():
            side.least[k] = np.minimum(side.least[k], new)
            yield old[changed], new[changed]


def _compare(min_cosine: float, epsilon: float, kind: type):
    """Links of the vectors in pairs of blocks: how many each has there, and pairs of ids that connect all that are linked."""

    def rows(ids: np.ndarray, links: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(least)], names=["id", "links", "least"])

    def counted(block: list[_Interval]) -> Iterator[pa.RecordBatch]:
        for part in block:
            k = np.flatnonzero(part.links)
            if len(k):
                yield rows(part.ids[k], part.links[k], part.ids[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, x = None, []
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            if pair["x"] != at:  # pairs come sorted by x
                yield from counted(x)
                at, x = pair["x"], _read_block(pair["x_files"], kind)
            same = pair["x"] == pair["y"]
            y = x if same else _read_block(pair["y_files"], kind)
            for n, a in enumerate(x):
                for b in y[n:] if same else y:
                    gaps = np.maximum(0, np.maximum(a.low - b.high, b.low - a.high))
                    if gaps @ gaps <= epsilon**2 + 1e-9:
                        for old, new in _link(a, b, min_cosine):
                            old, new = np.unique(np.stack([old, new]), axis=1)
                            yield rows(old, np.zeros(len(old), np.int64), new)
            if not same:
                yield from counted(y)
        yield from counted(x)

    return run


LINKS = "id bigint, links bigint, least bigint"


def _links(classes: DataFrame, size: int, n: int, min_cosine: float) -> DataFrame:
    """How often each of n vectors is linked with those of the blocks compared, and ids that it is connected to: several rows for a vector."""
    axes, epsilon = _principal_axes(classes, size), math.sqrt(max(0.0, 2 - 2 * min_cosine))
    vector = classes.schema["vector"].dataType
    kinds = f"vector {vector.simpleString()}, id bigint, copies bigint"
    cells = classes.select("vector", "id", "copies").mapInArrow(_cells(axes, max(epsilon, 1e-6)), f"{kinds}, cell array<int>")
    blocks = math.ceil(n / max(INTERVAL, BLOCK // size))
    intervals = cells.repartitionByRange(blocks, "cell", "id").sortWithinPartitions("cell", "id").mapInArrow(
        _intervals(axes), "block bigint, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
    )
    intervals = written(intervals, "intervals")
    pairs = written(_close_pairs(intervals, epsilon), "block-pairs")
    files = intervals.select("block", F.input_file_name().alias("file")).groupBy("block").agg(F.collect_set("file").alias("files"))
    x, y = (files.select(F.col("block").alias(s), F.col("files").alias(f"{s}_files")) for s in "xy")
    tasks = min(TASKS, pairs.count())
    pairs = pairs.join(x, "x").join(y, "y").repartitionByRange(tasks, "x", "y").sortWithinPartitions("x", "y")
    kind = np.float32 if isinstance(vector.elementType, T.FloatType) else np.float64
    return written(pairs.mapInArrow(_compare(min_cosine, epsilon, kind), LINKS), "vector-links")


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", min_cosine: float = 0.95) -> DataFrame:
    """How many other vectors each is linked to, its component, and whether it stays.

    Returns ``id, n_links, component_id, kept``, one row per input row with an
    id.  Two vectors are linked when their cosine in double precision is at
    least ``min_cosine`` (above 0); ``component_id`` is the smallest id reachable over
    links.  A vector that is null, empty, all zero or holds a null or non-finite
    component links with nothing.  Only vectors of equal length are compared.
    Equal vectors are compared once and count as often as they occur.  Other
    columns are not read.
    """
    given = vectors.schema[vector_column].dataType
    kind = "float" if isinstance(given, T.ArrayType) and isinstance(given.elementType, T.FloatType) else "double"
    vector = F.transform(F.col(vector_column).cast(f"array<{kind}>"), lambda v: v + F.lit(0.0).cast(kind))  # no negative zeros
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")).where("id is not null")
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256)).alias("digest")  # shorter to send than the vector
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = written(classes, "vector-classes")
    found = classes.sparkSession.createDataFrame([], LINKS)
    for size, n in classes.groupBy(F.size("vector")).count().orderBy(F.desc("count")).collect():  # a row for each length
        if n > 1:
            found = found.union(_links(classes.where(F.size("vector") == size), size, n, min_cosine))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.select("id", "copies", digest).join(links, "id", "left")
    of_class = of_class.join(components(found.select("id", "least")), F.col("id") == F.col("node"), "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.where(usable).select("id", digest).join(of_class, "digest")
    linked = linked.select("id", "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    return linked.union(rows.where(~usable).select("id", F.lit(0).cast("bigint"), "id", F.lit(True)))
