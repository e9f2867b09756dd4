"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of bands, each band a few minhashes, are paired: table
(i, j) is keyed by band i of the first and band j of the second.  With b bands
of r minhashes in each collection, 2*b*r minhashes feed b*b tables of 2*r
minhashes, where plain banding would need 2*r*b*b of them.  Tables only propose;
links are confirmed on the full shingle sets.

Steps, each written to the shared work folder:

1. size, set digest and bands of every document; documents with equal sets
   become one class, so copies cost nothing further;
2. classes sorted by the table keys made of bands that they share, in ranges that may cut a bucket; every member is
   paired with the first of its bucket, never all with all;
3. pairs compared on full sets;
4. buckets whose members are not all joined by then may hide links between
   others than the first.  Two linked sets have one of their rarest shingles in
   common, which texts that merely share a passage don't, so only members with
   such a shingle in common are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components, written
from tripmart.llm.words import mix, shingle_hashes, word_hashes

#: Bands in each collection, and minhashes in a band.  A pair of similarity 0.8 shares no table with a probability of 0.0004.
BANDS, BAND_SIZE = 12, 3

def _distinct_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, starts = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(shingles[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _bands(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """The band keys of one collection, a row for each non-empty set."""
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.empty((len(sets), BANDS), dtype=np.uint64)
    factors = mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)
    for i in range(BANDS):
        key = np.full(len(sets), i + 1, dtype=np.uint64)
        for factor in factors[i * BAND_SIZE : (i + 1) * BAND_SIZE]:
            hashed = values * factor
            hashed ^= hashed >> np.uint64(32)
            hashed *= factor
            key = mix(key * np.uint64(3) + np.minimum.reduceat(hashed, starts))
        keys[:, i] = key
    return keys


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(rows.ravel().view(np.int64)))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = _distinct_sets(part["text"], width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                left, right = np.zeros((2, len(sets), BANDS), dtype=np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    left[full] = _bands([sets[i] for i in full], 1)
                    right[full] = _bands([sets[i] for i in full], 2)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], _digests(sets), pa.array(sizes), _lists(left), _lists(right)],
                    names=["id", "digest", "size", "left", "right"],
                )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by band, those with the band of a neighbour; a batch's first and last, whose neighbours may lie outside, always stay."""
    for batch in batches:
        bands = batch["band"].to_numpy()
        same = bands[1:] == bands[:-1]
        stays = np.ones(len(bands), dtype=bool)
        stays[1:-1] = same[1:] | same[:-1]
        yield batch.filter(pa.array(stays))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every member of a bucket with its first, over rows sorted by key and id.

    A range of sorted rows may begin or end inside a bucket: the first members
    of its first and last bucket are also returned alone, to be joined.
    """
    key = first = None

    def ends(key: int, first: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([first]), pa.array([None], pa.int64()), pa.array([key])], names=["a", "b", "key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = (batch[c].to_numpy() for c in ("key", "id"))
        opens = np.flatnonzero(np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]]))
        lead = np.searchsorted(opens, np.arange(len(keys)), side="right") - 1
        leaders = np.where(lead < 0, first if key is not None else 0, ids[opens[lead]] if len(opens) else 0)
        if key is None:
            yield ends(int(keys[0]), int(ids[0]))
        pairs = np.flatnonzero(leaders != ids)
        yield pa.RecordBatch.from_arrays([pa.array(x[pairs]) for x in (leaders, ids, keys)], names=["a", "b", "key"])
        key, first = keys[-1], leaders[-1]
    if key is not None:
        yield ends(int(key), int(first))


def _candidates(classes: DataFrame) -> DataFrame:
    """Rows (a, b, key), a < b: each class b with the first one, a, of every bucket that it is in."""
    # Two classes in one bucket share both of its bands, so bands that only one class has need no table keys.
    bands = classes.select("id", F.posexplode(F.concat("left", "right")).alias("place", "band"))
    shared = bands.repartitionByRange("band", "id").sortWithinPartitions("band").mapInArrow(_shared, bands.schema)
    sides = (("left", F.col("place") < BANDS), ("right", F.col("place") >= BANDS))
    rows = shared.groupBy("id").agg(*(F.collect_list(F.when(own, F.col("band"))).alias(side) for side, own in sides))
    rows = rows.select("id", "right", F.explode("left").alias("l")).select("id", "l", F.explode("right").alias("r"))
    rows = written(rows.select(F.xxhash64("l", "r").alias("key"), "id"), "buckets")
    stars = written(
        rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_stars, "a bigint, b bigint, key bigint"),
        "bucket-pairs",
    )
    ends = stars.where("b is null").select("key", "a").distinct()
    cut = written(ends.groupBy("key").agg(F.min("a").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "cut-buckets")
    whole = stars.where("b is not null").join(cut, "key", "left").select(F.coalesce("first", "a").alias("a"), "b", "key")
    return whole.union(ends.join(cut, "key").where("a <> first").select(F.col("first").alias("a"), F.col("a").alias("b"), "key"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = _distinct_sets(part["text"], width)
                starts = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["id"], _digests(sets), lists], names=["id", "digest", "shingles"])

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    rows = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a"
    )
    sizes = (F.size("x"), F.size("y"))
    alike = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    common = F.when(alike, F.size(F.array_intersect("x", "y"))).otherwise(0)
    return written(rows.where(100 * common >= percent * (sizes[0] + sizes[1] - common)).select("a", "b"), "links")


def _with_component(rows: DataFrame, found: DataFrame, column: str = "id") -> DataFrame:
    return rows.join(found.withColumnRenamed("node", column), column, "left").withColumn("component", F.coalesce("component", column))


def _open_pairs(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a bucket's doubt and a rare shingle: all that may still be linked."""
    rows = members.select("key", F.explode(F.array("a", "b")).alias("id")).distinct()
    rows = written(_with_component(rows, found), "bucket-members")
    doubtful = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = written(rows.join(doubtful, "key").select("id", "component").distinct(), "left")
    rows = sets.join(left, "id").select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    rows = written(rows, "left-shingles")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(written(shared.where("n > 1"), "shared-shingles"), "shingle")
    # A set's shingles that no other has come first, so the others' places follow from their number.
    own = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1
    rare = rows.withColumn("place", place).where((100 * F.col("place") <= (100 - percent) * F.col("size")) & (F.col("low") < F.col("high")))
    rare = written(rare.select("shingle", "id", "component", "size", "place"), "rare-shingles")
    x, y = rare.alias("x"), rare.alias("y")
    most = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = (100 + percent) * most >= percent * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & enough)
    return written(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's shingle set, its component, and whether it stays.

    Returns ``id, n_shingles, component_id, kept``, one row per distinct id.
    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest id reachable over links and the document with that id is kept.
    A text of fewer words is one shingle; a null, empty or blank text has none
    and links with nothing.  A null id is ignored; of rows that repeat an id,
    the one with the smallest set digest counts.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signed = written(
        rows.mapInArrow(_signatures(width), "id bigint, digest binary, size bigint, left array<bigint>, right array<bigint>"), "signatures"
    )
    signed = signed.groupBy("id").agg(F.min(F.struct("digest", "size", "left", "right")).alias("s")).select("id", "s.*")
    classes = written(
        signed.where("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("size", "left", "right"))),
        "classes",
    )
    members = written(_candidates(classes), "bucket-pairs")
    wanted = members.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = rows.join(wanted, "id", "left_semi").mapInArrow(_sets(width), "id bigint, digest binary, shingles array<bigint>")
    sets = written(sets.groupBy("id").agg(F.min(F.struct("digest", "shingles"))["shingles"].alias("shingles")), "shingle-sets")
    links = _linked(written(members.select("a", "b").distinct(), "pairs"), sets, percent)
    links = links.union(_linked(_open_pairs(members, sets, components(links), percent), sets, percent))
    found = components(links)
    class_of = classes.select("digest", F.col("id").alias("class"))
    out = signed.select("id", "digest", "size").join(class_of, "digest", "left").join(found, F.col("class") == F.col("node"), "left")
    component = F.when(F.col("size") > 0, F.coalesce("component", "class")).otherwise(F.col("id"))
    return out.select("id", F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
