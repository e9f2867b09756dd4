"""Fingerprints of texts: the smallest hashes of their word shingles.

The k smallest distinct hashes of a set are a uniform sample of it, and the
sample of a union follows from the samples of its parts.  A fingerprint is
their base64 text, so it can be stored, compared for equality and merged without the
texts.  One with fewer than k hashes holds the whole set, and estimates from
two such are exact; otherwise their standard error is about 0.5 / sqrt(k).
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import shingle_hashes, word_hashes

#: Hashes in a fingerprint.
SIZE = 128


def _encoded(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def _decoded(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), dtype=">u8").astype(np.uint64)


def fingerprints_of(texts: pa.Array, width: int = 5) -> list[str]:
    """The fingerprints of an array of texts, for use within a task; see ``fingerprint``."""
    out = []
    for at in range(0, len(texts), 256):
        hashes, starts = shingle_hashes(*word_hashes(texts.slice(at, 256)), width)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            row = hashes[a:b]
            if b - a > 4 * SIZE:  # most hashes are too large to matter; repeats may leave too few of the others
                low = np.unique(row[row <= np.partition(row, 2 * SIZE)[2 * SIZE]])
                row = low if len(low) >= SIZE else row
            out.append(_encoded(np.unique(row)[:SIZE]))
    return out


def fingerprint(text: Column | str, width: int = 5) -> Column:
    """The fingerprint of a text's distinct shingles of ``width`` words, letter case of A-Z aside.

    A text with fewer words is one shingle; a null, empty or blank text has an
    empty fingerprint.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints_of(texts, width), pa.string())

    return of(text)


def _estimate(measure) -> "Column":
    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(_decoded(x), _decoded(y)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    return of


def _resemblance(a: np.ndarray, b: np.ndarray) -> float:
    union = np.union1d(a, b)
    if len(a) >= SIZE or len(b) >= SIZE:
        union = union[:SIZE]
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union).sum() / len(union)) if len(union) else 1.0


def _containment(a: np.ndarray, b: np.ndarray) -> float:
    both = a[a <= b[-1]] if len(b) >= SIZE else a
    return float(np.isin(both, b).mean()) if len(both) else float(not len(a))


def _count(a: np.ndarray) -> int:
    return len(a) if len(a) < SIZE else round((SIZE - 1) / (float(a[-1]) / 2.0**64))


def resemblance_of(a: str | None, b: str | None) -> float:
    """The resemblance of two fingerprints, for use within a task."""
    return _resemblance(_decoded(a), _decoded(b))


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated size of the intersection of two shingle sets over that of their union; 1 for two empty ones."""
    return _estimate(_resemblance)(a, b)


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the first set's shingles that the second has: 1 for an empty first set, 0 if its sample has no hash in the second one's range."""
    return _estimate(_containment)(a, b)


def distinct_shingles(fingerprint: Column | str) -> Column:
    """Estimated number of distinct shingles."""

    @F.arrow_udf("bigint")
    def of(a: pa.Array) -> pa.Array:
        return pa.array([_count(_decoded(x)) for x in a.to_pylist()], pa.int64())

    return of(fingerprint)


def merge_fingerprints(df: DataFrame, fingerprint_column: str, *keys: str) -> DataFrame:
    """One fingerprint for all texts of each key: ``keys..., fingerprint``.

    Each task keeps the smallest hashes of a key before anything is shuffled, so
    a key with most of the rows costs one fingerprint for each task.  Null keys
    form a group; null fingerprints count as empty.
    """

    @F.arrow_udf("array<string>")
    def hashes(a: pa.Array) -> pa.Array:
        return pa.array([[f"{h:016x}" for h in _decoded(x).tolist()] for x in a.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("string")
    def joined(a: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(bytes.fromhex("".join(x))).decode() for x in a.to_pylist()], pa.string())

    by = [F.col(k) for k in keys]
    rows = df.select(*by, F.explode_outer(hashes(fingerprint_column)).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last()))
    kept = rows.withColumn("rank", rank).where(F.col("rank") <= SIZE)
    return kept.groupBy(*by).agg(joined(F.sort_array(F.collect_list("hash"))).alias("fingerprint"))
