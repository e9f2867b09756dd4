"""Surrogate keys that do not depend on partitioning or evaluation order.

A global ``row_number()`` needs one task to see every row.  Instead rows are
spread over a bounded number of buckets, numbered inside each bucket in a
total order, and shifted by the row count of all earlier buckets.  Only the
per-bucket counts (one row per bucket) travel through a single task.  With hash
buckets they are broadcast back, bounded by the bucket count, not the data.

Two ways to bucket:

* by hash of the ordering columns (default): even spread; keys are unique and
  stable but not in column order;
* by a column that rises with the ordering (``bucket_by``): keys follow the
  ordering exactly, i.e. they equal ``row_number() OVER (ORDER BY order_cols)``.
  Use it only where one bucket value holds few rows, as in a dimension.

Rows that repeat exactly are collapsed first and given a block of consecutive
keys, so a trip copied millions of times is one row during numbering; its
block is split into chunks that are expanded in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bucket count is part of how keys are defined: with the same rows and
# the same count, every row gets the same key whatever the partitioning.  It
# also bounds the per-bucket offsets table that is broadcast (one row each).
KEY_BUCKETS = 1 << 16

_CHUNK = 1 << 16


def _ordering(cols: list[str]) -> list[Column]:
    return [F.col(f"`{c}`").asc_nulls_first() for c in cols]


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_cols: list[str] | None = None,
    start: int | Column = 1,
    rows_distinct: bool = False,
    bucket_by: Column | None = None,
    buckets: int | None = None,
    few_buckets: bool = False,
) -> DataFrame:
    """Add a unique BIGINT ``key`` column, numbering from ``start``, as the first column.

    ``order_cols`` (default: all columns) must order the rows totally up to
    exact repeats.  Keys are consecutive and do not depend on partitioning.
    ``start`` may be a literal or a one-row scalar column such as a previous
    maximum plus one.  Set ``rows_distinct`` when no two rows are equal on
    ``order_cols`` to skip collapsing repeats, and ``few_buckets`` when
    ``bucket_by`` has few values, such as days, so that their offsets are
    broadcast and the numbered rows stay where they are.
    """
    cols = list(order_cols or df.columns)
    n_buckets = buckets or KEY_BUCKETS
    bucket = bucket_by if bucket_by is not None else F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(n_buckets))

    if rows_distinct:
        rows = df.withColumn("_bucket", bucket).withColumn("_copies", F.lit(1).cast("long"))
    else:
        rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        rows = rows.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy("_bucket").orderBy(*_ordering(cols)).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_upto", F.sum("_copies").over(in_bucket))

    sizes = rows.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    # One row per bucket, so a single-task running sum is safe.
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_bucket").alias("_of_bucket"), F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset")
    )
    if bucket_by is None or few_buckets:
        offsets = F.broadcast(offsets)  # one row for each bucket
    first = F.lit(start) if not isinstance(start, Column) else start
    # Null-safe: a bucket column may be NULL, and those rows are numbered like any other bucket.
    keyed = (
        rows.join(offsets, F.col("_bucket").eqNullSafe(F.col("_of_bucket")))
        .drop("_of_bucket")
        .withColumn("_first", (first.cast("long") + F.col("_offset") + F.col("_upto") - F.col("_copies")))
    )

    if rows_distinct:
        out = keyed.withColumn(key, F.col("_first"))
    else:
        # Blocks are cut into chunks that are dealt over tasks before they expand.
        last_chunk = F.floor((F.col("_copies") - 1) / _CHUNK).cast("long")
        chunks = keyed.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))).repartition("_first", "_chunk")
        low = F.col("_chunk") * _CHUNK
        copies = F.sequence(low, F.least(F.col("_copies"), low + _CHUNK) - 1)
        out = chunks.withColumn("_i", F.explode(copies)).withColumn(key, F.col("_first") + F.col("_i"))
    return out.select(F.col(key), *[F.col(f"`{c}`") for c in df.columns])


def append_keys(df: DataFrame, key: str, start: int | Column = 1) -> DataFrame:
    """Add unique BIGINT keys from ``start`` to rows read straight from stored files.

    For rows being appended, where only uniqueness and growth matter: the key
    is ``start`` plus the row's position id within its input split, so no data
    moves.  Call it directly on a scan of written files, before any shuffle;
    a retried task re-reads the same split and gets the same keys.  Keys have
    gaps between splits.
    """
    first = F.lit(start) if not isinstance(start, Column) else start
    return df.select((first.cast("long") + F.monotonically_increasing_id()).alias(key), "*")
