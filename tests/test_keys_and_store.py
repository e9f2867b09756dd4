from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators.keys import append_keys, assign_surrogate_keys
from tripmart.sources.store import TableStore


def test_keys_are_consecutive_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("a"), (F.col("id") * 7 % 1009).alias("b")).distinct()
    one = assign_surrogate_keys(df.repartition(1), "k", ["a", "b"], rows_distinct=True)
    many = assign_surrogate_keys(df.repartition(13), "k", ["a", "b"], rows_distinct=True, buckets=5)
    left = {(r.a, r.b): r.k for r in one.collect()}
    right = {(r.a, r.b): r.k for r in many.collect()}
    assert sorted(left.values()) == list(range(1, len(left) + 1))
    assert sorted(right.values()) == list(range(1, len(right) + 1))
    again = {(r.a, r.b): r.k for r in assign_surrogate_keys(df.repartition(7), "k", ["a", "b"], rows_distinct=True).collect()}
    assert again == left


def test_ordered_keys_follow_the_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (10,)], "c int")
    out = assign_surrogate_keys(df, "k", ["c"], start=5, rows_distinct=True, bucket_by=F.col("c"))
    assert sorted((r.c, r.k) for r in out.collect()) == [(1, 5), (2, 6), (3, 7), (10, 8)]


def test_repeated_rows_each_get_a_key(spark):
    rows = [(1, "x")] * 5 + [(2, None)] * 3 + [(3, "y")]
    df = spark.createDataFrame(rows, "a int, b string")
    out = assign_surrogate_keys(df, "k")
    keys = [r.k for r in out.collect()]
    assert sorted(keys) == list(range(1, 10))
    assert sorted((r.a, r.b) for r in out.collect()) == sorted(rows, key=lambda t: (t[0], t[1] or ""))


def test_append_keys_unique_from_start(spark, store):
    written = store.replace("t", spark.range(0, 1000).repartition(4))
    keyed = append_keys(written, "k", 100)
    keys = [r.k for r in keyed.collect()]
    assert len(set(keys)) == 1000 and min(keys) >= 100
    assert sorted(keys) == sorted(r.k for r in append_keys(store.table("t"), "k", 100).collect())


def test_store_replaces_whole_and_keeps_old_version_until_commit(spark, store):
    store.replace("t", spark.range(3))
    assert store.table("t").count() == 3
    with pytest.raises(Exception):
        store.replace("t", spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).alias("id")))
    assert TableStore(spark, store.root).table("t").count() == 3
    store.replace("t", spark.range(7))
    assert TableStore(spark, store.root).table("t").count() == 7


def test_store_batches_count_only_when_complete(spark, store):
    store.put_batch("raw", "a", spark.range(2))
    store.mark_complete("a")
    store.put_batch("raw", "b", spark.range(5))
    assert store.table("raw").count() == 2
    store.put_batch("raw", "b", spark.range(3))
    store.mark_complete("b")
    fresh = TableStore(spark, store.root)
    assert fresh.table("raw").count() == 5
    assert fresh.completed_batches() == ["a", "b"]


def test_reload_keeps_declared_types_and_fails_whole(spark, store):
    from tripmart.schemas import DECLARED_DIMENSIONS

    declared = DECLARED_DIMENSIONS["dim_vendor"]
    refill = spark.createDataFrame([("Verifone", 2, 1)], "vendor_name string, vendorid long, vendor_key int")
    out = store.reload("dim_vendor", declared, refill)
    assert out.dtypes == [("vendor_key", "bigint"), ("vendorid", "int"), ("vendor_name", "string")]
    assert [tuple(r) for r in out.collect()] == [(1, 2, "Verifone")]
    too_big = spark.createDataFrame([("x", 2**40, 2)], "vendor_name string, vendorid long, vendor_key int")
    with pytest.raises(Exception):
        store.reload("dim_vendor", declared, too_big)
    missing = spark.createDataFrame([("x", None, 3)], "vendor_name string, vendorid long, vendor_key int")
    with pytest.raises(Exception):
        store.reload("dim_vendor", declared, missing)
    assert [tuple(r) for r in TableStore(spark, store.root).table("dim_vendor").collect()] == [(1, 2, "Verifone")]
