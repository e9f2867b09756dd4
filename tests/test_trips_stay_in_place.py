"""Cleaning moves only the trips that may have copies, on made-up trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators import cleaning
from tripmart.operators.cleaning import distinct_trips, purge_duplicate_buckets
from tripmart.schemas import FULL_STAGING_TYPES, FULL_TRIP_IDENTITY, STEPWISE_CLEAN_COLUMNS


def _forty_trips_three_twice(spark):
    number = {"trip_distance": F.col("id")}
    columns = [number.get(c, F.lit(None)).cast(FULL_STAGING_TYPES[c]).alias(c) for c in FULL_TRIP_IDENTITY]
    trips = spark.range(0, 40, 1, 4).select(*columns)
    return trips.union(trips.where("trip_distance < 3"))


def test_trips_without_copies_are_not_shuffled(spark):
    rows = distinct_trips(_forty_trips_three_twice(spark)).select("trip_distance", F.spark_partition_id()).collect()
    assert sorted(int(r[0]) for r in rows) == list(range(40))
    places = {(int(r[0]) // 10, r[1]) for r in rows if r[0] >= 3}
    assert len(places) == len({place for _, place in places}) == 4


def test_many_repeated_trips(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FEW_REPEATED", 2)
    rows = distinct_trips(_forty_trips_three_twice(spark)).collect()
    assert sorted(int(r.trip_distance) for r in rows) == list(range(40))


def test_purge_broadcasts_the_emptied_hours(spark, capsys):
    # One vendor-hour in a hundred holds two trips that look alike.
    values = {"vendorid": F.col("id") % 100, "trip_distance": F.when(F.col("id") % 100 > 0, F.col("id")), "trip_date": F.lit("2023-01-01").cast("date")}
    trips = spark.range(0, 20000, 1, 4).select(*[values.get(c, F.lit(1)).alias(c) for c in STEPWISE_CLEAN_COLUMNS])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        kept = purge_duplicate_buckets(trips)
        kept.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert kept.count() == kept.where("vendorid > 0").count() == 19800
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
