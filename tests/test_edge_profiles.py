"""The 15-row edge fixture through all three warehouse profiles."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from edge_rows import edge_trips
from tripmart.operators import cleaning, serving
from tripmart.operators.quality import amount_stats
from tripmart.operators.staging import stage_trips_full, stage_trips_stepwise
from tripmart.plans import incremental as inc
from tripmart.plans.full import build_warehouse_full
from tripmart.plans.stepwise import StepwiseWarehouse, stepwise_dimensions
from tripmart.sources.store import TableStore


def _pickups(df, column="tpep_pickup_datetime"):
    return sorted(str(r[0]) for r in df.select(column).collect())


def test_full_profile(spark, edge, store):
    wh = build_warehouse_full(edge, store)
    clean = wh.clean
    assert clean.count() == 8
    assert wh.fact.count() == 6
    vendor, rate, payment, hours = wh.dimensions()
    assert hours.count() == 7
    assert vendor.count() == rate.count() == payment.count() == 2

    by_pickup = {str(r["tpep_pickup_datetime"]): r for r in clean.collect()}
    first = by_pickup["2023-01-01 10:00:59"]
    assert first["trip_duration_minutes"] == 1
    assert first["trip_dow"] == 0
    assert first["total_surcharges"] == Decimal("5.00")
    assert by_pickup["2023-02-01 00:00:00"]["trip_duration_minutes"] == -5
    assert by_pickup["2023-01-02 09:00:00"]["total_surcharges"] == Decimal("5.00")
    assert by_pickup["2023-01-02 09:00:00"]["passenger_count"] is None

    star = wh.star_view()
    odd = star.where(F.col("vendorid") == 6).first()
    assert (odd["vendor_name"], odd["ratecode_desc"], odd["payment_desc"]) == ("Other / Unknown", "Other / Unknown", "Other")
    stats = wh.amount_stats().first()
    assert (stats[0], stats[1], stats[2]) == (Decimal("0.00"), Decimal("25.00"), Decimal("14.166667"))
    layers = wh.layer_row_counts().first()
    assert tuple(layers) == (15, 8, 6)
    assert tuple(wh.null_key_audit().first()) == (0, 0, 0, 0)

    summary = serving.daily_summary(star, "2023-01-01", "2023-01-31").collect()
    assert [tuple(r) for r in summary] == [
        (dt.date(2023, 1, 1), 3, 3, Decimal("3.000"), Decimal("55.00")),
        (dt.date(2023, 1, 2), 1, None, Decimal("1.000"), Decimal("15.00")),
        (dt.date(2023, 1, 31), 1, 1, Decimal("0.000"), Decimal("0.00")),
    ]


def test_full_rebuild_changes_nothing(spark, edge, store):
    first = build_warehouse_full(edge, store).star_view().drop("trip_key")
    again = build_warehouse_full(edge, store).star_view().drop("trip_key")
    assert sorted(first.collect()) == sorted(again.collect())


def test_stepwise_profile(spark, edge, store):
    staged = stage_trips_stepwise(edge)
    clean = cleaning.clean_trips_stepwise(staged)
    assert clean.count() == 9
    assert _pickups(clean, "trip_date").count("2023-01-01") == 1
    wh = StepwiseWarehouse(store)
    wh.load_staging_frame(staged)
    fact = wh.build().fact
    assert fact.count() == 6
    assert store.table("sanity_checks").first()["fact_rows"] == 6
    assert stepwise_dimensions(clean)["dim_datetime"].count() == 8
    surcharges = sorted((r["total_surcharges"] is None, r["total_surcharges"]) for r in fact.collect())
    assert (False, 11.55) in [(a, round(b, 2) if b is not None else b) for a, b in surcharges]
    assert any(a for a, _ in surcharges)
    totals = fact.agg(F.min("total_amount"), F.max("total_amount"), F.avg("total_amount")).first()
    assert tuple(totals) == (-15.0, 15.0, 7.5)

    assert wh.fact_with_codes().count() == 6
    wh.load_clean()
    assert store.table("taxi_trips_clean").count() == 9


def test_stepwise_purge_report(spark, edge):
    pre = cleaning.stepwise_pre_purge(stage_trips_stepwise(edge))
    report = cleaning.purged_bucket_report(pre).collect()
    assert len(report) == 1
    bucket = report[0]
    assert (bucket["trip_date"], bucket["vendorid"], bucket["trip_hour"]) == (dt.date(2023, 1, 1), 1.0, 11)
    assert (bucket["look_alike_groups"], bucket["rows_removed"]) == (1, 3)
    assert pre.count() - bucket["rows_removed"] == cleaning.purge_duplicate_buckets(pre).count()


def _empty_seed(spark, store):
    return inc.seeded(
        store,
        spark.createDataFrame([], "vendor_key bigint, vendorid int, vendor_name string"),
        spark.createDataFrame([], "ratecode_key bigint, ratecodeid int, ratecode_desc string"),
        spark.createDataFrame([], "payment_type_key bigint, payment_type int, payment_desc string"),
        spark.createDataFrame(
            [], "datetime_key bigint, pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_dow int"
        ),
    )


def test_incremental_profile(spark, edge, store):
    wh = _empty_seed(spark, store).load(edge)
    fact = wh.fact_with_codes()
    assert fact.count() == 11
    assert wh.time_dimension().count() == 12
    codes = wh.code_dimensions()
    labels = {
        name: {r[1]: r[2] for r in dim.collect()} for name, dim in codes.items()
    }
    assert labels["vendor"][6] is None
    assert labels["rate_code"][99] == "Unknown"
    assert labels["payment_type"][0] == "Other"
    row5 = fact.where(F.col("pickup_datetime") == dt.datetime(2023, 1, 2, 9)).first()
    assert row5["passenger_count"] == 0
    keys = [r[0] for r in wh.fact().select("trip_key").collect()]
    assert len(set(keys)) == len(keys)

    # The same batch again is skipped; the same rows as a new batch are appended.
    wh.load(edge)
    assert wh.fact().count() == 11
    wh.load(edge_trips(spark, "2023-02"))
    assert wh.fact().count() == 22
    keys = [r[0] for r in wh.fact().select("trip_key").collect()]
    assert len(set(keys)) == 22
    assert min(keys[11:] or [0]) >= 0


def test_incremental_keys_hold_across_batches(spark, edge, store):
    wh = _empty_seed(spark, store).load(edge)
    before = {r["vendorid"]: r["vendor_key"] for r in wh.code_dimensions()["vendor"].collect()}
    later = edge_trips(spark, "2023-02").withColumn("VendorID", F.lit(2).cast("bigint"))
    wh.load(later)
    after = {r["vendorid"]: r["vendor_key"] for r in wh.code_dimensions()["vendor"].collect()}
    assert all(after[k] == v for k, v in before.items())
    assert after[2] > max(before.values())


def test_incremental_restart_undoes_partial_batch(spark, edge, store):
    wh = _empty_seed(spark, store)
    wh.load(edge)
    second = edge_trips(spark, "2023-02")
    # A crashed load wrote the raw slice of the second batch and nothing else.
    store.put_batch(inc.RAW_TABLE, "2023-02", second.drop("file_month").withColumn("file_month", F.lit("2023-02")))
    assert wh.raw().count() == 15
    resumed = _empty_seed(spark, TableStore(spark, store.root)).load(edge.unionByName(second))
    assert resumed.raw().count() == 30
    assert [tuple(r) for r in resumed.load_log().select("file_month", "fact_rows").orderBy("file_month").collect()] == [
        ("2023-01", 11),
        ("2023-02", 11),
    ]


def test_full_stage_types(spark, edge):
    staged = stage_trips_full(edge)
    types = dict(staged.dtypes)
    assert types["vendorid"] == "int" and types["trip_distance"] == "decimal(10,3)" and types["fare_amount"] == "decimal(10,2)"
    assert staged.count() == 15
    stats = amount_stats(cleaning.filter_valid_trips(staged)).first()
    assert stats["min_total_amount"] == Decimal("0.00")
