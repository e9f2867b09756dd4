"""Corrected monthly files, late rows and re-sent records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmart.functions.columns import within_days
from tripmart.operators.deliveries import late_row_impact, resent_trip_records
from tripmart.operators.staging import MissingColumnsError
from tripmart.plans.incremental import seeded
from tripmart.streaming.trip_files import batch_results


@pytest.fixture()
def warehouse(spark, store):
    return seeded(
        store,
        spark.createDataFrame([(4, 1, None)], "vendor_key bigint, vendorid int, vendor_name string"),
        spark.createDataFrame([], "ratecode_key bigint, ratecodeid int, ratecode_desc string"),
        spark.createDataFrame([], "payment_type_key bigint, payment_type int, payment_desc string"),
        spark.createDataFrame([], "datetime_key bigint, pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_dow int"),
    )


def trip(edge, month: str, pickup: str, **values):
    """One made-up trip of a monthly file."""
    rows = edge.where("tpep_pickup_datetime = '2023-01-01 11:30:00'")
    columns = {"file_month": F.lit(month), "tpep_pickup_datetime": F.lit(pickup).cast("timestamp_ntz")}
    return rows.withColumns(columns | {c: F.lit(v) for c, v in values.items()})


def test_corrected_month_takes_the_place_of_the_loaded_one(edge, warehouse):
    january = trip(edge, "2023-01", "2023-01-05 10:00:00")
    february = trip(edge, "2023-02", "2023-02-05 10:00:00")
    # The last file has a late trip at a time that February's file brought into the time dimension.
    march = trip(edge, "2023-03", "2023-03-05 10:00:00").union(trip(edge, "2023-03", "2023-02-05 10:00:00", total_amount=7.0))
    delivered = january.union(february).union(february).union(march)
    warehouse.load(delivered)
    other = lambda: {tuple(r) for r in warehouse.fact_with_codes().where("month(pickup_datetime) <> 2 or total_amount = 7").collect()}
    before, times = other(), {tuple(r) for r in warehouse.time_dimension().collect()}
    assert len(before) == 3
    corrected = february.union(trip(edge, "2023-02", "2023-02-06 10:00:00", total_amount=1.5))
    for _ in range(2):
        warehouse.replace_month("2023-02", corrected)
        found = {r["file_month"]: (r["fact_rows"], r["revenue"]) for r in batch_results(warehouse).collect()}
        assert found == {"2023-01": (1, Decimal("25.00")), "2023-02": (2, Decimal("26.50")), "2023-03": (2, Decimal("32.00"))}
        assert other() == before
        assert warehouse.raw().where("file_month = '2023-02'").count() == 2
        assert times < {tuple(r) for r in warehouse.time_dimension().collect()}
    keys = [r[0] for r in warehouse.fact().select("trip_key").collect()]
    assert len(set(keys)) == len(keys) == 5
    warehouse.load(delivered)  # the files loaded first don't come back
    assert warehouse.fact().count() == 5


def test_unusable_correction_leaves_the_month(edge, warehouse):
    warehouse.load(trip(edge, "2023-02", "2023-02-05 10:00:00"))
    with pytest.raises(MissingColumnsError):
        warehouse.replace_month("2023-02", edge.drop("VendorID"))
    broken = edge.withColumn("total_amount", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        warehouse.replace_month("2023-02", broken)
    assert warehouse.raw().count() == warehouse.fact().count() == 1


def test_a_batch_reads_only_its_own_days(spark, edge, warehouse):
    warehouse.load(trip(edge, "2023-02", "2023-02-05 10:00:00").union(trip(edge, "2023-02", "2023-02-07 10:00:00")))
    found = warehouse.times_of([dt.date(2023, 2, 7), dt.date(2023, 2, 8), dt.date(2009, 1, 1)])
    assert [str(r["pickup_date"]) for r in found.collect()] == ["2023-02-07"]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = warehouse.times_of([dt.date(2023, 2, 7)])._jdf.queryExecution().executedPlan().toString()
    pushed = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "GreaterThanOrEqual(pickup_date,2023-02-07), LessThan(pickup_date,2023-02-08)" in pushed
    assert warehouse.times_of([]).count() == 0
    assert edge.where(within_days(F.col("tpep_pickup_datetime"), [dt.date(2023, 1, 2)])).count() == 1


def test_late_files_change_earlier_days(edge):
    """A late trip, one sent again with another flag, a repeat, a refund, a trip without a vendor, and one of a far-off year."""
    first = trip(edge, "2023-01", "2023-01-05 10:00:00")
    rows = [
        first,
        trip(edge, "2023-02", "2023-01-05 10:00:00", store_and_fwd_flag="Y"),
        trip(edge, "2023-02", "2023-01-05 11:00:00", total_amount=5.0),
        trip(edge, "2023-02", "2023-01-05 11:00:00", total_amount=5.0),
        trip(edge, "2023-02", "2023-01-05 12:00:00", total_amount=-5.0),
        trip(edge, "2023-02", "2023-02-05 12:00:00"),
        trip(edge, "2023-03", "2023-01-05 13:00:00", trip_distance=2.5).withColumn("passenger_count", F.lit(None).cast("double")),
        trip(edge, "2023-03", "2023-01-05 14:00:00").withColumn("VendorID", F.lit(None).cast("bigint")),
        trip(edge, "2023-03", "2009-01-01 00:00:00"),
        trip(edge, "2023-03", "2023-04-01 00:00:00"),
    ]
    raw = rows[0]
    for r in rows[1:]:
        raw = raw.union(r)
    found = sorted((str(r[0]), *r[1:5], float(r[5]), float(r[6])) for r in late_row_impact(raw).collect())
    assert found == [
        ("2009-01-01", "2023-03", 0, 1, 1, 1.0, 25.0),
        ("2023-01-05", "2023-02", 1, 1, 1, 1.0, 5.0),
        ("2023-01-05", "2023-03", 2, 1, 0, 2.5, 25.0),
    ]
    resent = resent_trip_records(raw.union(first.withColumn("file_month", F.lit("2023-04"))).union(first)).collect()
    assert [(r["file_months"], r["copies"]) for r in resent] == [(["2023-01", "2023-04"], 3)]
