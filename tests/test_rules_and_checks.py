"""Declared rules and sanity checks on small tables whose faults are counted by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import serving
from tripmart.operators.quality import constraint_violations, stepwise_sanity_checks

FACT = "trip_key bigint, vendor_key bigint, ratecode_key bigint, payment_type_key bigint, pickup_datetime_key bigint"


def test_rules_count_every_fault(spark):
    vendor = spark.createDataFrame([(1, 1), (2, 1)], "vendor_key bigint, vendorid int")
    rate = spark.createDataFrame([(1, 1)], "ratecode_key bigint, ratecodeid int")
    payment = spark.createDataFrame([(1, 1), (None, 2)], "payment_type_key bigint, payment_type int")
    times = spark.createDataFrame([(1, dt.datetime(2023, 1, 1))], "datetime_key bigint, pickup_datetime timestamp_ntz")
    fact = spark.createDataFrame([(1, 1, 1, 1, 1), (1, 9, 1, 1, 1), (2, None, 1, 1, 7)], FACT)
    report = constraint_violations(vendor, rate, payment, times, fact).collect()
    assert len(report) == 26
    assert {(r.table_name, r.column_name, r.rule): r.violations for r in report if r.violations} == {
        ("dim_vendor", "vendorid", "unique"): 1,
        ("dim_payment_type", "payment_type_key", "not_null"): 1,
        ("fact_taxi_trips", "trip_key", "unique"): 1,
        ("fact_taxi_trips", "vendor_key", "not_null"): 1,
        ("fact_taxi_trips", "vendor_key", "references"): 1,
        ("fact_taxi_trips", "pickup_datetime_key", "references"): 1,
    }


def test_stepwise_checks(spark):
    columns = "datetime_key bigint, vendor_key bigint, ratecode_key bigint, payment_type_key bigint, total_amount double"
    fact = spark.createDataFrame([(1, 1, None, 1, -2.0), (1, 1, None, 1, 5.0), (1, None, 1, 1, None)], columns)
    assert tuple(stepwise_sanity_checks(spark.range(4), fact).first()) == (4, 3, 0, 1, 2, 0, -2.0, 5.0, 1.5)
    assert tuple(stepwise_sanity_checks(spark.range(0), fact.limit(0)).first()) == (0, 0, 0, 0, 0, 0, None, None, None)


def test_percentiles_are_values_of_the_day(spark):
    day, other = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    rows = [(day, float(i), -1.0) for i in range(1, 21)] + [(other, 7.5, None)]
    star = spark.createDataFrame(rows, "pickup_date date, d double, f double").selectExpr(
        "pickup_date", "cast(d as decimal(10,3)) trip_distance", "cast(f as decimal(10,2)) fare_amount"
    )
    found = {r[0]: [None if v is None else float(v) for v in r[1:]] for r in serving.daily_trip_percentiles(star).collect()}
    assert found == {day: [20, 1, 5, 10, 15, 19] + [-1] * 5, other: [1] + [7.5] * 5 + [None] * 5}


def test_monthly_revenue_counts_each_trip_once_in_a_dimension(spark):
    columns = "pickup_year int, pickup_month int, vendorid int, vendor_name string, ratecodeid int, ratecode_desc string, payment_type int, payment_desc string, total_amount double"
    rows = [(2023, 1, 1, "a", 1, "x", 1, "c", 3.0), (2023, 1, 2, "a", 1, "x", 2, "d", 1.0), (2023, 2, 1, "a", 1, "x", 1, "c", 0.0)]
    star = spark.createDataFrame(rows, columns).withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    found = serving.monthly_revenue_by_code(star).collect()
    january = {(r.dimension, r.code): (r.label, r.trips, float(r.revenue), r.revenue_share) for r in found if r.pickup_month == 1}
    assert january == {
        ("vendor", 1): ("a", 1, 3.0, 0.75),
        ("vendor", 2): ("a", 1, 1.0, 0.25),
        ("rate_code", 1): ("x", 2, 4.0, 1.0),
        ("payment_type", 1): ("c", 1, 3.0, 0.75),
        ("payment_type", 2): ("d", 1, 1.0, 0.25),
    }
    assert [r.revenue_share for r in found if r.pickup_month == 2] == [None] * 3
