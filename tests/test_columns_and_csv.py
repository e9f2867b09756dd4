from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from tripmart.functions.columns import duration_minutes, hour_key, round_half_even_int, to_decimal
from tripmart.schemas import MONEY, TRIP_FILE_COLUMNS
from tripmart.session import fresh_dir
from tripmart.sources import csv_text


def test_duration_counts_minute_boundaries(spark):
    rows = [
        (dt.datetime(2023, 1, 1, 10, 0, 59), dt.datetime(2023, 1, 1, 10, 1, 1), 1),
        (dt.datetime(2023, 2, 1, 0, 0, 0), dt.datetime(2023, 1, 31, 23, 55, 0), -5),
        (dt.datetime(2023, 3, 12, 2, 30, 0), dt.datetime(2023, 3, 12, 3, 10, 0), 40),
        (dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1, 0, 0, 0), 1),
        (None, dt.datetime(2023, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(duration_minutes("a", "b").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_narrowing_rules(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-1.5,), (float("nan"),), (None,)], "x double")
    got = [r.i for r in df.select(round_half_even_int("x").alias("i")).collect()]
    assert got == [0, 2, 2, -2, None, None]
    money = spark.createDataFrame([(9.3,), (-15.5,), (float("nan"),)], "x double").select(to_decimal("x", MONEY).alias("m"))
    assert [r.m for r in money.collect()] == [Decimal("9.30"), Decimal("-15.50"), None]
    key = spark.range(1).select(hour_key(F.lit(2023), F.lit(1), F.lit(5), F.lit(14)).alias("k")).first().k
    assert key == 2023010514


def _lines(spark, fields: list[dict]):
    """CSV lines split into fields; made-up values, including faulty ones."""
    from tripmart.streaming.csv_files import CSV_LINES_SCHEMA

    header = {c: c for c in TRIP_FILE_COLUMNS}
    good = dict(zip(TRIP_FILE_COLUMNS, ["2", "2023-01-26 22:46:43", "2023-01-26 23:08:14", "1.0", "3.22", "1.0", "N", "176", "70", "1", "21.8", "1.0", "0.5", "6.48", "0.0", "1.0", "33.28", "2.5", "0.0"]))
    rows = [(1, "f.csv", 1, *[header[c] for c in TRIP_FILE_COLUMNS])]
    for i, overrides in enumerate(fields, start=2):
        values = {**good, **overrides}
        rows.append((i, "f.csv", i, *[values.get(c) for c in TRIP_FILE_COLUMNS]))
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def test_csv_load_rules(spark):
    lines = _lines(
        spark,
        [
            {},
            {"passenger_count": "", "trip_distance": " \t", "airport_fee": None, "tip_amount": "NaN", "extra": " 1.5 "},
            {"tpep_pickup_datetime": "2023-01-10T18:35:37", "tpep_dropoff_datetime": "01/10/2023 06:35:37 PM"},
            {"fare_amount": "1,5"},
            {"tolls_amount": "abc", "mta_tax": "−1.0"},
            {"tpep_pickup_datetime": "2023-02-30 10:00:00"},
            {"store_and_fwd_flag": "  "},
        ],
    )
    loaded, quarantined = csv_text.ingest_trip_csv(lines)
    by_id = {r.line_id: r for r in loaded.collect()}
    assert sorted(by_id) == [2, 3, 4, 8]
    assert by_id[3].passenger_count is None and by_id[3].trip_distance is None and by_id[3].tip_amount is None
    assert by_id[3].extra == 1.5
    assert by_id[4].tpep_pickup_datetime == dt.datetime(2023, 1, 10, 18, 35, 37)
    assert by_id[4].tpep_dropoff_datetime == dt.datetime(2023, 1, 10, 18, 35, 37)
    assert by_id[8].store_and_fwd_flag is None
    bad = {r.line_id: r.failed_fields for r in quarantined.collect()}
    assert bad == {5: ["fare_amount"], 6: ["mta_tax", "tolls_amount"], 7: ["tpep_pickup_datetime"]}

    faults = {(r.field): r for r in csv_text.csv_field_faults(lines).collect()}
    assert faults["passenger_count"].empty == 1 and faults["trip_distance"].blank == 1
    assert faults["tip_amount"].nan == 1 and faults["fare_amount"].unparseable == 1
    assert {r.quarantined_lines for r in faults.values()} == {3}

    coerced = {r.line_id: r for r in csv_text.coerce_numeric_fields(lines).collect()}
    assert coerced[5].fare_amount is None and coerced[2].total_amount == 33.28 and coerced[2].VendorID == "2"


def test_summary_export_format(spark):
    summary = spark.createDataFrame(
        [(dt.date(2023, 1, 2), 1, None, Decimal("1.000"), Decimal("15.00")), (dt.date(2023, 1, 1), 3, 3, Decimal("3.000"), Decimal("55.00"))],
        "pickup_date date, total_trips bigint, total_passengers bigint, total_trip_distance decimal(20,3), total_revenue decimal(20,2)",
    )
    path = fresh_dir(spark, "export") + ".csv"
    assert csv_text.export_summary_csv(summary, path)
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 1
    data = open(parts[0], "rb").read()
    assert data == (
        b"pickup_date,total_trips,total_passengers,total_trip_distance,total_revenue\r\n"
        b"2023-01-01,3,3,3.000,55.00\r\n2023-01-02,1,,1.000,15.00\r\n"
    )
    empty = summary.where(F.lit(False))
    assert not csv_text.export_summary_csv(empty, path)
    assert open(glob.glob(f"{path}/part-*")[0], "rb").read() == data


def test_parquet_to_csv_round_trip(spark, edge):
    path = fresh_dir(spark, "csv-out")
    odd = edge.withColumn("store_and_fwd_flag", F.when(F.col("VendorID") == 6, F.lit('a,"b"\nc')).otherwise(F.col("store_and_fwd_flag")))
    odd = odd.withColumn("tip_amount", F.when(F.col("total_amount") == 25.0, F.lit(float("nan"))).otherwise(F.col("tip_amount")))
    csv_text.parquet_to_csv(odd, path)
    text = csv_text.read_csv_text(spark, path, TRIP_FILE_COLUMNS + ["file_month"])
    assert text.count() == 15
    assert glob.glob(f"{path}/file_month=2023-01/part-*")
    flags = {r.store_and_fwd_flag for r in text.collect()}
    assert 'a,"b"\nc' in flags
    first = text.where(F.col("tpep_pickup_datetime") == "2023-01-01 10:00:59").first()
    assert first.tolls_amount == "6.55" and first.passenger_count == "1.0" and first.VendorID == "1"
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in edge.schema.fields if f.name != "file_month")
    ).csv(path)
    nan_row = back.where(F.col("total_amount") == 25.0).first()
    assert nan_row.tip_amount is None


def test_csv_files_round_trip_through_the_load_rules(spark, edge):
    from tripmart.operators.staging import stage_trips_stepwise

    path = fresh_dir(spark, "csv-files")
    csv_text.parquet_to_csv(edge, path)
    loaded, quarantined = csv_text.read_trips_csv(spark, path)
    assert quarantined.count() == 0
    got = sorted((tuple(r)[1:] for r in loaded.collect()), key=repr)
    want = sorted((tuple(r) for r in stage_trips_stepwise(edge.drop("file_month")).collect()), key=repr)
    assert got == want


def test_doubles_are_written_without_exponents(spark):
    from tripmart.functions.columns import plain_double

    values = [0.0, 1.0, -15.5, 1e7, 12345678.25, 1.5e15, 1e16, -1.25e17, 5e-4, 1.25e-3, -1e-4, 5e-5, 1.5e-10, 1e100, 0.1]
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    assert [r[0] for r in rows.coalesce(1).select(plain_double("v")).collect()] == [repr(v) for v in values] + [None]


def test_writing_csv_by_month_needs_no_sort(spark, monkeypatch):
    """With files of several months open at once, Spark doesn't sort the rows of a task by month before it writes them."""
    from pyspark.sql import DataFrameWriter

    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    before = spark.conf.get(setting)

    def csv(self, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **options)

    monkeypatch.setattr(type(spark.range(1).write), "csv", csv)
    path = fresh_dir(spark, "months")
    csv_text.parquet_to_csv(spark.range(0, 60, 1, 1).selectExpr("id * 0.5D AS amount", "concat('2023-0', id % 6 + 1) AS file_month"), path)
    assert seen[0] >= 6 and spark.conf.get(setting) == before
    assert csv_text.read_csv_text(spark, path, ["amount", "file_month"]).where("file_month = '2023-02'").count() == 10
