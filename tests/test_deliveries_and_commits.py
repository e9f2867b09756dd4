"""Loads keep every delivered row, and readers never see half a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators.staging import MissingColumnsError, select_required
from tripmart.plans.full import build_warehouse_full
from tripmart.plans.incremental import seeded
from tripmart.session import fresh_dir
from tripmart.sources.csv_text import parquet_to_csv, read_csv_text, read_trips_csv
from tripmart.sources.parquet import read_trips_parquet
from tripmart.sources.store import TableStore
from tripmart.streaming.daily_summary import current_summary, stream_daily_summary
from tripmart.streaming.trip_files import batch_results, stream_trip_files_to_fact


@pytest.fixture()
def empty_warehouse(spark, store):
    return seeded(
        store,
        spark.createDataFrame([], "vendor_key bigint, vendorid int, vendor_name string"),
        spark.createDataFrame([], "ratecode_key bigint, ratecodeid int, ratecode_desc string"),
        spark.createDataFrame([], "payment_type_key bigint, payment_type int, payment_desc string"),
        spark.createDataFrame([], "datetime_key bigint, pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_dow int"),
    )


def _one_month(edge):
    return edge.withColumn("file_month", F.lit("2023-01")).coalesce(1)


def test_second_file_of_a_month_is_loaded_and_no_file_twice(spark, edge, empty_warehouse):
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "progress")
    n = edge.count()
    for k in (1, 2):
        _one_month(edge).write.mode("append").parquet(landing)
        stream_trip_files_to_fact(spark, landing, empty_warehouse, checkpoint)
        assert empty_warehouse.raw().count() == k * n
    stream_trip_files_to_fact(spark, landing, empty_warehouse, fresh_dir(spark, "new-progress"))
    assert empty_warehouse.raw().count() == 2 * n
    fact = empty_warehouse.fact()
    assert fact.select("trip_key").distinct().count() == fact.count()
    assert [r["fact_rows"] for r in batch_results(empty_warehouse).collect()] == [fact.count()]


def test_months_may_come_in_any_order(edge, empty_warehouse):
    for month in ("2023-03", "2023-01", "2023-04"):
        empty_warehouse.load(edge.withColumn("file_month", F.lit(month)))
    fact = empty_warehouse.fact()
    assert fact.select("trip_key").distinct().count() == fact.count() > 0
    vendors = {r[0]: r[1] for r in empty_warehouse.fact_with_codes().groupBy("vendorid").count().collect()}
    assert all(n % 3 == 0 for n in vendors.values())


def test_missing_and_misspelt_columns_are_named(spark, edge):
    path = fresh_dir(spark, "changed")
    edge.drop("congestion_surcharge").withColumnRenamed("VendorID", "vendorid").write.parquet(path)
    with pytest.raises(MissingColumnsError) as error:
        select_required(read_trips_parquet(spark, path))
    assert set(error.value.missing) == {"VendorID", "congestion_surcharge"}


def test_appending_twice_doubles_the_rows(spark, store):
    rows = spark.range(3)
    store.append("raw", rows)
    store.append("raw", rows)
    assert store.table("raw").count() == 6


def test_stopped_rebuild_and_date_range_leave_the_view(spark, edge, store):
    warehouse = build_warehouse_full(edge, store)
    whole = spark.table("v_taxi_trips_star").count()
    warehouse.star_view(start="2023-01-02", end="2023-01-02").count()
    assert spark.table("v_taxi_trips_star").count() == whole == warehouse.fact.count()
    stopped = TableStore(spark, store.root)
    stopped.replace("dim_vendor", warehouse.table("dim_vendor").limit(0), defer=True)
    assert TableStore(spark, store.root).table("dim_vendor").count() == warehouse.table("dim_vendor").count() > 0


def test_csv_keeps_outer_spaces_and_quarantines_line_breaks(spark, edge):
    path = fresh_dir(spark, "csv")
    flags = [" N", "N ", "Y"]
    rows = edge.limit(3).coalesce(1).withColumn("store_and_fwd_flag", F.element_at(F.array(*map(F.lit, flags)), F.lit(1)))
    parquet_to_csv(rows, path)
    assert {r[0] for r in read_csv_text(spark, path, [c for c in rows.columns if c != "file_month"]).select("store_and_fwd_flag").collect()} == {" N"}
    loaded, quarantined = read_trips_csv(spark, path)
    assert loaded.count() + quarantined.count() == rows.count()
    assert quarantined.where("line_no is not null").count() == 0
    from tripmart.functions.columns import parse_number

    texts = spark.createDataFrame([("2.5",), ("2.5\n",), ("2.5\r",)], "t string")
    assert [r[0] for r in texts.select(parse_number(F.col("t"))).collect()] == [2.5, None, None]


def test_live_summary_counts_late_trips_and_no_trip_twice(spark, edge, store):
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "progress")

    def totals(files, progress=checkpoint):
        files.coalesce(1).write.mode("append").parquet(landing)
        stream_daily_summary(spark, landing, store, progress)
        return {str(r[0]): (r[1], r[2], float(r[3]), float(r[4])) for r in current_summary(store).collect()}

    first = totals(edge)
    assert first["2023-01-02"] == (1, None, 1.0, 15.0)
    assert "2023-01-04" not in first  # no vendor
    assert totals(edge) == first
    late = edge.where("tpep_pickup_datetime = '2023-01-02 09:00:00'").withColumn("passenger_count", F.lit(3.0)).withColumn("total_amount", F.lit(20.5))
    assert totals(late) == first | {"2023-01-02": (2, 3, 2.0, 35.5)}
    assert totals(edge.limit(0), fresh_dir(spark, "new-progress")) == first | {"2023-01-02": (2, 3, 2.0, 35.5)}
