"""Tables and views of the warehouse read by name."""

from __future__ import annotations

from tripmart.plans.full import build_warehouse_full
from tripmart.schemas import STAR_VIEW_COLUMNS
from tripmart.session import fresh_dir
from tripmart.sources.store import TableStore


def test_names_show_the_rows_of_the_last_rebuild(spark, edge):
    first = build_warehouse_full(edge, TableStore(spark, fresh_dir(spark, "first"), "named_test"))
    counts = {r["object_name"]: r["row_count"] for r in first.data_dictionary().collect()}
    assert counts["fact_taxi_trips"] == counts["v_taxi_trips_star"] == spark.table("named_test.v_taxi_trips_star").count() > 1
    assert counts["taxi_trips_clean"] == counts["v_taxi_trips_for_map"] > counts["fact_taxi_trips"]
    first.star_view(start="2023-01-02", end="2023-01-02").count()
    one = edge.where("tpep_pickup_datetime = '2023-01-02 09:00:00'").limit(1)
    build_warehouse_full(one, TableStore(spark, fresh_dir(spark, "second"), "named_test"))
    assert spark.sql("SELECT count(*) FROM named_test.v_taxi_trips_star").first()[0] == 1
    assert spark.table("named_test.stg_yellow_tripdata").count() == 1


def test_data_dictionary_lists_columns_in_order(spark, edge, store):
    warehouse = build_warehouse_full(edge, store)
    rows = warehouse.data_dictionary().orderBy("object_name", "column_position").collect()
    star = [r for r in rows if r["object_name"] == "v_taxi_trips_star"]
    assert [r["column_name"] for r in star] == STAR_VIEW_COLUMNS
    assert {r["object_type"] for r in star} == {"view"}
    codes = {r["column_name"]: (r["data_type"], r["null_count"]) for r in rows if r["object_name"] == "taxi_trips_clean"}
    missing = warehouse.clean.where("vendorid IS NULL").count()
    assert codes["vendorid"] == ("int", missing) and missing > 0
    assert codes["total_amount"] == ("decimal(10,2)", 0)
    assert sorted(map(tuple, warehouse.table("v_taxi_trips_star").collect())) == sorted(map(tuple, warehouse.star_view().collect()))
