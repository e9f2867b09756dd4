"""The code dimensions of a build come from one pass over its trips and hold the same members, on made-up trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators import dimensions as dims
from tripmart.operators.staging import conform_trips_incremental, stage_trips_stepwise
from tripmart.plans.full import build_warehouse_full
from tripmart.plans.incremental import DIMENSION_TABLES, merged_dimensions_for, seeded
from tripmart.plans.stepwise import StepwiseWarehouse
from tripmart.session import written


@pytest.fixture()
def tables(store, monkeypatch):
    """What is written to the store, by table: the rows as they were planned."""
    found, write = {}, store._write
    monkeypatch.setattr(store, "_write", lambda items, batch: (found.update(items), write(items, batch))[1])
    return found


@pytest.fixture()
def warehouse(spark, store):
    return seeded(
        store,
        spark.createDataFrame([(4, 1, None)], "vendor_key bigint, vendorid int, vendor_name string"),
        spark.createDataFrame([], "ratecode_key bigint, ratecodeid int, ratecode_desc string"),
        spark.createDataFrame([], "payment_type_key bigint, payment_type int, payment_desc string"),
        spark.createDataFrame([], "datetime_key bigint, pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_dow int"),
    )


def reads(df, table: str) -> bool:
    return any(f"/{table}/" in file for file in df.inputFiles())


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_full_dimensions(edge, store, tables):
    wh = build_warehouse_full(edge.union(edge), store)
    assert reads(tables["fact_taxi_trips"], "taxi_trips_clean")
    assert not any(reads(tables[name], "taxi_trips_clean") for name in DIMENSION_TABLES.values())
    # Trips without a vendor or rate code add no such member, but their other codes do.
    alone = [dims.dim_vendor(wh.clean), dims.dim_rate_code(wh.clean), dims.dim_payment_type(wh.clean), dims.dim_datetime_hourly(wh.clean)]
    assert [rows(d) for d in wh.dimensions()] == [rows(d) for d in alone]


def test_stepwise_dimensions(edge, store, tables):
    wh = StepwiseWarehouse(store)
    wh.load_staging_frame(stage_trips_stepwise(edge))
    wh.build()
    assert reads(tables["fact_taxi_trips"], "taxi_trips_clean")
    assert not any(reads(tables[name], "taxi_trips_clean") for name in DIMENSION_TABLES.values())


@pytest.mark.parametrize("none", [False, True])
def test_merged_codes(edge, warehouse, none):
    batch = written(conform_trips_incremental(edge.where(F.lit(not none))), "made-up-batch")
    codes, _ = merged_dimensions_for(warehouse, batch)
    assert not set(batch.inputFiles()) & {f for d in codes.values() for f in d.inputFiles()}
    assert [r[1] for r in rows(codes["vendor"])] == ([1] if none else [1, 6])


def test_batch_reads_trips_and_known_times_once(edge, warehouse, tables):
    warehouse.load(edge)
    warehouse.load_batch("again", edge)
    assert not any(reads(tables[name], "raw_yellow_tripdata") for name in DIMENSION_TABLES.values())
    assert reads(tables["fact_taxi_trips"], "raw_yellow_tripdata")
    # The second batch's pickups are all known, so the fact needs only them and none of the earlier batch's files.
    earlier = set(warehouse.store.batch_table("dim_datetime", "2023-01").inputFiles())
    assert earlier and not earlier & set(tables["fact_taxi_trips"].inputFiles())
    assert warehouse.fact().count() == 2 * warehouse.store.batch_table("fact_taxi_trips", "again").count() > 0
