"""Database reads in even ranges, and monthly files whose layouts differ."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tripmart.operators.staging import MissingColumnsError, stage_trips_full
from tripmart.session import fresh_dir
from tripmart.sources.parquet import load_drifting_files


def test_files_of_differing_layouts_load_into_one_table(spark, edge):
    names = [c for c in edge.columns if c != "file_month"]
    rows = edge.select(names)
    other = rows.select(*reversed(names)).withColumnRenamed("airport_fee", "Airport_fee")
    other = other.withColumns({"VendorID": F.col("VendorID").cast("int"), "passenger_count": F.bround(F.nanvl("passenger_count", F.lit(None))).cast("bigint")})
    base = fresh_dir(spark, "layouts")
    months = {"2023-01": rows, "2023-02": other, "2023-03": rows.drop("airport_fee")}
    for month, df in months.items():
        df.write.parquet(f"{base}/{month}")
    got = load_drifting_files(spark, {month: f"{base}/{month}" for month in months})
    want = stage_trips_full(edge)
    for month in ("2023-01", "2023-02"):
        loaded = got.where(F.col("file_month") == month).drop("file_month")
        assert loaded.exceptAll(want).count() == want.exceptAll(loaded).count() == 0
    last = got.where("file_month = '2023-03'")
    assert last.count() == want.count() and last.where("airport_fee IS NOT NULL").count() == 0

    rows.drop("VendorID", "extra").write.parquet(f"{base}/2023-04")
    with pytest.raises(MissingColumnsError, match="VendorID .2023-04., extra .2023-04."):
        load_drifting_files(spark, {"2023-01": f"{base}/2023-01", "2023-04": f"{base}/2023-04"})
