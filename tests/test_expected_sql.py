"""Jobs against SQL stating their expected results, run on DuckDB over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import pytest

from tripmart import jobs

CASES = {
    "file_row_counts": jobs.FILE_ROW_COUNTS_SQL,
    "late_trip_records": jobs.LATE_TRIP_RECORDS_SQL,
    "resent_trip_records": jobs.RESENT_TRIP_RECORDS_SQL,
    "stage_trips_full": jobs.STAGE_TRIPS_FULL_SQL,
    "clean_trips_full": jobs.CLEAN_TRIPS_FULL_SQL,
    "clean_trips_stepwise": jobs.CLEAN_TRIPS_STEPWISE_SQL,
    "purge_duplicate_buckets": jobs.PURGE_DUPLICATE_BUCKETS_SQL,
    "quarantine_invalid_trips": jobs.QUARANTINE_INVALID_TRIPS_SQL,
    "dim_datetime_hourly": jobs.DIM_DATETIME_HOURLY_SQL,
    "dim_vendor_full": jobs.DIM_VENDOR_FULL_SQL,
    "merge_new_dimension_members": jobs.MERGE_NEW_DIMENSION_MEMBERS_SQL,
    "backfill_dimension_labels": jobs.BACKFILL_DIMENSION_LABELS_SQL,
    "merge_pickup_time_members": jobs.MERGE_PICKUP_TIME_MEMBERS_SQL,
    "daily_summary": jobs.DAILY_SUMMARY_SQL,
    "amount_stats": jobs.AMOUNT_STATS_SQL,
    "pickup_zone_summary": jobs.PICKUP_ZONE_SUMMARY_SQL,
    "fact_join_loss_by_day": jobs.FACT_JOIN_LOSS_BY_DAY_SQL,
    "trip_duration_and_surcharges": jobs.TRIP_DURATION_AND_SURCHARGES_SQL,
    "decode_code_labels": jobs.DECODE_CODE_LABELS_SQL,
    "narrow_numeric_codes": jobs.NARROW_NUMERIC_CODES_SQL,
    "conform_trips_incremental": jobs.CONFORM_TRIPS_INCREMENTAL_SQL,
    "ingest_trip_csv": jobs.INGEST_TRIP_CSV_SQL,
    "coerce_numeric_fields": jobs.COERCE_NUMERIC_FIELDS_SQL,
    "csv_field_faults": jobs.CSV_FIELD_FAULTS_SQL,
    "build_warehouse_stepwise": jobs.BUILD_WAREHOUSE_STEPWISE_SQL,
    "read_trips_from_database": jobs.CONFORM_TRIPS_INCREMENTAL_SQL,
    "zone_pair_flows": jobs.ZONE_PAIR_FLOWS_SQL,
    "hourly_demand_profile": jobs.HOURLY_DEMAND_PROFILE_SQL,
}


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("n", float(f"{v:.9g}"))
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return ("n", float(f"{float(v):.9g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


@pytest.fixture(scope="module")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001)
    cur = duck.execute(CASES[name])
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in cur.description]
    want = Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    have = Counter(tuple(_norm(x) for x in r) for r in got.collect())
    assert have == want


def test_open_keys_are_unique_and_rows_complete(spark, sf001, duck):
    star = jobs.star_view(spark, sf001)
    keys = [r.trip_key for r in star.select("trip_key").collect()]
    assert len(keys) == len(set(keys))
    assert len(keys) == duck.execute(f"SELECT count(*) FROM ({jobs._STAR_ROWS_SQL}) s").fetchone()[0]
    inc = jobs.load_warehouse_incremental(spark, sf001)
    inc_keys = [r.trip_key for r in inc.select("trip_key").collect()]
    assert len(inc_keys) == len(set(inc_keys))
    assert len(inc_keys) == duck.execute(f"SELECT count(*) FROM ({jobs._INCREMENTAL_FACT_ROWS_SQL}) r").fetchone()[0]
    seeded = {r[0]: r[1] for r in duck.execute("SELECT vendorid, vendor_key FROM dw_vendor").fetchall()}
    for r in inc.select("vendorid", "vendor_key").distinct().collect():
        if r.vendorid in seeded:
            assert r.vendor_key == seeded[r.vendorid]


def test_trip_keys_stable_across_partitionings(spark, sf001):
    a = {tuple(r[1:]): r[0] for r in jobs.assign_trip_keys(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r[1:]): r[0] for r in jobs.assign_trip_keys(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_quantiles_within_rank_bound(spark, sf001):
    fact = jobs.build_fact_full(spark, sf001)
    values = sorted(float(r.total_amount) for r in fact.select("total_amount").collect())
    n = len(values)
    for r in jobs.quality.approx_amount_quantiles(fact).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == float(r.total_amount)]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_constraints_hold_and_comparison_adds_up(spark, sf001, duck):
    report = jobs.constraint_violations(spark, sf001).collect()
    assert len(report) == 26 and all(r.violations == 0 for r in report)
    comparison = jobs.profile_daily_comparison(spark, sf001)
    totals = comparison.selectExpr("sum(full_trips)", "sum(stepwise_trips)", "sum(incremental_trips)").first()
    fact_rows = jobs.layer_row_counts(spark, sf001).first().fact_rows
    incremental_rows = duck.execute(f"SELECT count(*) FROM ({jobs._INCREMENTAL_FACT_ROWS_SQL}) r").fetchone()[0]
    assert totals[0] == fact_rows
    assert totals[1] == jobs.build_fact_stepwise(spark, sf001).count()
    assert totals[2] == incremental_rows
