"""Physical plans of the hot paths: broadcast dimension joins, pushed-down
filters, partial aggregation and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from tripmart.operators import serving
from tripmart.operators.dimensions import new_pickup_times
from tripmart.operators.facts import build_fact_full
from tripmart.plans.full import build_warehouse_full


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summary_plan(spark, edge, store):
    wh = build_warehouse_full(edge, store)
    plan = _plan(serving.daily_summary(wh.star_view(start="2023-01-01", end="2023-01-31"), "2023-01-01", "2023-01-31"))
    assert plan.count("BroadcastHashJoin Inner") == 4
    assert "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(datetime_key" in plan
    assert "GreaterThanOrEqual(pickup_date,2023-01-01)" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("HashAggregate") >= 2


def test_fact_plan_broadcasts_dimensions(spark, edge, store):
    wh = build_warehouse_full(edge, store)
    plan = _plan(build_fact_full(wh.clean, *wh.dimensions()))
    assert plan.count("BroadcastHashJoin Inner") >= 4
    assert "EvalPython" not in plan
    # Key numbering windows are partitioned by bucket, never a single-partition window over trips.
    window_lines = [line for line in plan.splitlines() if line.strip().startswith("Arguments") and "specifiedwindowframe" in line.lower()]
    assert all("_bucket" in line or "rowsbetween" not in line.lower() for line in window_lines)


def test_new_pickup_times_stay_where_they_are_numbered(spark, edge):
    known = spark.createDataFrame([], "datetime_key bigint, pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_dow int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = new_pickup_times(known, edge, start=1)
        # The days' offsets are broadcast; only the comparison with the known times needs a shuffle join.
        assert _plan(new).count("BroadcastHashJoin Inner") >= 1 and "SortMergeJoin Inner" not in _plan(new)
        assert sorted(r.datetime_key for r in new.collect()) == list(range(1, edge.where("tpep_pickup_datetime IS NOT NULL").select("tpep_pickup_datetime").distinct().count() + 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
