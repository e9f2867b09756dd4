"""Side-by-side daily totals of the three warehouse profiles over the same raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _daily(df: DataFrame, date_col, prefix: str) -> DataFrame:
    """Trips and revenue per day; decimal amounts are summed exactly and only the total becomes a double."""
    return df.groupBy(date_col.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_trips"),
        F.sum("total_amount").cast("double").alias(f"{prefix}_revenue"),
    )


def stepwise_day(datetime_key: str = "datetime_key"):
    """The date inside a YYYYMMDDHH hour key."""
    k = F.col(datetime_key)
    return F.make_date((k / 1000000).cast("int"), ((k / 10000) % 100).cast("int"), ((k / 100) % 100).cast("int"))


def profile_daily_comparison(star: DataFrame, stepwise_fact: DataFrame, incremental_fact: DataFrame, pickup_times: DataFrame) -> DataFrame:
    """Per pickup date: trips and revenue of the full star view, the stepwise fact and the incremental fact.

    Each profile is first reduced to one row per day; only those small
    results are joined.  A profile without trips on a day shows 0 and 0.0.
    ``pickup_times`` is the time dimension of the incremental fact.
    """
    full = _daily(star, F.col("pickup_date"), "full")
    stepwise = _daily(stepwise_fact, stepwise_day(), "stepwise")
    days = pickup_times.select(F.col("datetime_key").alias("pickup_datetime_key"), F.col("pickup_datetime").cast("date").alias("day"))
    incremental = _daily(incremental_fact.join(days, "pickup_datetime_key"), F.col("day"), "incremental")
    joined = full.join(stepwise, "pickup_date", "full_outer").join(incremental, "pickup_date", "full_outer")
    zero_trips = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["full_trips", "stepwise_trips", "incremental_trips"]}
    zero_rev = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["full_revenue", "stepwise_revenue", "incremental_revenue"]}
    return joined.withColumns({**zero_trips, **zero_rev}).select(
        "pickup_date",
        "full_trips",
        "full_revenue",
        "stepwise_trips",
        "stepwise_revenue",
        "incremental_trips",
        "incremental_revenue",
    )
