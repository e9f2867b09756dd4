"""Serving views and the reports read from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import STAR_VIEW_COLUMNS

STAR_VIEW = "v_taxi_trips_star"
MAP_VIEW = "v_taxi_trips_for_map"

MAP_VIEW_COLUMNS = [
    "CAST(pulocationid AS INT) AS locationid",
    "tpep_pickup_datetime AS pickup_datetime",
    "tpep_dropoff_datetime AS dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "total_amount",
]

# Each dimension with the key that joins it to the fact.
STAR_JOINS = {"dim_datetime": "datetime_key", "dim_vendor": "vendor_key", "dim_rate_code": "ratecode_key", "dim_payment_type": "payment_type_key"}

#: The views as stored queries over the warehouse's named tables.
VIEW_QUERIES = {
    STAR_VIEW: f"SELECT {', '.join(STAR_VIEW_COLUMNS)} FROM {{schema}}.fact_taxi_trips"
    + "".join(f" JOIN {{schema}}.{dim} USING ({key})" for dim, key in STAR_JOINS.items()),
    MAP_VIEW: f"SELECT {', '.join(MAP_VIEW_COLUMNS)} FROM {{schema}}.taxi_trips_clean",
}


def star_view(
    fact: DataFrame,
    dim_vendor: DataFrame,
    dim_rate_code: DataFrame,
    dim_payment_type: DataFrame,
    dim_datetime: DataFrame,
    register: bool = False,
) -> DataFrame:
    """The fact joined to its four dimensions, labels and pickup parts in place of foreign keys."""
    view = (
        fact.join(dim_datetime, "datetime_key")
        .join(dim_vendor, "vendor_key")
        .join(dim_rate_code, "ratecode_key")
        .join(dim_payment_type, "payment_type_key")
        .select(*STAR_VIEW_COLUMNS)
    )
    if register:
        view.createOrReplaceTempView(STAR_VIEW)
    return view


def map_view(clean: DataFrame, register: bool = False) -> DataFrame:
    """Clean trips for a pickup map, including those with NULL codes that the fact lacks."""
    view = clean.selectExpr(*MAP_VIEW_COLUMNS)
    if register:
        view.createOrReplaceTempView(MAP_VIEW)
    return view


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_date_range(df: DataFrame, start: str | dt.date, end: str | dt.date, column: str = "pickup_date") -> DataFrame:
    """Rows whose ``column`` lies between ``start`` and ``end``, both included.

    The bounds travel as typed literal values, never as query text.
    """
    lo = F.lit(_as_date(start)).cast(T.DateType())
    hi = F.lit(_as_date(end)).cast(T.DateType())
    return df.where(F.col(column).between(lo, hi))


TRIPS_IN_RANGE_COLUMNS = [
    "trip_key",
    "pickup_date",
    "pickup_hour",
    "vendorid",
    "ratecodeid",
    "payment_type",
    "passenger_count",
    "trip_distance",
    "total_amount",
    "pulocationid",
    "dolocationid",
]


def trips_in_date_range(star: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    return filter_date_range(star, start, end).select(*TRIPS_IN_RANGE_COLUMNS)


def daily_summary(star: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per pickup date in range: trips, passengers, distance and revenue, ordered by date.

    Partial sums are computed before the shuffle, so only one row per day and
    task crosses the network.  Sums stay exact decimals.
    """
    return (
        filter_date_range(star, start, end)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            F.sum("trip_distance").cast(T.DecimalType(20, 3)).alias("total_trip_distance"),
            F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("total_revenue"),
        )
        .orderBy("pickup_date")
    )


def pickup_zone_summary(map_rows: DataFrame) -> DataFrame:
    """Per pickup location: trips, passengers, distance and revenue from the map view.

    A busy zone does not concentrate work: each task pre-aggregates its rows
    before the shuffle.
    """
    return map_rows.groupBy("locationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("trip_distance").cast(T.DecimalType(20, 3)).alias("total_trip_distance"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("revenue"),
    )


def zone_pair_flows(clean: DataFrame) -> DataFrame:
    """Origin-destination table: per pickup and drop-off zone pair, trips, distance, revenue and minutes.

    Built from the clean trips, like the map view, so trips with a missing code
    count too.  Airport pairs are the busiest; every task pre-aggregates before
    the shuffle, so they cost one row per task.
    """
    return clean.groupBy(
        F.col("pulocationid").alias("pickup_locationid"), F.col("dolocationid").alias("dropoff_locationid")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").cast(T.DecimalType(20, 3)).alias("total_trip_distance"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("total_revenue"),
        F.sum("trip_duration_minutes").cast("bigint").alias("total_duration_minutes"),
    )


def hourly_demand_profile(star: DataFrame) -> DataFrame:
    """Per pickup weekday (0 Sunday) and hour: trips, revenue and the number of dates they fall on.

    The distinct dates per slot are a small set (one per calendar day), so the
    exact distinct count is cheap.
    """
    return star.groupBy("pickup_dow", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("total_revenue"),
        F.count_distinct("pickup_date").alias("active_days"),
    )


#: Percentiles that the dashboard's box plots show.
BOX_PLOT_PERCENTILES = (5, 25, 50, 75, 95)


def daily_trip_percentiles(star: DataFrame) -> DataFrame:
    """Per pickup date: trips, and exact percentiles of distance and fare, each a value of that day.

    Tasks count equal values before the shuffle, so a day's state is bounded by
    its distinct distances and fares, not by its trips.
    """
    measures = [("distance", "trip_distance", T.DecimalType(10, 3)), ("fare", "fare_amount", T.DecimalType(10, 2))]
    return star.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        *[
            F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY {column})").cast(kind).alias(f"{name}_p{p:02d}")
            for name, column, kind in measures
            for p in BOX_PLOT_PERCENTILES
        ],
    )


def monthly_revenue_by_code(star: DataFrame) -> DataFrame:
    """Per pickup month and vendor, rate or payment code: trips, revenue and the share of the month's revenue.

    Trips are first reduced to one row per month and combination of codes.
    """
    dimensions = {"vendor": ("vendorid", "vendor_name"), "rate_code": ("ratecodeid", "ratecode_desc"), "payment_type": ("payment_type", "payment_desc")}
    month = ["pickup_year", "pickup_month"]
    combined = star.groupBy(*month, *[c for pair in dimensions.values() for c in pair]).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("revenue")
    )
    codes = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(code).cast("int").alias("code"), F.col(label).alias("label"))
            for name, (code, label) in dimensions.items()
        ]
    )
    out = combined.select(*month, "trips", "revenue", F.inline(codes)).groupBy(*month, "dimension", "code", "label").agg(
        F.sum("trips").alias("trips"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("revenue")
    )
    whole = F.sum("revenue").over(Window.partitionBy(*month, "dimension")).cast("double")
    return out.withColumn("revenue_share", F.when(whole != 0, F.col("revenue").cast("double") / whole))
