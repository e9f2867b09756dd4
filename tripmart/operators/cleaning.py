"""Row filters, de-duplication and the two clean trip tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import calendar_parts, duration_minutes, total_surcharges
from tripmart.schemas import FULL_CLEAN_COLUMNS, FULL_TRIP_IDENTITY, STEPWISE_CLEAN_COLUMNS
from tripmart.session import written


def invalid_reasons() -> list[tuple[str, Column]]:
    """Reasons a staged trip fails the full profile's validity filter, in report order."""
    return [
        ("no_pickup", F.col("tpep_pickup_datetime").isNull()),
        ("no_dropoff", F.col("tpep_dropoff_datetime").isNull()),
        ("distance_null", F.col("trip_distance").isNull()),
        ("distance_negative", F.col("trip_distance") < 0),
        ("total_null", F.col("total_amount").isNull()),
        ("total_negative", F.col("total_amount") < 0),
    ]


def valid_trip() -> Column:
    """Both timestamps present, distance and total at least 0 (NULL fails, zero passes)."""
    return (
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & F.coalesce(F.col("trip_distance") >= 0, F.lit(False))
        & F.coalesce(F.col("total_amount") >= 0, F.lit(False))
    )


def filter_valid_trips(staged: DataFrame) -> DataFrame:
    """Staged full-profile trips that pass the validity filter, repeats included."""
    return staged.where(valid_trip())


def invalid_trips(staged: DataFrame) -> DataFrame:
    """Staged trips the validity filter rejects, each with the ordered list of reasons."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in invalid_reasons()]))
    return staged.where(~valid_trip()).withColumn("reasons", reasons)


def filter_complete_trips(staged: DataFrame) -> DataFrame:
    """Stepwise-staged trips with pickup, drop-off and total present; negative values pass."""
    return staged.where(
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & F.col("total_amount").isNotNull()
    )


#: So many hashes of repeated trips are broadcast at most, which bounds their memory.
FEW_REPEATED = 2_000_000


def distinct_trips(staged: DataFrame) -> DataFrame:
    """One copy of trips that agree on the 18 staged columns other than the flag (NULLs equal).

    Most trips have no copy, and these stay where they are: only the hashes of
    all trips are shuffled, to find those that occur more than once.  The trips
    behind them are then compared in full, so equal hashes of different trips
    do no harm.  Where more than ``FEW_REPEATED`` hashes repeat, all trips are
    shuffled and compared.
    """
    trips = staged.select(*FULL_TRIP_IDENTITY, F.xxhash64(*FULL_TRIP_IDENTITY).alias("_hash"))
    counts = trips.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies"))
    repeated = written(counts.where(F.col("_copies") > 1).select("_hash"), "repeated-trips")
    if repeated.count() > FEW_REPEATED:
        return staged.select(*FULL_TRIP_IDENTITY).distinct()
    once = trips.join(F.broadcast(repeated), "_hash", "left_anti")
    copied = trips.join(F.broadcast(repeated), "_hash", "left_semi").distinct()
    return once.unionByName(copied).select(*FULL_TRIP_IDENTITY)


def clean_trips_full(staged: DataFrame) -> DataFrame:
    """The full profile's 27-column clean table.

    Valid rows, made distinct on the 18 base columns first (the derived columns
    depend only on them), then calendar parts, duration and surcharge total.
    """
    base = distinct_trips(filter_valid_trips(staged))
    pickup = F.col("tpep_pickup_datetime")
    derived = base.select(
        "*",
        *calendar_parts(pickup, "trip_"),
        duration_minutes(pickup, "tpep_dropoff_datetime").alias("trip_duration_minutes"),
        total_surcharges().alias("total_surcharges"),
    )
    return derived.select(*FULL_CLEAN_COLUMNS)


def stepwise_pre_purge(staged: DataFrame) -> DataFrame:
    """Complete stepwise trips with duration and pickup parts; times, locations and flag dropped."""
    pickup = F.col("tpep_pickup_datetime")
    return filter_complete_trips(staged).select(
        "*",
        duration_minutes(pickup, "tpep_dropoff_datetime").alias("trip_duration_minutes"),
        *calendar_parts(pickup, "trip_"),
    ).select(*STEPWISE_CLEAN_COLUMNS)


DUPLICATE_GROUP_KEYS = [
    "trip_date",
    "vendorid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "trip_year",
    "trip_month",
    "trip_day",
    "trip_hour",
]

BUCKET_KEYS = ["trip_date", "vendorid", "trip_hour"]


def duplicate_groups(pre_purge: DataFrame) -> DataFrame:
    """Groups of look-alike trips (date, vendor, passengers, distance, fare, hour) with more than one row."""
    return pre_purge.groupBy(*DUPLICATE_GROUP_KEYS).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def _purged_buckets(groups: DataFrame) -> DataFrame:
    """Vendor-hour buckets holding a look-alike group.  Bounded by dates x vendors x 24."""
    return (
        groups.where(F.col("vendorid").isNotNull())
        .groupBy(*BUCKET_KEYS)
        .agg(F.count(F.lit(1)).alias("look_alike_groups"))
    )


def purge_duplicate_buckets(pre_purge: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Remove every trip whose date, vendor and hour hold a look-alike group.

    This empties the whole vendor-hour, look-alike or not.  Trips with a NULL
    vendor never match and stay.  The vendor-hours are few and written first,
    so the planner knows that it can broadcast them and leave the trips in place.
    """
    groups = duplicate_groups(pre_purge) if groups is None else groups
    buckets = written(_purged_buckets(groups).select(*BUCKET_KEYS), "emptied-hours")
    return pre_purge.join(buckets, BUCKET_KEYS, "left_anti").select(*pre_purge.columns)


def purged_bucket_report(pre_purge: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per purged vendor-hour bucket: its look-alike groups, and the trips and revenue removed."""
    groups = duplicate_groups(pre_purge) if groups is None else groups
    buckets = _purged_buckets(groups)
    removed = (
        pre_purge.where(F.col("vendorid").isNotNull())
        .groupBy(*BUCKET_KEYS)
        .agg(F.count(F.lit(1)).alias("rows_removed"), F.sum("total_amount").alias("revenue_removed"))
    )
    return buckets.join(removed, BUCKET_KEYS, "inner").select(
        *BUCKET_KEYS, "look_alike_groups", "rows_removed", "revenue_removed"
    )


def clean_trips_stepwise(staged: DataFrame) -> DataFrame:
    """The stepwise clean table: complete rows with derived parts, purged vendor-hours removed."""
    return purge_duplicate_buckets(stepwise_pre_purge(staged))
