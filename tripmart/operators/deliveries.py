"""Reports over the raw trip deliveries, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    calendar_parts,
    duration_minutes,
    hour_key,
    nan_to_null,
    round_half_even_int,
    to_decimal,
    total_surcharges,
    total_surcharges_with_tolls,
)
from tripmart.functions.labels import FULL_LABEL_SETS, INCREMENTAL_LABEL_SETS, decode_labels
from tripmart.operators.cleaning import filter_valid_trips
from tripmart.operators.staging import stage_trips_full
from tripmart.schemas import FULL_TRIP_IDENTITY, MONEY, TRIP_FILE_COLUMNS
from tripmart.session import written

PICKUP_COLUMN = "tpep_pickup_datetime"


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Per delivered monthly file: rows, NULL pickups, pickups outside the month, first and last pickup."""
    pickup = F.col(PICKUP_COLUMN)
    outside = pickup.isNotNull() & (F.date_format(pickup, "yyyy-MM") != F.col("file_month"))
    return raw.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup.isNull()).alias("null_pickups"),
        F.count_if(outside).alias("pickups_outside_month"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )


def late_trip_records(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, by file month and pickup month."""
    pickup = F.col(PICKUP_COLUMN)
    month = F.date_format(pickup, "yyyy-MM")
    return (
        raw.where(pickup.isNotNull())
        .withColumn("pickup_month", month)
        .where(F.col("pickup_month") != F.col("file_month"))
        .groupBy("file_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(pickup).alias("earliest_pickup"),
            F.max(pickup).alias("latest_pickup"),
        )
    )


RESENT_IDENTITY = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "total_amount",
]


def resent_trip_records(raw: DataFrame) -> DataFrame:
    """Records (equal on all 19 trip columns, NULL = NULL, NaN = NaN) delivered in two or more files.

    Few are, so only a hash and the month of each row are shuffled at first.
    Rows whose hash occurs in two months are then grouped by all columns.
    """
    rows = raw.withColumn("_hash", F.xxhash64(*TRIP_FILE_COLUMNS))
    months = rows.groupBy("_hash").agg(F.min("file_month").alias("first"), F.max("file_month").alias("last"))
    # Written first: its size then decides how the trips are joined with it.
    again = written(months.where("first < last").select("_hash"), "resent-hashes")
    grouped = rows.join(again, "_hash", "left_semi").groupBy(*TRIP_FILE_COLUMNS).agg(
        F.array_sort(F.collect_set("file_month")).alias("file_months"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.where(F.size("file_months") >= 2).select(*RESENT_IDENTITY, "file_months", "copies")


def pickup_time_parts(raw: DataFrame) -> DataFrame:
    """Calendar parts, weekday (Sunday 0) and YYYYMMDDHH hour key of every non-NULL pickup."""
    pickup = F.col(PICKUP_COLUMN)
    return raw.where(pickup.isNotNull()).select(
        pickup.alias("pickup_datetime"),
        *calendar_parts(pickup, "trip_"),
        hour_key(F.year(pickup), F.month(pickup), F.dayofmonth(pickup), F.hour(pickup)).alias("hour_key"),
    )


def trip_duration_and_surcharges(raw: DataFrame) -> DataFrame:
    """Duration in minute boundaries crossed and both surcharge totals, per raw trip."""
    pickup = F.col(PICKUP_COLUMN)
    money = ["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
    staged = raw.select(
        pickup,
        "tpep_dropoff_datetime",
        *[to_decimal(c, MONEY).alias(f"_d_{c}") for c in money],
        *[nan_to_null(c).alias(f"_f_{c}") for c in ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]],
    )
    return staged.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        duration_minutes(pickup, "tpep_dropoff_datetime").alias("duration_minutes"),
        total_surcharges([f"_d_{c}" for c in money]).alias("surcharges_no_tolls"),
        total_surcharges_with_tolls(
            [f"_f_{c}" for c in ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]]
        ).alias("surcharges_with_tolls"),
    )


_CODE_SOURCES = [("vendor", "VendorID"), ("rate_code", "RatecodeID"), ("payment_type", "payment_type")]


def decode_code_labels(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL code with its label under the full and the incremental label sets."""
    stacked = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("code_type"), round_half_even_int(F.col(c).cast("double")).alias("code"))
                    for name, c in _CODE_SOURCES
                ]
            )
        )
    )
    codes = stacked.where(F.col("code").isNotNull()).distinct()
    full = incremental = None
    for name, _ in _CODE_SOURCES:
        is_type = F.col("code_type") == name
        f_labels, f_default = FULL_LABEL_SETS[name]
        i_labels, i_default = INCREMENTAL_LABEL_SETS[name]
        f = decode_labels(F.col("code"), f_labels, f_default)
        i = decode_labels(F.col("code"), i_labels, i_default)
        full = F.when(is_type, f) if full is None else full.when(is_type, f)
        incremental = F.when(is_type, i) if incremental is None else incremental.when(is_type, i)
    return codes.select("code_type", "code", full.alias("full_label"), incremental.alias("incremental_label"))


def narrow_numeric_codes(raw: DataFrame, columns: tuple[str, ...] = ("passenger_count", "RatecodeID")) -> DataFrame:
    """Per column and distinct non-NULL, non-NaN value: the INT it narrows to (ties to even) and its row count.

    Counting happens before narrowing, on the distinct values, so the
    rounding runs once per value; an out-of-range value fails the job.
    """
    stacked = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).alias("value")) for c in columns]))
    )
    counted = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "value", round_half_even_int("value").alias("as_int"), "rows")


def late_row_impact(raw: DataFrame) -> DataFrame:
    """How much each later monthly file changed a day's summary: ``pickup_date, file_month, trips_before, added_...``.

    A trip belongs to the first file that delivered it, as the warehouse keeps
    one copy of each, so a file adds to a day the trips that it is the first to
    deliver.  Only trips that reach the star view count, and only files later
    than the day's own month are listed.  Trips are compared once, whatever the
    number of files.
    """
    trips = filter_valid_trips(stage_trips_full(raw, also=("file_month",))).dropna(subset=["vendorid", "ratecodeid", "payment_type"])
    first = trips.groupBy(*FULL_TRIP_IDENTITY).agg(F.min("file_month").alias("file_month"))
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    added = first.groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"), "file_month").agg(
        F.count(F.lit(1)).alias("added_trips"),
        total("passenger_count", "bigint").alias("added_passengers"),
        total("trip_distance", "decimal(20,3)").alias("added_distance"),
        total("total_amount", "decimal(20,2)").alias("added_revenue"),
    )
    earlier = Window.partitionBy("pickup_date").orderBy("file_month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("added_trips").over(earlier), F.lit(0)).cast("bigint")
    changes = added.select("pickup_date", "file_month", before.alias("trips_before"), *added.columns[2:])
    return changes.where(F.col("file_month") > F.date_format("pickup_date", "yyyy-MM"))
