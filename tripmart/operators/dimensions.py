"""Dimensions: code dimensions, pickup-time dimensions and incremental merges.

Dimensions hold only the values seen in the data; they are not complete code
lists or calendars.  Keys are numbered in natural-key order, so a rebuild on
the same input gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import day_of_week, hour_key, trip_date
from tripmart.functions.labels import FULL_LABEL_SETS, INCREMENTAL_LABEL_SETS, decode_labels
from tripmart.operators.keys import assign_surrogate_keys
from tripmart.schemas import CODE_DIMENSIONS
from tripmart.session import written


def dimension_values(trips: DataFrame, *others: str | Column) -> DataFrame:
    """The combinations of codes and ``others`` that occur in ``trips``, as a small written table.

    Dimensions hold only distinct values, so all code dimensions of a build can
    be made from this table, and the trips are read once for them.
    """
    codes = [code for _, _, code, _ in CODE_DIMENSIONS.values()]
    return written(trips.select(*codes, *others).distinct(), "dimension-values")


def code_dimension(trips: DataFrame, dimension: str, label_sets=FULL_LABEL_SETS) -> DataFrame:
    """One row per distinct non-NULL code of ``dimension`` in ``trips``, with label and key.

    ``dimension`` is 'vendor', 'rate_code' or 'payment_type'; codes must already be INT.
    """
    _, key, code, label = CODE_DIMENSIONS[dimension]
    labels, default = label_sets[dimension]
    codes = trips.select(code).where(F.col(code).isNotNull()).distinct()
    named = codes.withColumn(label, decode_labels(F.col(code), labels, default))
    return assign_surrogate_keys(named, key, [code], rows_distinct=True, bucket_by=F.col(code))


def dim_vendor(trips: DataFrame) -> DataFrame:
    return code_dimension(trips, "vendor")


def dim_rate_code(trips: DataFrame) -> DataFrame:
    return code_dimension(trips, "rate_code")


def dim_payment_type(trips: DataFrame) -> DataFrame:
    return code_dimension(trips, "payment_type")


def dim_datetime_hourly(clean: DataFrame) -> DataFrame:
    """The full profile's pickup-hour dimension: one row per pickup hour in the clean trips."""
    parts = ["date", "year", "quarter", "month", "day", "hour", "dow"]
    hours = clean.select(*[F.col(f"trip_{p}").alias(f"pickup_{p}") for p in parts]).distinct()
    return assign_surrogate_keys(
        hours, "datetime_key", ["pickup_date", "pickup_hour"], rows_distinct=True, bucket_by=F.col("pickup_date")
    )


def dim_datetime_hour_key(clean_stepwise: DataFrame) -> DataFrame:
    """The stepwise pickup-hour dimension, keyed by the number YYYYMMDDHH, without quarter."""
    return clean_stepwise.select(
        hour_key("trip_year", "trip_month", "trip_day", "trip_hour").alias("datetime_key"),
        F.col("trip_date").alias("pickup_date"),
        F.col("trip_year").alias("pickup_year"),
        F.col("trip_month").alias("pickup_month"),
        F.col("trip_day").alias("pickup_day"),
        F.col("trip_hour").alias("pickup_hour"),
        F.col("trip_dow").alias("pickup_dow"),
    ).distinct()


def _timestamp_members(timestamps: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return timestamps.select(
        ts,
        trip_date(ts).alias("pickup_date"),
        F.hour(ts).alias("pickup_hour"),
        day_of_week(ts).alias("pickup_dow"),
    )


def distinct_pickups(trips: DataFrame, column: str = "tpep_pickup_datetime") -> DataFrame:
    return trips.select(F.col(column).alias("pickup_datetime")).where(F.col("pickup_datetime").isNotNull()).distinct()


def dim_datetime_timestamp(trips: DataFrame, column: str = "tpep_pickup_datetime", start: int = 1) -> DataFrame:
    """The incremental pickup-time dimension: one row per distinct non-NULL pickup timestamp."""
    members = _timestamp_members(distinct_pickups(trips, column))
    return assign_surrogate_keys(
        members, "datetime_key", ["pickup_datetime"], start=start, rows_distinct=True, bucket_by=F.col("pickup_date")
    )


def _next_key(dim: DataFrame, key: str):
    """One more than the largest key, as a scalar subquery evaluated with the job."""
    return dim.select((F.coalesce(F.max(key), F.lit(0)) + 1).cast("long")).scalar()


def merge_new_members(dim: DataFrame, batch: DataFrame, dimension: str) -> DataFrame:
    """Add the batch's unseen non-NULL codes with a NULL label and keys above the largest key.

    Existing rows keep their keys and labels, even NULL labels.
    """
    _, key, code, label = CODE_DIMENSIONS[dimension]
    seen = batch.select(code).where(F.col(code).isNotNull()).distinct()
    new = seen.join(dim.select(code), code, "left_anti").withColumn(label, F.lit(None).cast("string"))
    new = assign_surrogate_keys(new, key, [code], start=_next_key(dim, key), rows_distinct=True, bucket_by=F.col(code))
    return dim.select(key, code, label).unionByName(new)


def backfill_labels(dim: DataFrame, dimension: str, label_sets=INCREMENTAL_LABEL_SETS) -> DataFrame:
    """Fill only NULL labels from the label set; existing labels stay even if they differ."""
    _, key, code, label = CODE_DIMENSIONS[dimension]
    labels, default = label_sets[dimension]
    return dim.withColumn(label, F.coalesce(F.col(label), decode_labels(F.col(code), labels, default)))


TIME_MEMBER_COLUMNS = ["datetime_key", "pickup_datetime", "pickup_date", "pickup_hour", "pickup_dow"]


def new_pickup_times(dim: DataFrame, batch: DataFrame, start=None, column: str = "tpep_pickup_datetime") -> DataFrame:
    """Only the batch's unseen pickup timestamps, keyed from ``start`` (default: the largest key plus one).

    The anti-join against the existing dimension is a shuffle join when the
    dimension is large; only the batch's distinct timestamps cross it.
    """
    new = distinct_pickups(batch, column).join(dim.select("pickup_datetime"), "pickup_datetime", "left_anti")
    keyed = assign_surrogate_keys(
        _timestamp_members(new),
        "datetime_key",
        ["pickup_datetime"],
        start=_next_key(dim, "datetime_key") if start is None else start,
        rows_distinct=True,
        bucket_by=F.col("pickup_date"),
        few_buckets=True,
    )
    return keyed.select(*TIME_MEMBER_COLUMNS)


def merge_pickup_times(dim: DataFrame, batch: DataFrame, column: str = "tpep_pickup_datetime") -> DataFrame:
    """Add the batch's unseen pickup timestamps with keys above the largest key; existing rows unchanged."""
    return dim.select(*TIME_MEMBER_COLUMNS).unionByName(new_pickup_times(dim, batch, column=column))

