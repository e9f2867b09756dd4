"""Trip facts: codes swapped for dimension keys.

All joins are inner equi-joins against dimensions.  Dimensions are written
tables, so the planner knows their size: it broadcasts those under the
broadcast threshold and joins larger ones (such as a timestamp dimension that
grows with the data) by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import hour_key, round_half_even_int, to_decimal, total_surcharges_with_tolls
from tripmart.operators.keys import append_keys, assign_surrogate_keys
from tripmart.schemas import (
    FULL_CLEAN_BASE_COLUMNS,
    FULL_FACT_COLUMNS,
    INCREMENTAL_FACT_COLUMNS,
    INCREMENTAL_FACT_MEASURES,
    MONEY,
    STEPWISE_FACT_COLUMNS,
)

CODES = ["vendorid", "ratecodeid", "payment_type"]


def _codes_present(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    cond = None
    for c in [*CODES, *extra]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def assign_trip_keys(clean: DataFrame, start: int = 1) -> DataFrame:
    """Give each clean trip a unique BIGINT ``trip_key`` that does not depend on partitioning.

    Clean trips are distinct on their 18 base columns, which order them totally.
    """
    return assign_surrogate_keys(clean, "trip_key", FULL_CLEAN_BASE_COLUMNS, start=start, rows_distinct=True)


def build_fact_full(
    clean: DataFrame,
    dim_vendor: DataFrame,
    dim_rate_code: DataFrame,
    dim_payment_type: DataFrame,
    dim_datetime: DataFrame,
) -> DataFrame:
    """The full profile's fact: one row per clean trip whose three codes are all present.

    ``clean`` is the written clean table; keys come from row positions in it, so no trip moves.
    """
    trips = append_keys(_codes_present(clean), "trip_key")
    hours = dim_datetime.select(
        F.col("datetime_key"),
        F.col("pickup_date").alias("trip_date"),
        F.col("pickup_year").alias("trip_year"),
        F.col("pickup_month").alias("trip_month"),
        F.col("pickup_day").alias("trip_day"),
        F.col("pickup_hour").alias("trip_hour"),
    )
    joined = (
        trips.join(dim_vendor.select("vendor_key", "vendorid"), "vendorid")
        .join(dim_rate_code.select("ratecode_key", "ratecodeid"), "ratecodeid")
        .join(dim_payment_type.select("payment_type_key", "payment_type"), "payment_type")
        .join(hours, ["trip_date", "trip_year", "trip_month", "trip_day", "trip_hour"])
    )
    return joined.withColumn("trip_duration_minutes", F.col("trip_duration_minutes").cast("int")).select(
        *FULL_FACT_COLUMNS
    )


def narrow_codes(df: DataFrame, codes: list[str] = CODES) -> DataFrame:
    """Codes as INT, rounded half to even, as an insert into an INT column does."""
    return df.withColumns({c: round_half_even_int(c) for c in codes})


def build_fact_stepwise(
    clean: DataFrame,
    dim_vendor: DataFrame,
    dim_rate_code: DataFrame,
    dim_payment_type: DataFrame,
    dim_datetime: DataFrame,
) -> DataFrame:
    """The stepwise fact on computed keys: the hour number, the rate code rounded to INT.

    Vendor and payment codes match their dimension's INT code by value.  The
    surcharge total includes tolls and is NULL when any part is NULL.  Trips
    may repeat, and each copy gets its own key.  ``clean`` is the written clean
    table; keys come from row positions in it.
    """
    rows = append_keys(_codes_present(clean), "trip_key").withColumns(
        {
            "datetime_key": hour_key("trip_year", "trip_month", "trip_day", "trip_hour"),
            "_rate": round_half_even_int("ratecodeid"),
            "total_surcharges": total_surcharges_with_tolls(),
        }
    )
    vendors = dim_vendor.select("vendor_key", F.col("vendorid").alias("_vendor"))
    payments = dim_payment_type.select("payment_type_key", F.col("payment_type").alias("_payment"))
    joined = (
        rows.join(vendors, F.col("vendorid") == F.col("_vendor"))
        .join(dim_rate_code.select("ratecode_key", F.col("ratecodeid").alias("_rate")), "_rate")
        .join(payments, F.col("payment_type") == F.col("_payment"))
        .join(dim_datetime.select("datetime_key"), "datetime_key")
    )
    return joined.select(*STEPWISE_FACT_COLUMNS)


def build_fact_incremental(
    batch: DataFrame,
    dim_vendor: DataFrame,
    dim_rate_code: DataFrame,
    dim_payment_type: DataFrame,
    dim_datetime: DataFrame,
    start: int = 1,
) -> DataFrame:
    """Incremental fact rows straight from conformed raw trips.

    Keys are looked up by code (rate code rounded half to even) and by the
    exact pickup timestamp.  Passengers narrow to INT (ties to even), the other
    measures to DECIMAL(10,2).  No validity filter and no de-duplication.
    ``batch`` is the written raw batch; keys come from row positions in it.
    """
    rows = append_keys(_codes_present(batch, ["tpep_pickup_datetime"]), "trip_key", start)
    rows = rows.withColumn("_rate", round_half_even_int("ratecodeid"))
    joined = (
        rows.join(dim_vendor.select("vendor_key", "vendorid"), "vendorid")
        .join(
            dim_rate_code.select("ratecode_key", F.col("ratecodeid").alias("_rate")),
            "_rate",
        )
        .join(dim_payment_type.select("payment_type_key", "payment_type"), "payment_type")
        .join(
            dim_datetime.select(
                F.col("datetime_key").alias("pickup_datetime_key"),
                F.col("pickup_datetime").alias("tpep_pickup_datetime"),
            ),
            "tpep_pickup_datetime",
        )
    )
    measures = [round_half_even_int("passenger_count").alias("passenger_count")] + [
        to_decimal(c, MONEY).alias(c) for c in INCREMENTAL_FACT_MEASURES
    ]
    keys = ["trip_key", "vendor_key", "ratecode_key", "payment_type_key", "pickup_datetime_key"]
    return joined.select(*keys, *measures).select(*INCREMENTAL_FACT_COLUMNS)
