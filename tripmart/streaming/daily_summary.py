"""The full-profile daily summary kept current while trip files stream in.

Rows are staged and filtered as in the full rebuild, and dropped when a code is
NULL, as the fact's inner joins drop them.  The trips of every micro-batch are
added to a table sorted by pickup time; then only the days that they touch are
summed anew, from the distinct trips stored for those days.  So a late row
updates its day however late it comes, a trip sent again counts once, a
replayed micro-batch changes nothing, and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import within_days
from tripmart.operators.cleaning import filter_valid_trips
from tripmart.operators.staging import stage_trips_full
from tripmart.schemas import FULL_TRIP_IDENTITY
from tripmart.sources.store import TableStore
from tripmart.streaming.trip_files import trip_file_stream

SUMMARY_TABLE = "daily_summary"
TRIPS_TABLE = "daily_summary_trips"


def counted_trips(files: DataFrame) -> DataFrame:
    """The valid trips with all three codes, in the columns that tell trips apart; repeats stay."""
    trips = filter_valid_trips(stage_trips_full(files.drop("file_month"))).select(*FULL_TRIP_IDENTITY)
    return trips.dropna(subset=["vendorid", "ratecodeid", "payment_type"])


def totals_by_day(trips: DataFrame) -> DataFrame:
    """Daily totals of the distinct trips."""
    return trips.distinct().groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.sum("trip_distance").cast(T.DecimalType(20, 3)).alias("total_trip_distance"),
        F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("total_revenue"),
    )


def add_trip_files(store: TableStore, files: DataFrame) -> None:
    """Bring table ``daily_summary`` up to date with further raw trips."""
    added = store.append(TRIPS_TABLE, counted_trips(files).repartitionByRange("tpep_pickup_datetime"))
    days = [r[0] for r in added.select(F.col("tpep_pickup_datetime").cast("date")).distinct().collect()]  # a row for each day
    totals = totals_by_day(store.table(TRIPS_TABLE).where(within_days(F.col("tpep_pickup_datetime"), days)))
    if store.exists(SUMMARY_TABLE):
        untouched = store.table(SUMMARY_TABLE).where(~within_days(F.col("pickup_date").cast("timestamp_ntz"), days))
        totals = untouched.union(totals)
    store.replace(SUMMARY_TABLE, totals)


def stream_daily_summary(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, run_until_idle: bool = True, files_per_batch: int = 1
):
    """Maintain table ``daily_summary`` in ``store`` from trip files landing in ``landing``, ``files_per_batch`` at a time."""

    writer = (
        trip_file_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(lambda files, _: add_trip_files(store, files))
        .option("checkpointLocation", checkpoint)
    )
    if run_until_idle:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def current_summary(store: TableStore) -> DataFrame:
    return store.table(SUMMARY_TABLE).orderBy("pickup_date")
