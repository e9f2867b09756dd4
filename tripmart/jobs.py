"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a session and the folder holding ``trip_records.parquet``,
``trip_csv_rows.parquet`` and the ``dw_*`` tables, runs on the whole tables and
returns its result as a DataFrame.  Jobs that write tables do so in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import labels as _labels
from tripmart.operators import cleaning, deliveries, quality, serving, staging
from tripmart.operators import dimensions as dims
from tripmart.operators.facts import assign_trip_keys as _assign_trip_keys
from tripmart.operators.facts import build_fact_incremental as _fact_incremental
from tripmart.plans import incremental as inc
from tripmart.plans.compare import profile_daily_comparison as _compare
from tripmart.plans.full import FullWarehouse, build_warehouse_full as _build_full, sanity_checks
from tripmart.plans.stepwise import StepwiseWarehouse
from tripmart.plans.stepwise import build_warehouse_stepwise as _build_stepwise
from tripmart.schemas import DECLARED_DIMENSIONS, FULL_CLEAN_BASE_COLUMNS, TRIP_FILE_COLUMNS
from tripmart.session import fresh_dir
from tripmart.sources import csv_text, jdbc
from tripmart.sources.parquet import read_table, read_trips_parquet as _read_trips
from tripmart.sources.store import TableStore

SUMMARY_START, SUMMARY_END = "2023-01-01", "2023-06-30"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered raw trip records of ``data_dir``."""
    return _read_trips(spark, f"{data_dir.rstrip('/')}/trip_records.parquet")


def staged_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips in full-profile staging types (lazy)."""
    return staging.stage_trips_full(trips(spark, data_dir))


def staged_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips in stepwise staging types (lazy)."""
    return staging.stage_trips_stepwise(trips(spark, data_dir))


def full_warehouse(spark: SparkSession, data_dir: str) -> FullWarehouse:
    """Build the full-profile warehouse from the delivered trips in a fresh folder."""
    store = TableStore(spark, fresh_dir(spark, "full-warehouse"))
    return _build_full(trips(spark, data_dir), store)


# -- raw deliveries -----------------------------------------------------------
def read_trips_parquet(spark, data_dir):
    """Every raw trip record as stored, with the month of the file that delivered it."""
    return trips(spark, data_dir)


def file_row_counts(spark, data_dir):
    """Per delivered monthly file: rows, NULL pickups, pickups outside the month, first and last pickup; for reconciling loads."""
    return deliveries.file_row_counts(trips(spark, data_dir))


def late_trip_records(spark, data_dir):
    """Records whose pickup month differs from their file's month, counted per file month and pickup month."""
    return deliveries.late_trip_records(trips(spark, data_dir))


def late_row_impact(spark, data_dir):
    """Per day and later monthly file: what the file added to the day's summary, to decide when a month can be closed."""
    return deliveries.late_row_impact(trips(spark, data_dir))


def resent_trip_records(spark, data_dir):
    """Trip records delivered again in more than one monthly file, with the months and the number of copies."""
    return deliveries.resent_trip_records(trips(spark, data_dir))


def pickup_time_parts(spark, data_dir):
    """Calendar parts, Sunday-based weekday and YYYYMMDDHH hour key of every pickup, as the time dimensions use them."""
    return deliveries.pickup_time_parts(trips(spark, data_dir))


def trip_duration_and_surcharges(spark, data_dir):
    """Per trip: minutes (boundaries crossed) and the surcharge totals with and without tolls."""
    return deliveries.trip_duration_and_surcharges(trips(spark, data_dir))


def decode_code_labels(spark, data_dir):
    """Every vendor, rate and payment code seen, labelled under the full and the incremental label sets."""
    return deliveries.decode_code_labels(trips(spark, data_dir))


def narrow_numeric_codes(spark, data_dir):
    """Per double-typed code or count value: the INT it narrows to (ties to even) and how many rows hold it."""
    return deliveries.narrow_numeric_codes(trips(spark, data_dir))


def select_required_columns(spark, data_dir):
    """The 18 required trip columns in order; fails naming every missing one."""
    return staging.select_required(trips(spark, data_dir))


def normalize_column_names(spark, data_dir):
    """Trip columns under lower-case names in file order, values untouched."""
    return staging.normalize_names(trips(spark, data_dir))


def fill_missing_passengers(spark, data_dir):
    """Raw trips with a missing passenger count set to 0."""
    return staging.fill_passenger_count(trips(spark, data_dir))


def conform_trips_incremental(spark, data_dir):
    """Raw trips conformed to the incremental loader's 18-column raw table."""
    return staging.conform_trips_incremental(trips(spark, data_dir))


# -- full profile, stage by stage (lazy) ----------------------------------------
def stage_trips_full(spark, data_dir):
    """Raw trips in the full profile's staging types."""
    return staged_full(spark, data_dir)


def filter_valid_trips(spark, data_dir):
    """Staged trips with both times present and non-negative distance and total."""
    return cleaning.filter_valid_trips(staged_full(spark, data_dir))


def distinct_trips(spark, data_dir):
    """One copy of staged trips that agree on everything but the store-and-forward flag."""
    return cleaning.distinct_trips(staged_full(spark, data_dir))


def quarantine_invalid_trips(spark, data_dir):
    """Rejected staged trips with their reasons, written to their own table and read back."""
    store = TableStore(spark, fresh_dir(spark, "quarantine"))
    return store.replace("quarantined_trips", cleaning.invalid_trips(staged_full(spark, data_dir)))


def clean_trips_full(spark, data_dir):
    """The clean table, written once and read back."""
    store = TableStore(spark, fresh_dir(spark, "clean"))
    return store.replace("taxi_trips_clean", cleaning.clean_trips_full(staged_full(spark, data_dir)))


def _clean(spark, data_dir):
    return cleaning.clean_trips_full(staged_full(spark, data_dir))


def dim_vendor_full(spark, data_dir):
    """The vendor dimension of the clean trips, keyed in code order."""
    return dims.dim_vendor(_clean(spark, data_dir))


def dim_rate_code_full(spark, data_dir):
    """The rate-code dimension of the clean trips, keyed in code order."""
    return dims.dim_rate_code(_clean(spark, data_dir))


def dim_payment_type_full(spark, data_dir):
    """The payment-type dimension of the clean trips, keyed in code order."""
    return dims.dim_payment_type(_clean(spark, data_dir))


def dim_datetime_hourly(spark, data_dir):
    """The pickup-hour dimension of the clean trips, keyed in date and hour order."""
    return dims.dim_datetime_hourly(_clean(spark, data_dir))


def assign_trip_keys(spark, data_dir):
    """Clean trips with trip keys that do not depend on partitioning or evaluation."""
    clean = clean_trips_full(spark, data_dir).select(*FULL_CLEAN_BASE_COLUMNS)
    return _assign_trip_keys(clean)


def fact_join_loss_by_day(spark, data_dir):
    """Per trip date: clean trips, those reaching the fact, and the trips and revenue lost to NULL codes."""
    return quality.fact_join_loss_by_day(_clean(spark, data_dir))


def trip_map_view(spark, data_dir):
    """The map view over the written clean table, registered under its view name."""
    return serving.map_view(clean_trips_full(spark, data_dir), register=True)


def pickup_zone_summary(spark, data_dir):
    """Per pickup zone: trips, passengers, distance and revenue from the map view."""
    return serving.pickup_zone_summary(trip_map_view(spark, data_dir))


def zone_pair_flows(spark, data_dir):
    """Per pickup and drop-off zone pair: trips, distance, revenue and minutes from the clean trips."""
    return serving.zone_pair_flows(clean_trips_full(spark, data_dir))


# -- full profile, over a built warehouse -------------------------------------------
def build_fact_full(spark, data_dir):
    """The full-profile fact table of a fresh rebuild."""
    return full_warehouse(spark, data_dir).fact


def star_view(spark, data_dir):
    """The star view of a fresh rebuild, registered under its view name."""
    return full_warehouse(spark, data_dir).star_view(register=True)


def build_warehouse_full(spark, data_dir):
    """Rebuild the warehouse, run its sanity checks, and return the star view."""
    wh = full_warehouse(spark, data_dir)
    for check in sanity_checks(wh).values():
        check.collect()
    return wh.star_view(register=True)


def publish_warehouse_tables(spark, data_dir, schema="taxi_dw"):
    """Rebuild the warehouse under fixed names in one schema, for SQL clients, and return its data dictionary."""
    store = TableStore(spark, fresh_dir(spark, schema), schema)
    return _build_full(trips(spark, data_dir), store).data_dictionary()


def trips_in_date_range(spark, data_dir, start="2023-02-27", end="2023-03-05"):
    """Star-view trips picked up between two dates, both included; bounds travel as values."""
    star = full_warehouse(spark, data_dir).star_view(start=start, end=end)
    return serving.trips_in_date_range(star, start, end)


def daily_summary(spark, data_dir, start=SUMMARY_START, end=SUMMARY_END):
    """Per pickup date in range: trips, passengers, distance and revenue, ordered by date."""
    star = full_warehouse(spark, data_dir).star_view(start=start, end=end)
    return serving.daily_summary(star, start, end)


def hourly_demand_profile(spark, data_dir):
    """Per pickup weekday and hour: trips, revenue and the dates they fall on."""
    return serving.hourly_demand_profile(full_warehouse(spark, data_dir).star_view())


def daily_trip_percentiles(spark, data_dir):
    """Per pickup date: trips and the distance and fare percentiles of the dashboard's box plots."""
    return serving.daily_trip_percentiles(full_warehouse(spark, data_dir).star_view())


def monthly_revenue_by_code(spark, data_dir):
    """Per pickup month and vendor, rate or payment code: trips, revenue and revenue share."""
    return serving.monthly_revenue_by_code(full_warehouse(spark, data_dir).star_view())


def layer_row_counts(spark, data_dir):
    """Row counts of staging, clean table and fact, for reconciliation."""
    return full_warehouse(spark, data_dir).layer_row_counts()


def null_key_audit(spark, data_dir):
    """NULLs in each foreign key of the fact (0 on a correct build)."""
    return full_warehouse(spark, data_dir).null_key_audit()


def amount_stats(spark, data_dir):
    """Minimum, maximum and exact mean total amount of the fact."""
    return full_warehouse(spark, data_dir).amount_stats()


def approx_amount_quantiles(spark, data_dir):
    """Approximate quantiles of the fact's total amounts, in one pass."""
    return quality.approx_amount_quantiles(full_warehouse(spark, data_dir).fact)


def export_daily_summary_csv(spark, data_dir, start="2023-01-01", end="2023-01-31"):
    """The January summary, exported as one ordered CSV file under the work folder."""
    summary = serving.daily_summary(full_warehouse(spark, data_dir).star_view(start=start, end=end), start, end)
    csv_text.export_summary_csv(summary, fresh_dir(spark, "taxi_daily_summary") + ".csv")
    return summary


# -- stepwise profile -----------------------------------------------------------
def stage_trips_stepwise(spark, data_dir):
    """Raw trips in the stepwise profile's all-double staging types."""
    return staged_stepwise(spark, data_dir)


def filter_complete_trips(spark, data_dir):
    """Stepwise-staged trips with pickup, drop-off and total present."""
    return cleaning.filter_complete_trips(staged_stepwise(spark, data_dir))


def _pre_purge(spark, data_dir):
    return cleaning.stepwise_pre_purge(staged_stepwise(spark, data_dir))


def clean_trips_stepwise(spark, data_dir):
    """The stepwise clean table: complete trips with derived parts, purged vendor-hours removed."""
    return cleaning.purge_duplicate_buckets(_pre_purge(spark, data_dir))


def duplicate_groups(spark, data_dir):
    """Groups of look-alike stepwise trips with more than one row."""
    return cleaning.duplicate_groups(_pre_purge(spark, data_dir))


def purge_duplicate_buckets(spark, data_dir):
    """The vendor-hours the stepwise duplicate removal empties, with trips and revenue removed."""
    return cleaning.purged_bucket_report(_pre_purge(spark, data_dir))


def dim_datetime_hour_key(spark, data_dir):
    """The stepwise pickup-hour dimension keyed by the number YYYYMMDDHH."""
    return dims.dim_datetime_hour_key(clean_trips_stepwise(spark, data_dir))


def stepwise_warehouse(spark: SparkSession, data_dir: str) -> StepwiseWarehouse:
    """Build the stepwise warehouse from the raw trips in a fresh folder."""
    wh = StepwiseWarehouse(TableStore(spark, fresh_dir(spark, "stepwise-trips")))
    wh.load_staging_frame(staged_stepwise(spark, data_dir))
    return wh.build()


def build_fact_stepwise(spark, data_dir):
    """The stepwise fact over the raw trips, on computed keys."""
    return stepwise_warehouse(spark, data_dir).fact


def csv_rows(spark, data_dir):
    """The delivered CSV lines, split into their text fields."""
    return read_table(spark, data_dir, "trip_csv_rows")


def build_warehouse_stepwise(spark, data_dir):
    """All stepwise steps from the CSV deliveries; fact rows with their codes."""
    store = TableStore(spark, fresh_dir(spark, "stepwise-warehouse"))
    return _build_stepwise(csv_rows(spark, data_dir), store).fact_with_codes()


def stepwise_sanity_checks(spark, data_dir):
    """The checks that end a stepwise rebuild from the CSV deliveries: row counts, NULL keys, total amounts."""
    store = TableStore(spark, fresh_dir(spark, "stepwise-warehouse"))
    return _build_stepwise(csv_rows(spark, data_dir), store).store.table("sanity_checks")


# -- CSV deliveries -----------------------------------------------------------
def ingest_trip_csv(spark, data_dir):
    """Loaded staging rows; quarantined lines are written to their own table beside them."""
    store = TableStore(spark, fresh_dir(spark, "csv-ingest"))
    return StepwiseWarehouse(store).load_staging(csv_rows(spark, data_dir))


def coerce_numeric_fields(spark, data_dir):
    """The 14 numeric CSV fields as doubles, unparseable text as NULL."""
    return csv_text.coerce_numeric_fields(csv_rows(spark, data_dir))


def csv_field_faults(spark, data_dir):
    """Per CSV file and field: empty, blank, NaN and unparseable values, and quarantined lines."""
    return csv_text.csv_field_faults(csv_rows(spark, data_dir))


def convert_trips_parquet_to_csv(spark, data_dir):
    """Write the trips as CSV, one folder per file month, and return the written lines as text."""
    path = fresh_dir(spark, "trips-csv")
    csv_text.parquet_to_csv(trips(spark, data_dir), path)
    return csv_text.read_csv_text(spark, path, TRIP_FILE_COLUMNS + ["file_month"]).select(
        "file_month", *TRIP_FILE_COLUMNS
    )


# -- incremental profile ----------------------------------------------------------
def incremental_seed(spark, data_dir, store: TableStore | None = None) -> inc.IncrementalWarehouse:
    """An incremental warehouse seeded with the dimensions of the earlier load."""
    store = store or TableStore(spark, fresh_dir(spark, "incremental-warehouse"))
    return inc.seeded(
        store,
        read_table(spark, data_dir, "dw_vendor"),
        read_table(spark, data_dir, "dw_rate_code"),
        read_table(spark, data_dir, "dw_payment_type"),
        read_table(spark, data_dir, "dw_pickup_time"),
    )


def dim_datetime_timestamp(spark, data_dir):
    """A pickup-time dimension built from scratch: one row per distinct pickup timestamp."""
    return dims.dim_datetime_timestamp(trips(spark, data_dir))


def merge_new_dimension_members(spark, data_dir):
    """The earlier load's code dimensions with the trips' unseen codes added."""
    seed = incremental_seed(spark, data_dir)
    conformed = staging.conform_trips_incremental(trips(spark, data_dir))
    return inc.as_members(inc.merge_code_dimensions(seed.seed_codes, conformed))


def backfill_dimension_labels(spark, data_dir):
    """The merged code dimensions with missing labels filled."""
    seed = incremental_seed(spark, data_dir)
    codes, _ = inc.merged_dimensions_for(seed, staging.conform_trips_incremental(trips(spark, data_dir)))
    return inc.as_members(codes)


def merge_pickup_time_members(spark, data_dir):
    """The earlier load's pickup-time dimension with the trips' unseen timestamps added."""
    seed = incremental_seed(spark, data_dir)
    return dims.merge_pickup_times(seed.seed_times, trips(spark, data_dir))


def _incremental_one_batch(spark, data_dir) -> tuple[TableStore, dict[str, DataFrame], DataFrame]:
    """All trips as one batch: the store, its dimensions and the fact, written but not yet visible to other readers."""
    seed = incremental_seed(spark, data_dir)
    store = seed.store
    batch = store.replace(inc.RAW_TABLE, staging.conform_trips_incremental(trips(spark, data_dir)), defer=True)
    codes, times = inc.merged_dimensions_for(seed, batch)
    written = store.replace_all(
        {
            "dim_vendor": codes["vendor"],
            "dim_rate_code": codes["rate_code"],
            "dim_payment_type": codes["payment_type"],
            "dim_datetime": times,
        },
        defer=True,
    )
    return store, written, store.replace(inc.FACT_TABLE, _fact_incremental(batch, *written.values()), defer=True)


def build_fact_incremental(spark, data_dir):
    """Incremental fact rows for all trips as one batch, against the merged dimensions."""
    store, _, fact = _incremental_one_batch(spark, data_dir)
    store.publish()
    return fact


def constraint_violations(spark, data_dir):
    """Violations of the incremental warehouse's declared rules for all trips as one batch.

    The batch is published only if there are none; the report is kept either way.
    """
    store, written, fact = _incremental_one_batch(spark, data_dir)
    report = store.replace("constraint_violations", quality.constraint_violations(*written.values(), fact))
    if report.where("violations > 0").isEmpty():
        store.publish()
    return report


def load_warehouse_incremental(spark, data_dir):
    """Load every monthly batch into a fresh incremental warehouse; the final fact with natural values."""
    wh = incremental_seed(spark, data_dir).load(trips(spark, data_dir))
    return wh.fact_with_codes()


def append_raw_trips(spark, data_dir):
    """Append each monthly batch, conformed, to a new raw table; return its rows with their batch."""
    store = TableStore(spark, fresh_dir(spark, "raw-append"))
    raw = trips(spark, data_dir)
    months = sorted(r[0] for r in raw.select("file_month").distinct().collect())
    for month in months:
        batch = raw.where(F.col("file_month") == month)
        store.append(inc.RAW_TABLE, staging.conform_trips_incremental(batch).withColumn("file_month", F.lit(month)))
    table = store.table(inc.RAW_TABLE)
    return table.select("file_month", *[c for c in table.columns if c != "file_month"])


# -- declared tables and databases ------------------------------------------------
def reload_declared_tables(spark, data_dir):
    """Reload the declared vendor dimension twice from refill rows given in another column order."""
    store = TableStore(spark, fresh_dir(spark, "declared"))
    declared = DECLARED_DIMENSIONS["dim_vendor"]
    store.replace("dim_vendor", spark.createDataFrame([], declared))
    refill = dims.dim_vendor(_clean(spark, data_dir)).select("vendor_name", "vendorid", "vendor_key")
    store.reload("dim_vendor", declared, refill)
    return store.reload("dim_vendor", declared, refill)


def _embedded_database_url() -> str:
    """An in-memory embedded database, seen only by this process (local sessions)."""
    return f"jdbc:derby:memory:tripmart_{uuid.uuid4().hex[:12]};create=true"


RAW_DB_TABLE = "raw_yellow_tripdata"

#: What database reads are split by: airports hold so many pickups that these are split by drop-off zone.
ZONES = ("pulocationid", "dolocationid")


def load_raw_trips_to_database(spark, data_dir, url: str | None = None):
    """Append the conformed raw trips to a database table over JDBC and read the table back."""
    url = url or _embedded_database_url()
    jdbc.write_jdbc(staging.conform_trips_incremental(trips(spark, data_dir)), url, RAW_DB_TABLE)
    return jdbc.lower_names(jdbc.read_jdbc(spark, url, RAW_DB_TABLE, ZONES))


def read_trips_from_database(spark, data_dir, url: str | None = None, partitions: int = 8):
    """Fill a database table with the conformed raw trips, then read it back in parallel ranges of zones with about equal numbers of trips."""
    url = url or _embedded_database_url()
    jdbc.write_jdbc(staging.conform_trips_incremental(trips(spark, data_dir)), url, RAW_DB_TABLE)
    return jdbc.lower_names(jdbc.read_jdbc(spark, url, RAW_DB_TABLE, ZONES, partitions))


# -- cross-profile ------------------------------------------------------------------
def profile_daily_comparison(spark, data_dir):
    """Per pickup date: trips and revenue kept by the full, stepwise and incremental profiles."""
    star = full_warehouse(spark, data_dir).star_view()
    _, written, fact = _incremental_one_batch(spark, data_dir)
    return _compare(star, stepwise_warehouse(spark, data_dir).fact, fact, written["dim_datetime"])


def dw_table(spark, data_dir, name):
    """One table of the earlier incremental load."""
    return read_table(spark, data_dir, name)



# -- expected results as SQL ------------------------------------------------------------------
# DuckDB SQL over the delivered tables (registered as views under their table
# names) that states what a job returns, for checking the Spark jobs against.

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]


def _no_nan(c: str) -> str:
    # Compared as text: DuckDB may fold isnan() to false from Parquet statistics that omit NaN.
    return f"(CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END)"


# Raw trips in the full profile's staging types.
STAGE_TRIPS_FULL_SQL = "SELECT CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, " + (
    "TRY_CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, "
    "TRY_CAST(trip_distance AS DECIMAL(10,3)) AS trip_distance, "
    "TRY_CAST(round_even(RatecodeID, 0) AS INTEGER) AS ratecodeid, store_and_fwd_flag, "
    "CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid, "
    "CAST(payment_type AS INTEGER) AS payment_type, "
    + ", ".join(f"TRY_CAST({c} AS DECIMAL(10,2)) AS {c}" for c in _MONEY)
    + " FROM trip_records"
)

_VALID = (
    "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND trip_distance >= 0 AND total_amount >= 0"
)

FILTER_VALID_TRIPS_SQL = f"SELECT * FROM ({STAGE_TRIPS_FULL_SQL}) s WHERE {_VALID}"

_IDENTITY = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)

DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {_IDENTITY} FROM ({STAGE_TRIPS_FULL_SQL}) s"

CLEAN_TRIPS_FULL_SQL = f"""
SELECT vendorid, ratecodeid, payment_type, pulocationid, dolocationid, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(tpep_pickup_datetime AS DATE) AS trip_date,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
  CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS trip_quarter,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
  CAST(day(tpep_pickup_datetime) AS INTEGER) AS trip_day,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
  CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS trip_dow,
  passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  congestion_surcharge, airport_fee, total_amount,
  CAST(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
  CAST(coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(improvement_surcharge, 0)
       + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) AS DECIMAL(10,2)) AS total_surcharges
FROM (SELECT DISTINCT {_IDENTITY} FROM ({STAGE_TRIPS_FULL_SQL}) s WHERE {_VALID}) d
"""

_HAS_CODES = "vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND payment_type IS NOT NULL"

# The star view without its keys: clean trips whose codes are all present.
_STAR_ROWS_SQL = f"SELECT * FROM ({CLEAN_TRIPS_FULL_SQL}) c WHERE {_HAS_CODES}"


def _daily_summary_sql(where: str) -> str:
    return f"""
SELECT trip_date AS pickup_date, count(*) AS total_trips, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  CAST(sum(trip_distance) AS DECIMAL(20,3)) AS total_trip_distance, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({_STAR_ROWS_SQL}) s {where} GROUP BY trip_date ORDER BY trip_date
"""


DAILY_SUMMARY_SQL = _daily_summary_sql(f"WHERE trip_date BETWEEN DATE '{SUMMARY_START}' AND DATE '{SUMMARY_END}'")
DAILY_SUMMARY_JANUARY_SQL = _daily_summary_sql("WHERE trip_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'")
DAILY_SUMMARY_ALL_DATES_SQL = _daily_summary_sql("")


def _code_dimension_sql(key: str, code: str, label: str, labels: dict, default: str) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {code}) AS BIGINT) AS {key}, {code}, CASE {code} {cases} ELSE '{default}' END AS {label}
FROM (SELECT DISTINCT {code} FROM ({CLEAN_TRIPS_FULL_SQL}) c WHERE {code} IS NOT NULL) d
"""


DIM_VENDOR_FULL_SQL = _code_dimension_sql("vendor_key", "vendorid", "vendor_name", _labels.FULL_VENDOR_LABELS, _labels.FULL_VENDOR_DEFAULT)
DIM_RATE_CODE_FULL_SQL = _code_dimension_sql("ratecode_key", "ratecodeid", "ratecode_desc", _labels.FULL_RATE_CODE_LABELS, _labels.FULL_RATE_CODE_DEFAULT)
DIM_PAYMENT_TYPE_FULL_SQL = _code_dimension_sql("payment_type_key", "payment_type", "payment_desc", _labels.PAYMENT_TYPE_LABELS, _labels.PAYMENT_TYPE_DEFAULT)

DIM_DATETIME_HOURLY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pickup_date, pickup_hour) AS BIGINT) AS datetime_key, *
FROM (SELECT DISTINCT trip_date AS pickup_date, trip_year AS pickup_year, trip_quarter AS pickup_quarter,
        trip_month AS pickup_month, trip_day AS pickup_day, trip_hour AS pickup_hour, trip_dow AS pickup_dow
      FROM ({CLEAN_TRIPS_FULL_SQL}) c) h
"""

TRIP_MAP_VIEW_SQL = f"""
SELECT pulocationid AS locationid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  passenger_count, trip_distance, total_amount FROM ({CLEAN_TRIPS_FULL_SQL}) c
"""

PICKUP_ZONE_SUMMARY_SQL = f"""
SELECT locationid, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
  CAST(sum(trip_distance) AS DECIMAL(20,3)) AS total_trip_distance, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM ({TRIP_MAP_VIEW_SQL}) m GROUP BY locationid
"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, count(*) AS trips,
  CAST(sum(trip_distance) AS DECIMAL(20,3)) AS total_trip_distance, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(trip_duration_minutes) AS BIGINT) AS total_duration_minutes
FROM ({CLEAN_TRIPS_FULL_SQL}) c GROUP BY 1, 2
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT trip_dow AS pickup_dow, trip_hour AS pickup_hour, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT trip_date) AS active_days
FROM ({_STAR_ROWS_SQL}) s GROUP BY 1, 2
"""

FACT_JOIN_LOSS_BY_DAY_SQL = f"""
SELECT trip_date, count(*) AS clean_trips, count(*) FILTER (WHERE {_HAS_CODES}) AS fact_trips,
  count(*) FILTER (WHERE NOT ({_HAS_CODES})) AS lost_trips,
  CAST(coalesce(sum(total_amount) FILTER (WHERE NOT ({_HAS_CODES})), 0) AS DECIMAL(20,2)) AS lost_revenue
FROM ({CLEAN_TRIPS_FULL_SQL}) c GROUP BY trip_date
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM trip_records) AS stg_rows, (SELECT count(*) FROM ({CLEAN_TRIPS_FULL_SQL}) c) AS clean_rows,
  (SELECT count(*) FROM ({_STAR_ROWS_SQL}) f) AS fact_rows
"""

NULL_KEY_AUDIT_SQL = """
SELECT CAST(0 AS BIGINT) AS null_datetime_key, CAST(0 AS BIGINT) AS null_vendor_key,
  CAST(0 AS BIGINT) AS null_ratecode_key, CAST(0 AS BIGINT) AS null_payment_type_key
"""

# The mean is computed in whole cents and rounded half up to 6 decimals, exactly.
AMOUNT_STATS_SQL = f"""
SELECT min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
  CAST(CAST((sum(CAST(total_amount * 100 AS HUGEINT)) * 20000 + count(total_amount)) // (2 * count(total_amount)) AS DECIMAL(30,0))
       * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_total_amount
FROM ({_STAR_ROWS_SQL}) f
"""

FILE_ROW_COUNTS_SQL = """
SELECT file_month, count(*) AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS pickups_outside_month,
  min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM trip_records GROUP BY file_month
"""

LATE_TRIP_RECORDS_SQL = """
SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
  min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> file_month
GROUP BY 1, 2
"""

_ALL_TRIP_COLUMNS = ", ".join(TRIP_FILE_COLUMNS)

RESENT_TRIP_RECORDS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
  file_months, copies
FROM (SELECT {_ALL_TRIP_COLUMNS}, list_sort(list(DISTINCT file_month)) AS file_months, count(*) AS copies
      FROM trip_records GROUP BY ALL) g
WHERE len(file_months) >= 2
"""

PICKUP_TIME_PARTS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS trip_quarter,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month, CAST(day(tpep_pickup_datetime) AS INTEGER) AS trip_day,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour, CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS trip_dow,
  CAST(year(tpep_pickup_datetime) AS BIGINT) * 1000000 + month(tpep_pickup_datetime) * 10000
    + day(tpep_pickup_datetime) * 100 + hour(tpep_pickup_datetime) AS hour_key
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
"""

TRIP_DURATION_AND_SURCHARGES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS BIGINT) AS duration_minutes,
  CAST({' + '.join(f"coalesce(TRY_CAST({c} AS DECIMAL(10,2)), 0)" for c in ['extra', 'mta_tax', 'improvement_surcharge', 'congestion_surcharge', 'airport_fee'])} AS DECIMAL(10,2)) AS surcharges_no_tolls,
  {' + '.join(_no_nan(c) for c in ['extra', 'mta_tax', 'tolls_amount', 'improvement_surcharge', 'congestion_surcharge', 'airport_fee'])} AS surcharges_with_tolls
FROM trip_records
"""


def _case(code: str, labels: dict, default) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    other = "NULL" if default is None else f"'{default}'"
    return f"CASE {code} {cases} ELSE {other} END"


DECODE_CODE_LABELS_SQL = f"""
WITH codes AS (
  SELECT DISTINCT 'vendor' AS code_type, CAST(VendorID AS INTEGER) AS code FROM trip_records WHERE VendorID IS NOT NULL
  UNION SELECT DISTINCT 'rate_code', TRY_CAST(round_even(RatecodeID, 0) AS INTEGER) FROM trip_records WHERE {_no_nan('RatecodeID')} IS NOT NULL
  UNION SELECT DISTINCT 'payment_type', CAST(payment_type AS INTEGER) FROM trip_records WHERE payment_type IS NOT NULL)
SELECT code_type, code,
  CASE code_type WHEN 'vendor' THEN {_case('code', _labels.FULL_VENDOR_LABELS, _labels.FULL_VENDOR_DEFAULT)}
                 WHEN 'rate_code' THEN {_case('code', _labels.FULL_RATE_CODE_LABELS, _labels.FULL_RATE_CODE_DEFAULT)}
                 ELSE {_case('code', _labels.PAYMENT_TYPE_LABELS, _labels.PAYMENT_TYPE_DEFAULT)} END AS full_label,
  CASE code_type WHEN 'vendor' THEN {_case('code', _labels.INCREMENTAL_VENDOR_LABELS, None)}
                 WHEN 'rate_code' THEN {_case('code', _labels.INCREMENTAL_RATE_CODE_LABELS, _labels.INCREMENTAL_RATE_CODE_DEFAULT)}
                 ELSE {_case('code', _labels.PAYMENT_TYPE_LABELS, _labels.PAYMENT_TYPE_DEFAULT)} END AS incremental_label
FROM codes
"""

NARROW_NUMERIC_CODES_SQL = f"""
SELECT column_name, value, TRY_CAST(round_even(value, 0) AS INTEGER) AS as_int, count(*) AS rows
FROM (SELECT 'passenger_count' AS column_name, {_no_nan('passenger_count')} AS value FROM trip_records
      UNION ALL SELECT 'RatecodeID', {_no_nan('RatecodeID')} FROM trip_records) v
WHERE value IS NOT NULL GROUP BY 1, 2
"""

READ_TRIPS_PARQUET_SQL = "SELECT * FROM trip_records"

SELECT_REQUIRED_COLUMNS_SQL = "SELECT " + ", ".join(TRIP_FILE_COLUMNS[:-1]) + " FROM trip_records"

NORMALIZE_COLUMN_NAMES_SQL = (
    "SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid, "
    "payment_type, " + ", ".join(_MONEY[:-3]) + ", total_amount, congestion_surcharge, airport_fee, file_month FROM trip_records"
)

FILL_MISSING_PASSENGERS_SQL = f"SELECT * REPLACE (coalesce({_no_nan('passenger_count')}, 0.0) AS passenger_count) FROM trip_records"

CONFORM_TRIPS_INCREMENTAL_SQL = (
    "SELECT CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, "
    f"coalesce({_no_nan('passenger_count')}, 0.0) AS passenger_count, {_no_nan('trip_distance')} AS trip_distance, "
    f"{_no_nan('RatecodeID')} AS ratecodeid, store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pulocationid, "
    "CAST(DOLocationID AS INTEGER) AS dolocationid, CAST(payment_type AS INTEGER) AS payment_type, "
    + ", ".join(f"{_no_nan(c)} AS {c}" for c in _MONEY[:-1])
    + " FROM trip_records"
)

APPEND_RAW_TRIPS_SQL = (
    "SELECT file_month, " + CONFORM_TRIPS_INCREMENTAL_SQL[len("SELECT "):]
)

# Stepwise profile: every number a double, the flag trimmed.
STAGE_TRIPS_STEPWISE_SQL = (
    "SELECT CAST(VendorID AS DOUBLE) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, "
    f"{_no_nan('passenger_count')} AS passenger_count, {_no_nan('trip_distance')} AS trip_distance, "
    f"{_no_nan('RatecodeID')} AS ratecodeid, nullif(trim(store_and_fwd_flag, ' '), '') AS store_and_fwd_flag, "
    "CAST(PULocationID AS DOUBLE) AS pulocationid, CAST(DOLocationID AS DOUBLE) AS dolocationid, "
    "CAST(payment_type AS DOUBLE) AS payment_type, "
    + ", ".join(f"{_no_nan(c)} AS {c}" for c in _MONEY)
    + " FROM trip_records"
)

FILTER_COMPLETE_TRIPS_SQL = (
    f"SELECT * FROM ({STAGE_TRIPS_STEPWISE_SQL}) s "
    "WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL"
)

def _pre_purge_sql(staged_sql: str) -> str:
    return f"""
SELECT vendorid, ratecodeid, payment_type, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
  CAST(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
  CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
  CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS trip_quarter, CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
  CAST(day(tpep_pickup_datetime) AS INTEGER) AS trip_day, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
  CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS trip_dow, total_amount
FROM ({staged_sql}) c
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL
"""


_PRE_PURGE_SQL = _pre_purge_sql(STAGE_TRIPS_STEPWISE_SQL)


def _buckets_sql(pre_purge_sql: str) -> str:
    groups = f"""
SELECT trip_date, vendorid, passenger_count, trip_distance, fare_amount, trip_year, trip_month, trip_day, trip_hour, count(*) AS cnt
FROM ({pre_purge_sql}) p GROUP BY ALL HAVING count(*) > 1
"""
    return f"SELECT trip_date, vendorid, trip_hour, count(*) AS look_alike_groups FROM ({groups}) g WHERE vendorid IS NOT NULL GROUP BY ALL"


def _clean_stepwise_sql(pre_purge_sql: str) -> str:
    return f"""
SELECT p.* FROM ({pre_purge_sql}) p ANTI JOIN ({_buckets_sql(pre_purge_sql)}) b
  ON p.trip_date = b.trip_date AND p.vendorid = b.vendorid AND p.trip_hour = b.trip_hour
"""


DUPLICATE_GROUPS_SQL = f"""
SELECT trip_date, vendorid, passenger_count, trip_distance, fare_amount, trip_year, trip_month, trip_day, trip_hour, count(*) AS cnt
FROM ({_PRE_PURGE_SQL}) p GROUP BY ALL HAVING count(*) > 1
"""

_BUCKETS_SQL = _buckets_sql(_PRE_PURGE_SQL)

CLEAN_TRIPS_STEPWISE_SQL = _clean_stepwise_sql(_PRE_PURGE_SQL)

PURGE_DUPLICATE_BUCKETS_SQL = f"""
SELECT b.trip_date, b.vendorid, b.trip_hour, b.look_alike_groups, count(*) AS rows_removed, sum(p.total_amount) AS revenue_removed
FROM ({_BUCKETS_SQL}) b JOIN ({_PRE_PURGE_SQL}) p
  ON p.trip_date = b.trip_date AND p.vendorid = b.vendorid AND p.trip_hour = b.trip_hour
GROUP BY ALL
"""

DIM_DATETIME_HOUR_KEY_SQL = f"""
SELECT DISTINCT CAST(trip_year AS BIGINT) * 1000000 + trip_month * 10000 + trip_day * 100 + trip_hour AS datetime_key,
  trip_date AS pickup_date, trip_year AS pickup_year, trip_month AS pickup_month, trip_day AS pickup_day,
  trip_hour AS pickup_hour, trip_dow AS pickup_dow
FROM ({CLEAN_TRIPS_STEPWISE_SQL}) c
"""

DIM_DATETIME_TIMESTAMP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pickup_datetime) AS BIGINT) AS datetime_key, pickup_datetime,
  CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(pickup_datetime) AS INTEGER) AS pickup_dow
FROM (SELECT DISTINCT tpep_pickup_datetime AS pickup_datetime FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL) t
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff' END,
    CASE WHEN trip_distance IS NULL THEN 'distance_null' END,
    CASE WHEN trip_distance < 0 THEN 'distance_negative' END,
    CASE WHEN total_amount IS NULL THEN 'total_null' END,
    CASE WHEN total_amount < 0 THEN 'total_negative' END], lambda x: x IS NOT NULL) AS reasons
FROM ({STAGE_TRIPS_FULL_SQL}) s WHERE NOT coalesce({_VALID}, false)
"""


def _merged_members_sql(name: str, table: str, key: str, code: str, label: str, batch_code: str) -> str:
    return f"""
SELECT '{name}' AS dimension, CAST({key} AS BIGINT) AS member_key, CAST({code} AS INTEGER) AS code, {label} AS label FROM {table}
UNION ALL
SELECT '{name}', (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY c), c, CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT {batch_code} AS c FROM trip_records WHERE {batch_code} IS NOT NULL
      EXCEPT SELECT {code} FROM {table}) n
"""


MERGE_NEW_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"({q})"
    for q in [
        _merged_members_sql("vendor", "dw_vendor", "vendor_key", "vendorid", "vendor_name", "CAST(VendorID AS INTEGER)"),
        _merged_members_sql("rate_code", "dw_rate_code", "ratecode_key", "ratecodeid", "ratecode_desc", "TRY_CAST(round_even(RatecodeID, 0) AS INTEGER)"),
        _merged_members_sql("payment_type", "dw_payment_type", "payment_type_key", "payment_type", "payment_desc", "CAST(payment_type AS INTEGER)"),
    ]
)

BACKFILL_DIMENSION_LABELS_SQL = f"""
SELECT dimension, member_key, code, coalesce(label,
  CASE dimension WHEN 'vendor' THEN {_case('code', _labels.INCREMENTAL_VENDOR_LABELS, None)}
                 WHEN 'rate_code' THEN {_case('code', _labels.INCREMENTAL_RATE_CODE_LABELS, _labels.INCREMENTAL_RATE_CODE_DEFAULT)}
                 ELSE {_case('code', _labels.PAYMENT_TYPE_LABELS, _labels.PAYMENT_TYPE_DEFAULT)} END) AS label
FROM ({MERGE_NEW_DIMENSION_MEMBERS_SQL}) m
"""

MERGE_PICKUP_TIME_MEMBERS_SQL = """
SELECT datetime_key, pickup_datetime, pickup_date, pickup_hour, pickup_dow FROM dw_pickup_time
UNION ALL
SELECT (SELECT max(datetime_key) FROM dw_pickup_time) + row_number() OVER (ORDER BY t), t, CAST(t AS DATE),
  CAST(hour(t) AS INTEGER), CAST(dayofweek(t) AS INTEGER)
FROM (SELECT DISTINCT tpep_pickup_datetime AS t FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
      EXCEPT SELECT pickup_datetime FROM dw_pickup_time) n
"""

# Rows the incremental fact takes from raw trips: all four lookups present.
_INCREMENTAL_FACT_ROWS_SQL = f"""
SELECT * FROM ({CONFORM_TRIPS_INCREMENTAL_SQL}) r
WHERE vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND payment_type IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
"""

REBUILD_WAREHOUSE_RERUN_SQL = f"""
SELECT * FROM (VALUES
  ('stg_yellow_tripdata', (SELECT count(*) FROM trip_records)),
  ('taxi_trips_clean', (SELECT count(*) FROM ({CLEAN_TRIPS_FULL_SQL}) c)),
  ('dim_vendor', (SELECT count(*) FROM ({DIM_VENDOR_FULL_SQL}) d)),
  ('dim_rate_code', (SELECT count(*) FROM ({DIM_RATE_CODE_FULL_SQL}) d)),
  ('dim_payment_type', (SELECT count(*) FROM ({DIM_PAYMENT_TYPE_FULL_SQL}) d)),
  ('dim_datetime', (SELECT count(*) FROM ({DIM_DATETIME_HOURLY_SQL}) d)),
  ('fact_taxi_trips', (SELECT count(*) FROM ({_STAR_ROWS_SQL}) f))) t(table_name, row_count)
"""

INCREMENTAL_LOAD_RESTART_SQL = f"""
SELECT r.file_month, count(*) AS fact_rows
FROM ({_INCREMENTAL_FACT_ROWS_SQL.replace("SELECT * FROM (SELECT ", "SELECT * FROM (SELECT file_month, ", 1)}) r GROUP BY 1
"""

STREAM_TRIP_FILES_TO_FACT_SQL = f"""
SELECT r.file_month, count(*) AS fact_rows, CAST(sum(TRY_CAST(total_amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM ({_INCREMENTAL_FACT_ROWS_SQL.replace("SELECT * FROM (SELECT ", "SELECT * FROM (SELECT file_month, ", 1)}) r GROUP BY 1
"""


# -- CSV deliveries ------------------------------------------------------------------
_BLANKS = "' ' || chr(9)"


def _text(field: str) -> str:
    """Trimmed text of a field, NULL when empty, blank or NaN."""
    t = f"trim({field}, {_BLANKS})"
    return f"(CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END)"


def _number(field: str, exponent: bool = False) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)" + ("([eE][+-]?[0-9]+)?" if exponent else "")
    t = _text(field)
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _timestamp(field: str) -> str:
    t = _text(field)
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    us = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '{us}') THEN try_strptime(upper({t}), '%m/%d/%Y %I:%M:%S %p') END)"
    )


def _parsed(field: str) -> str:
    if field.startswith("tpep_"):
        return _timestamp(field)
    if field == "store_and_fwd_flag":
        return _text(field)
    return _number(field)


def _fails(field: str) -> str:
    return f"({_text(field)} IS NOT NULL AND {_parsed(field)} IS NULL)"


_LINES = "SELECT * FROM trip_csv_rows WHERE line_no > 1"

INGEST_TRIP_CSV_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{_parsed(c)} AS {c.lower()}" for c in TRIP_FILE_COLUMNS)
    + f" FROM ({_LINES}) l WHERE NOT ("
    + " OR ".join(_fails(c) for c in TRIP_FILE_COLUMNS)
    + ")"
)

COERCE_NUMERIC_FIELDS_SQL = (
    "SELECT line_id, VendorID, "
    + ", ".join(f"{_number(c, exponent=True)} AS {c}" for c in TRIP_FILE_COLUMNS if c not in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag", "airport_fee"))
    + f" FROM ({_LINES}) l"
)

_FAULT_COUNTS = " UNION ALL ".join(
    f"""SELECT csv_file, '{c}' AS field,
      count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS empty,
      count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_BLANKS}) = '') AS blank,
      count(*) FILTER (WHERE lower(trim({c}, {_BLANKS})) = 'nan') AS nan,
      count(*) FILTER (WHERE {_fails(c)}) AS unparseable
    FROM ({_LINES}) l GROUP BY csv_file"""
    for c in TRIP_FILE_COLUMNS
)

CSV_FIELD_FAULTS_SQL = f"""
SELECT f.csv_file, f.field, f.empty, f.blank, f.nan, f.unparseable, q.quarantined_lines
FROM ({_FAULT_COUNTS}) f
JOIN (SELECT csv_file, count(*) FILTER (WHERE {" OR ".join(_fails(c) for c in TRIP_FILE_COLUMNS)}) AS quarantined_lines
      FROM ({_LINES}) l GROUP BY csv_file) q ON f.csv_file = q.csv_file
WHERE f.empty + f.blank + f.nan + f.unparseable > 0
"""

_STEPWISE_FROM_CSV_CLEAN = _clean_stepwise_sql(_pre_purge_sql(INGEST_TRIP_CSV_SQL))

BUILD_WAREHOUSE_STEPWISE_SQL = f"""
SELECT CAST(trip_year AS BIGINT) * 1000000 + trip_month * 10000 + trip_day * 100 + trip_hour AS datetime_key,
  CAST(round_even(vendorid, 0) AS INTEGER) AS vendorid, CAST(round_even(ratecodeid, 0) AS INTEGER) AS ratecodeid,
  CAST(round_even(payment_type, 0) AS INTEGER) AS payment_type, passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, trip_duration_minutes,
  extra + mta_tax + tolls_amount + improvement_surcharge + congestion_surcharge + airport_fee AS total_surcharges,
  total_amount
FROM ({_STEPWISE_FROM_CSV_CLEAN}) c
WHERE vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND payment_type IS NOT NULL
"""

_STEPWISE_FACT_DAYS = f"""
SELECT trip_date AS pickup_date, count(*) AS stepwise_trips, sum(total_amount) AS stepwise_revenue
FROM ({CLEAN_TRIPS_STEPWISE_SQL}) c WHERE vendorid IS NOT NULL AND ratecodeid IS NOT NULL AND payment_type IS NOT NULL
GROUP BY 1
"""

PROFILE_DAILY_COMPARISON_SQL = f"""
WITH f AS (SELECT trip_date AS pickup_date, count(*) AS full_trips, CAST(sum(total_amount) AS DOUBLE) AS full_revenue
           FROM ({_STAR_ROWS_SQL}) s GROUP BY 1),
     s AS ({_STEPWISE_FACT_DAYS}),
     i AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS incremental_trips,
             CAST(sum(TRY_CAST(total_amount AS DECIMAL(10,2))) AS DOUBLE) AS incremental_revenue
           FROM ({_INCREMENTAL_FACT_ROWS_SQL}) r GROUP BY 1),
     d AS (SELECT pickup_date FROM f UNION SELECT pickup_date FROM s UNION SELECT pickup_date FROM i)
SELECT d.pickup_date, coalesce(full_trips, 0) AS full_trips, coalesce(full_revenue, 0.0) AS full_revenue,
  coalesce(stepwise_trips, 0) AS stepwise_trips, coalesce(stepwise_revenue, 0.0) AS stepwise_revenue,
  coalesce(incremental_trips, 0) AS incremental_trips, coalesce(incremental_revenue, 0.0) AS incremental_revenue
FROM d LEFT JOIN f USING (pickup_date) LEFT JOIN s USING (pickup_date) LEFT JOIN i USING (pickup_date)
"""
