"""Column lists, staging types and code labels of the trip warehouse.

The monthly trip files carry 19 trip columns under mixed-case names; the
warehouse tables use lower-case names.  Each warehouse profile gives the same
columns different types:

* ``full``: integer codes, three-decimal distance, two-decimal money;
* ``stepwise``: every number a double;
* ``incremental``: 18 columns (no airport fee), integer codes, doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns in file order, under their names in the monthly files.
TRIP_FILE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# The 18 columns the incremental loader requires: all but the airport fee.
REQUIRED_COLUMNS = TRIP_FILE_COLUMNS[:-1]

# The trip columns that are not lower case in the files, and their table names.
LOWER_CASE_NAMES = {
    "VendorID": "vendorid",
    "RatecodeID": "ratecodeid",
    "PULocationID": "pulocationid",
    "DOLocationID": "dolocationid",
}

TRIP_COLUMNS = [LOWER_CASE_NAMES.get(c, c) for c in TRIP_FILE_COLUMNS]

# Fields the incremental loader coerces to numbers (VendorID is not among them).
COERCED_NUMERIC_FIELDS = [
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Money columns in the order the clean table and the fact list them.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

MONEY = T.DecimalType(10, 2)
DISTANCE = T.DecimalType(10, 3)

# Raw trip file schema, as delivered (Parquet).
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in TRIP_FILE_COLUMNS[10:]]
)

# Staging types of the full profile, by lower-case column name.
FULL_STAGING_TYPES = {
    "vendorid": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.IntegerType(),
    "trip_distance": DISTANCE,
    "ratecodeid": T.IntegerType(),
    "store_and_fwd_flag": T.StringType(),
    "pulocationid": T.IntegerType(),
    "dolocationid": T.IntegerType(),
    "payment_type": T.IntegerType(),
    **{c: MONEY for c in MONEY_COLUMNS},
}

# Staging types of the stepwise profile: every number a double.
STEPWISE_STAGING_TYPES = {
    c: (T.TimestampNTZType() if c in TIMESTAMP_COLUMNS else T.StringType() if c == "store_and_fwd_flag" else T.DoubleType())
    for c in TRIP_COLUMNS
}

# Raw table types of the incremental profile (18 columns, no airport fee).
INCREMENTAL_RAW_TYPES = {
    c: (
        T.TimestampNTZType()
        if c in TIMESTAMP_COLUMNS
        else T.StringType()
        if c == "store_and_fwd_flag"
        else T.IntegerType()
        if c in ("vendorid", "pulocationid", "dolocationid", "payment_type")
        else T.DoubleType()
    )
    for c in TRIP_COLUMNS[:-1]
}

# The 18 staged columns that identify a trip in the full profile: all but the flag.
FULL_TRIP_IDENTITY = [c for c in TRIP_COLUMNS if c != "store_and_fwd_flag"]

# Column order of the full profile's clean table.
FULL_CLEAN_COLUMNS = [
    "vendorid",
    "ratecodeid",
    "payment_type",
    "pulocationid",
    "dolocationid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_date",
    "trip_year",
    "trip_quarter",
    "trip_month",
    "trip_day",
    "trip_hour",
    "trip_dow",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_amount",
    "trip_duration_minutes",
    "total_surcharges",
]

# The base columns of a clean trip, in clean-table order (no derived columns).
FULL_CLEAN_BASE_COLUMNS = [
    "vendorid",
    "ratecodeid",
    "payment_type",
    "pulocationid",
    "dolocationid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_amount",
]

FULL_FACT_COLUMNS = [
    "trip_key",
    "datetime_key",
    "vendor_key",
    "ratecode_key",
    "payment_type_key",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_surcharges",
    "total_amount",
    "trip_duration_minutes",
    "pulocationid",
    "dolocationid",
]

STAR_VIEW_COLUMNS = [
    "trip_key",
    "pickup_date",
    "pickup_year",
    "pickup_quarter",
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_dow",
    "vendorid",
    "vendor_name",
    "ratecodeid",
    "ratecode_desc",
    "payment_type",
    "payment_desc",
    *FULL_FACT_COLUMNS[5:],
]

STEPWISE_CLEAN_COLUMNS = [
    "vendorid",
    "ratecodeid",
    "payment_type",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "trip_duration_minutes",
    "trip_date",
    "trip_year",
    "trip_quarter",
    "trip_month",
    "trip_day",
    "trip_hour",
    "trip_dow",
    "total_amount",
]

STEPWISE_FACT_COLUMNS = [
    "trip_key",
    "datetime_key",
    "vendor_key",
    "ratecode_key",
    "payment_type_key",
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "trip_duration_minutes",
    "total_surcharges",
    "total_amount",
]

# Measures of the incremental fact, narrowed to two decimals, in fact order.
INCREMENTAL_FACT_MEASURES = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

INCREMENTAL_FACT_COLUMNS = [
    "trip_key",
    "vendor_key",
    "ratecode_key",
    "payment_type_key",
    "pickup_datetime_key",
    "passenger_count",
    *INCREMENTAL_FACT_MEASURES,
]


# Code dimensions: (dimension name, key column, code column, label column).
CODE_DIMENSIONS = {
    "vendor": ("dim_vendor", "vendor_key", "vendorid", "vendor_name"),
    "rate_code": ("dim_rate_code", "ratecode_key", "ratecodeid", "ratecode_desc"),
    "payment_type": ("dim_payment_type", "payment_type_key", "payment_type", "payment_desc"),
}


# Declared types of the full profile's code dimensions (key, NOT NULL code, label).
DECLARED_DIMENSIONS = {
    "dim_vendor": T.StructType(
        [
            T.StructField("vendor_key", T.LongType(), False),
            T.StructField("vendorid", T.IntegerType(), False),
            T.StructField("vendor_name", T.StringType()),
        ]
    ),
    "dim_rate_code": T.StructType(
        [
            T.StructField("ratecode_key", T.LongType(), False),
            T.StructField("ratecodeid", T.IntegerType(), False),
            T.StructField("ratecode_desc", T.StringType()),
        ]
    ),
    "dim_payment_type": T.StructType(
        [
            T.StructField("payment_type_key", T.LongType(), False),
            T.StructField("payment_type", T.IntegerType(), False),
            T.StructField("payment_desc", T.StringType()),
        ]
    ),
}
