"""The 15-row edge fixture as a delivered monthly trip file."""

from __future__ import annotations

import datetime as dt


def _ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


# Fifteen made-up trips covering the edge cases of cleaning, joins and dates.
EDGE_DEFAULTS = dict(
    VendorID=1,
    passenger_count=1.0,
    trip_distance=1.0,
    RatecodeID=1.0,
    store_and_fwd_flag="N",
    PULocationID=100,
    DOLocationID=200,
    payment_type=1,
    fare_amount=10.0,
    extra=1.0,
    mta_tax=0.5,
    tip_amount=0.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=15.0,
    congestion_surcharge=2.5,
    airport_fee=0.0,
)

EDGE_ROWS = [
    ("2023-01-01 10:00:59", {"tpep_dropoff_datetime": "2023-01-01 10:01:01", "tolls_amount": 6.55}),
    ("2023-01-01 11:00:00", {}),
    ("2023-01-01 11:00:00", {"store_and_fwd_flag": "Y"}),
    ("2023-01-01 11:30:00", {"fare_amount": 20.0, "total_amount": 25.0}),
    ("2023-01-02 09:00:00", {"passenger_count": None, "airport_fee": None}),
    ("2023-01-03 09:00:00", {"RatecodeID": None}),
    ("2023-01-03 10:00:00", {"total_amount": -15.0}),
    ("2023-01-03 11:00:00", {"trip_distance": None}),
    (None, {"tpep_dropoff_datetime": "2023-01-03 12:00:00"}),
    ("2023-01-03 13:00:00", {"tpep_dropoff_datetime": None}),
    ("2023-01-31 23:59:59", {"VendorID": 6, "RatecodeID": 99.0, "payment_type": 0, "trip_distance": 0.0, "total_amount": 0.0}),
    ("2023-02-01 00:00:00", {"tpep_dropoff_datetime": "2023-01-31 23:55:00"}),
    ("2023-01-04 08:00:00", {"VendorID": None}),
    ("2023-01-04 08:00:00", {"VendorID": None}),
    ("2023-01-05 08:00:00", {"total_amount": None}),
]


def edge_trips(spark, file_month: str = "2023-01"):
    """The edge rows as a delivered monthly trip file."""
    from tripmart.sources.parquet import TRIP_FILES_SCHEMA

    rows = []
    for pickup, overrides in EDGE_ROWS:
        values = dict(EDGE_DEFAULTS)
        p = _ts(pickup)
        values["tpep_pickup_datetime"] = p
        values["tpep_dropoff_datetime"] = p + dt.timedelta(minutes=10) if p else None
        for k, v in overrides.items():
            values[k] = _ts(v) if k.endswith("datetime") else v
        values["file_month"] = file_month
        rows.append(tuple(values[f.name] for f in TRIP_FILES_SCHEMA.fields))
    return spark.createDataFrame(rows, TRIP_FILES_SCHEMA)
