"""The full-profile warehouse: rebuilt whole from raw trip files.

Stages run in order and each writes its table before the next reads it, so
the clean table is computed once for the four dimensions, the fact and the
map view.  All seven tables are pointed to their new rows after the last is
written, so a rebuild that stopped part way leaves the old tables and is simply
run again.  The star and map views are stored beside them, for SQL clients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import dimensions as dims
from tripmart.operators.cleaning import clean_trips_full
from tripmart.operators.facts import build_fact_full
from tripmart.operators.quality import amount_stats, data_dictionary, layer_row_counts, null_key_audit
from tripmart.operators.serving import VIEW_QUERIES, filter_date_range, map_view, star_view
from tripmart.operators.staging import stage_trips_full
from tripmart.sources.store import TableStore

# Warehouse tables in build order.
FULL_TABLES = [
    "stg_yellow_tripdata",
    "taxi_trips_clean",
    "dim_vendor",
    "dim_rate_code",
    "dim_payment_type",
    "dim_datetime",
    "fact_taxi_trips",
]


@dataclass
class FullWarehouse:
    """The tables of a full-profile build, read from its store, and the views over them."""

    store: TableStore

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    @property
    def staging(self) -> DataFrame:
        return self.table("stg_yellow_tripdata")

    @property
    def clean(self) -> DataFrame:
        return self.table("taxi_trips_clean")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_taxi_trips")

    def dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return (
            self.table("dim_vendor"),
            self.table("dim_rate_code"),
            self.table("dim_payment_type"),
            self.table("dim_datetime"),
        )

    def star_view(self, register: bool = True, start=None, end=None) -> DataFrame:
        """The star view; with a pickup date range, only fact rows of hours in that range are read.

        Hour keys follow date and hour order and every file of the fact is sorted
        by them, so the range becomes a key range that Parquet statistics
        skip pages on, instead of a scan of the whole fact.  Only the
        whole view is registered under its public name.
        """
        fact = self.fact
        if start is not None and end is not None:
            hours = filter_date_range(self.table("dim_datetime"), start, end)
            lo, hi = hours.agg(F.min("datetime_key"), F.max("datetime_key")).first()
            fact = fact.where(F.lit(False)) if lo is None else fact.where(F.col("datetime_key").between(lo, hi))
        return star_view(fact, *self.dimensions(), register=register and start is None and end is None)

    def map_view(self, register: bool = True) -> DataFrame:
        return map_view(self.clean, register=register)

    def layer_row_counts(self) -> DataFrame:
        return layer_row_counts(self.staging, self.clean, self.fact)

    def null_key_audit(self) -> DataFrame:
        return null_key_audit(self.fact)

    def amount_stats(self) -> DataFrame:
        return amount_stats(self.fact)

    def data_dictionary(self) -> DataFrame:
        """Every column of the tables and stored views, read by name: type, rows and NULLs."""
        tables = {name: ("table", self.table(name)) for name in FULL_TABLES}
        return data_dictionary(tables | {name: ("view", self.table(name)) for name in VIEW_QUERIES})

    def row_counts(self) -> DataFrame:
        """One row per warehouse table with its current row count."""
        spark = self.store.spark
        rows = [(name, self.table(name).count()) for name in FULL_TABLES]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_warehouse_full(raw: DataFrame, store: TableStore) -> FullWarehouse:
    """Rebuild every full-profile table from raw trips, then define the views."""
    wh = FullWarehouse(store)
    staged = store.replace("stg_yellow_tripdata", stage_trips_full(raw), defer=True)
    clean = store.replace("taxi_trips_clean", clean_trips_full(staged), defer=True)
    values = dims.dimension_values(clean)
    built = store.replace_all(
        {
            "dim_vendor": dims.dim_vendor(values),
            "dim_rate_code": dims.dim_rate_code(values),
            "dim_payment_type": dims.dim_payment_type(values),
            "dim_datetime": dims.dim_datetime_hourly(clean),
        },
        defer=True,
    )
    vendor, rate, payment, hours = (
        built["dim_vendor"],
        built["dim_rate_code"],
        built["dim_payment_type"],
        built["dim_datetime"],
    )
    fact = build_fact_full(clean, vendor, rate, payment, hours)
    # Each file is in order of its hours, so a date range reads only its pages of it, and no trip moves for that.
    store.replace("fact_taxi_trips", fact.sortWithinPartitions("datetime_key"), defer=True)
    store.publish()
    for name, query in VIEW_QUERIES.items():
        store.define_view(name, query)
    wh.star_view(register=True)
    wh.map_view(register=True)
    return wh


def sanity_checks(wh: FullWarehouse) -> dict[str, DataFrame]:
    """The three sanity queries of a build: layer counts, NULL keys, amount range."""
    return {
        "layer_row_counts": wh.layer_row_counts(),
        "null_key_audit": wh.null_key_audit(),
        "amount_stats": wh.amount_stats(),
    }
