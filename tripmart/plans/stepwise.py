"""The stepwise-profile warehouse: staged, cleaned, dimensioned and loaded in separate steps.

Each step reads the current version of the previous step's table and
replaces its own table whole, so any step can be run again alone and gives
the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.operators import dimensions as dims
from tripmart.operators.cleaning import clean_trips_stepwise
from tripmart.operators.facts import build_fact_stepwise, narrow_codes
from tripmart.operators.quality import stepwise_sanity_checks
from tripmart.schemas import CHARGE_COLUMNS
from tripmart.sources.csv_text import STAGING_TABLE, lines_by_table
from tripmart.sources.store import TableStore

STEPWISE_DIMENSIONS = ["dim_vendor", "dim_rate_code", "dim_payment_type", "dim_datetime"]


def stepwise_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    """Code dimensions on codes narrowed to INT (full labels) and the hour-keyed time dimension."""
    coded = narrow_codes(dims.dimension_values(clean))
    return {
        "dim_vendor": dims.dim_vendor(coded),
        "dim_rate_code": dims.dim_rate_code(coded),
        "dim_payment_type": dims.dim_payment_type(coded),
        "dim_datetime": dims.dim_datetime_hour_key(clean),
    }


@dataclass
class StepwiseWarehouse:
    store: TableStore

    def load_staging(self, csv_rows: DataFrame) -> DataFrame:
        """Step 1: load parseable CSV lines into staging; quarantine the rest with their line ids."""
        return self.store.replace_by_table(*lines_by_table(csv_rows))[STAGING_TABLE]

    def load_staging_frame(self, staged: DataFrame) -> DataFrame:
        """Step 1 for trips already in the stepwise staging layout."""
        return self.store.replace("stg_yellow_tripdata", staged)

    def load_clean(self) -> DataFrame:
        """Step 2: complete trips with derived parts, purged vendor-hours removed."""
        return self.store.replace("taxi_trips_clean", clean_trips_stepwise(self.store.table("stg_yellow_tripdata")))

    def load_dimensions(self) -> dict[str, DataFrame]:
        """Step 3: the four dimensions from the clean table."""
        return self.store.replace_all(stepwise_dimensions(self.store.table("taxi_trips_clean")))

    def load_fact(self) -> DataFrame:
        """Step 4: the fact on computed keys."""
        clean = self.store.table("taxi_trips_clean")
        return self.store.replace("fact_taxi_trips", build_fact_stepwise(clean, *self.dimensions()))

    def load_checks(self) -> DataFrame:
        """Step 5: the sanity checks of the finished tables, kept beside them."""
        return self.store.replace("sanity_checks", stepwise_sanity_checks(self.store.table("taxi_trips_clean"), self.fact))

    def build(self) -> StepwiseWarehouse:
        """Steps 2 to 5, after staging is loaded."""
        self.load_clean()
        self.load_dimensions()
        self.load_fact()
        self.load_checks()
        return self

    @property
    def fact(self) -> DataFrame:
        return self.store.table("fact_taxi_trips")

    def dimensions(self) -> list[DataFrame]:
        return [self.store.table(n) for n in STEPWISE_DIMENSIONS]

    def fact_with_codes(self) -> DataFrame:
        """Fact rows with the dimension codes in place of the three code keys."""
        vendor, rate, payment, _ = self.dimensions()
        return (
            self.fact.join(vendor.select("vendor_key", "vendorid"), "vendor_key")
            .join(rate.select("ratecode_key", "ratecodeid"), "ratecode_key")
            .join(payment.select("payment_type_key", "payment_type"), "payment_type_key")
            .select(
                "datetime_key",
                "vendorid",
                "ratecodeid",
                "payment_type",
                "passenger_count",
                "trip_distance",
                *CHARGE_COLUMNS,
                "trip_duration_minutes",
                "total_surcharges",
                "total_amount",
            )
        )


def build_warehouse_stepwise(csv_rows: DataFrame, store: TableStore) -> StepwiseWarehouse:
    """Run all steps from CSV deliveries."""
    wh = StepwiseWarehouse(store)
    wh.load_staging(csv_rows)
    return wh.build()
