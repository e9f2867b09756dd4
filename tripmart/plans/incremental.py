"""The incremental-profile warehouse: monthly batches appended one at a time.

Per batch (one delivered monthly file):

1. conform the raw rows (failing before any write if a required column is missing);
2. write them as the batch's slice of the raw table;
3. merge the batch's unseen codes into the code dimensions (a handful of
   rows, rewritten whole) and fill missing labels; write only the batch's new
   pickup timestamps as its slice of the time dimension, which grows with the
   data and is therefore never rewritten;
4. build the batch's fact rows against those dimensions and write them;
5. check the declared rules on what was written; only then show the batch's
   rows in all tables and mark it complete.

Readers see only completed batches, so a batch interrupted at any step leaves
nothing behind: restarting skips completed batches, writes the interrupted
one again and goes on.  Existing dimension keys never change, and new keys
always exceed every earlier key.  Of the time dimension a batch reads only the
days that its own pickups lie on.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.functions.columns import round_half_even_int, within_days
from tripmart.operators import dimensions as dims
from tripmart.operators.facts import build_fact_incremental
from tripmart.operators.quality import constraint_violations, require_no_violations
from tripmart.operators.staging import conform_trips_incremental, select_required
from tripmart.schemas import CODE_DIMENSIONS
from tripmart.session import written
from tripmart.sources.store import TableStore

RAW_TABLE = "raw_yellow_tripdata"
FACT_TABLE = "fact_taxi_trips"
LOAD_LOG = "load_log"
LOAD_LOG_COLUMNS = (
    "file_month string, fact_rows bigint, revenue decimal(20,2), next_trip_key bigint, next_datetime_key bigint, files array<string>"
)
DIMENSION_TABLES = {"vendor": "dim_vendor", "rate_code": "dim_rate_code", "payment_type": "dim_payment_type"}
TIME_TABLE = "dim_datetime"


def batch_codes(conformed: DataFrame) -> DataFrame:
    """The batch's codes as the dimensions hold them: rate codes rounded half to even to INT."""
    return conformed.select("vendorid", round_half_even_int("ratecodeid").alias("ratecodeid"), "payment_type")


def merge_code_dimensions(seed: dict[str, DataFrame], conformed: DataFrame) -> dict[str, DataFrame]:
    """Each code dimension with the batch's unseen codes added (labels NULL, keys above the largest)."""
    codes = batch_codes(conformed)
    return {name: dims.merge_new_members(dim, codes, name) for name, dim in seed.items()}


def backfill_code_dimensions(merged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: dims.backfill_labels(dim, name) for name, dim in merged.items()}


def as_members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Code dimensions in one long table: dimension, member_key, code, label."""
    out = None
    for name, dim in dimensions.items():
        _, key, code, label = CODE_DIMENSIONS[name]
        part = dim.select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("bigint").alias("member_key"),
            F.col(code).cast("int").alias("code"),
            F.col(label).alias("label"),
        )
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class IncrementalWarehouse:
    """An incremental warehouse in ``store``, seeded with the dimensions of an earlier load."""

    store: TableStore
    seed_codes: dict[str, DataFrame]
    seed_times: DataFrame
    loaded: list[str] = field(default_factory=list)

    # -- current state ---------------------------------------------------------
    def _last_batch(self) -> str | None:
        return self.store.last_completed()

    def code_dimensions(self) -> dict[str, DataFrame]:
        last = self._last_batch()
        if last is None:
            return dict(self.seed_codes)
        return {name: self.store.batch_table(table, last) for name, table in DIMENSION_TABLES.items()}

    def time_dimension(self) -> DataFrame:
        """The earlier load's members plus the slice of new members each completed batch added."""
        seed = self.seed_times.select(*dims.TIME_MEMBER_COLUMNS)
        if self._last_batch() is None:
            return seed
        return seed.unionByName(self.store.table(TIME_TABLE).select(*dims.TIME_MEMBER_COLUMNS))

    def _next_keys(self) -> tuple[int, int]:
        """(next trip key, next pickup-time key), kept in the load log of the last batch."""
        last = self._last_batch()
        if last is None:
            top = self.seed_times.agg(F.max("datetime_key")).first()[0]
            return 1, int(top or 0) + 1
        row = self.store.batch_table(LOAD_LOG, last).first()
        return int(row["next_trip_key"]), int(row["next_datetime_key"])

    def next_trip_key(self) -> int:
        return self._next_keys()[0]

    def fact(self) -> DataFrame:
        return self.store.table(FACT_TABLE)

    def raw(self) -> DataFrame:
        return self.store.table(RAW_TABLE)

    def load_log(self) -> DataFrame:
        """One row per completed batch: file_month, fact_rows, revenue and the next free keys."""
        return self.store.table(LOAD_LOG)

    # -- loading ---------------------------------------------------------------
    def times_of(self, days: list[dt.date]) -> DataFrame:
        """The members of the time dimension on the given days; files and row groups of other days are skipped."""
        return self.time_dimension().where(within_days(F.col("pickup_date"), days, "date"))

    def load_batch(
        self, batch: str, raw_batch: DataFrame, month: str | None = None, files: list[str] | None = None, instead_of: list[str] | None = None
    ) -> None:
        """Load one batch and record it, with the files it came from, as complete once all its tables are written and checked.

        ``month`` is the batch's file month, if the batch isn't named so.  Raw
        rows, facts and log entries of the batches ``instead_of`` which it is
        loaded go when it is shown.
        """
        month = month or batch
        select_required(raw_batch)
        store = self.store
        raw = store.put_batch(RAW_TABLE, batch, conform_trips_incremental(raw_batch).withColumn("file_month", F.lit(month)))
        start, time_start = self._next_keys()
        values = dims.dimension_values(raw, F.col("tpep_pickup_datetime").cast("date").alias("day"))
        days = [r[0] for r in values.select("day").distinct().collect() if r[0]]  # a row for each day
        known = written(self.times_of(days), "known-times")  # so that the earlier batches' members are read once
        codes = backfill_code_dimensions(merge_code_dimensions(self.code_dimensions(), values))
        new_times = dims.new_pickup_times(known, raw, start=time_start).sortWithinPartitions("pickup_datetime")
        # What the log needs is counted while the tables are written.
        times_seen, facts_seen = Observation(), Observation()
        new_times = new_times.observe(times_seen, F.max("datetime_key").alias("last"))
        merged = store.put_batches({**{DIMENSION_TABLES[n]: d for n, d in codes.items()}, TIME_TABLE: new_times}, batch)
        vendor, rate, payment, added = (merged[t] for t in ("dim_vendor", "dim_rate_code", "dim_payment_type", TIME_TABLE))
        hours = known.unionByName(added)
        fact = build_fact_incremental(raw, vendor, rate, payment, hours, start=start).observe(
            facts_seen, F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"), F.max("trip_key").alias("last")
        )
        fact = store.put_batch(FACT_TABLE, batch, fact)
        require_no_violations(constraint_violations(vendor, rate, payment, added, fact, datetime_keys=hours))
        facts, last_time = facts_seen.get, times_seen.get["last"]
        entry = (month, facts["rows"], facts["revenue"], (facts["last"] or start - 1) + 1, (last_time or time_start - 1) + 1, files or [""])
        store.put_batch(LOAD_LOG, batch, store.spark.createDataFrame([entry], LOAD_LOG_COLUMNS).coalesce(1))
        store.mark_complete(batch, {t: instead_of or [] for t in (RAW_TABLE, FACT_TABLE, LOAD_LOG)})
        self.loaded.append(batch)

    def replace_month(self, month: str, corrected: DataFrame, files: list[str] | None = None) -> None:
        """Put a corrected file's rows in the place of all that was loaded for its month.

        Other months keep their rows and keys, and the dimensions all their
        members, which facts of other months may use.  The files loaded before
        count as loaded still, so ``load`` doesn't bring them back.  Until all is
        written and checked, readers see the earlier rows.
        """
        earlier = self.store.batches_of(LOAD_LOG, month)
        known = {f for b in earlier for r in self.store.batch_table(LOAD_LOG, b).select("files").collect() for f in r["files"]}
        batch = f"{month}-{uuid.uuid4().hex[:16]}"
        self.load_batch(batch, corrected, month, sorted(known.union(files or [])), instead_of=earlier)

    def load(self, raw: DataFrame, months: list[str] | None = None) -> "IncrementalWarehouse":
        """Load, month by month, the rows of ``raw`` from files not loaded before.

        A month may come in several files, at once or later; rows that come from
        no file count as one file of their month.
        """
        select_required(raw)
        found = raw if months is None else raw.where(F.col("file_month").isin(months))
        found = found.select("file_month", F.input_file_name().alias("file"))
        found = found.groupBy("file_month").agg(F.collect_set("file").alias("files")).collect()
        known: dict[str, set[str]] = {}
        if self._last_batch() is not None:
            for r in self.load_log().select("file_month", "files").collect():
                known.setdefault(r["file_month"], set()).update(r["files"])
        for month, files in sorted((r["file_month"], sorted(r["files"])) for r in found):
            rows, before = raw.where(F.col("file_month") == month), known.get(month, set())
            new = [f for f in files if f not in before]
            if before and new:
                digest = hashlib.sha256("\n".join(new).encode()).hexdigest()[:16]
                self.load_batch(f"{month}-{digest}", rows.where(F.input_file_name().isin(new)), month, new)
            elif new:
                self.load_batch(month, rows, files=new)
        return self

    def fact_with_codes(self) -> DataFrame:
        """The final fact, each row with its keys and their natural values."""
        codes = self.code_dimensions()
        vendor = codes["vendor"].select("vendor_key", "vendorid")
        rate = codes["rate_code"].select("ratecode_key", "ratecodeid")
        payment = codes["payment_type"].select("payment_type_key", "payment_type")
        times = self.time_dimension().select(F.col("datetime_key").alias("pickup_datetime_key"), "pickup_datetime")
        f = (
            self.fact()
            .join(vendor, "vendor_key")
            .join(rate, "ratecode_key")
            .join(payment, "payment_type_key")
            .join(times, "pickup_datetime_key")
        )
        return f.select(
            "trip_key",
            "vendor_key",
            "vendorid",
            "ratecode_key",
            "ratecodeid",
            "payment_type_key",
            "payment_type",
            "pickup_datetime_key",
            "pickup_datetime",
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "total_amount",
            "congestion_surcharge",
        )


def seeded(store: TableStore, dw_vendor: DataFrame, dw_rate_code: DataFrame, dw_payment_type: DataFrame, dw_pickup_time: DataFrame) -> IncrementalWarehouse:
    return IncrementalWarehouse(
        store,
        {"vendor": dw_vendor, "rate_code": dw_rate_code, "payment_type": dw_payment_type},
        dw_pickup_time,
    )


def merged_dimensions_for(seed: IncrementalWarehouse, conformed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Dimensions after one batch of conformed trips: merged and back-filled codes, merged times."""
    codes = backfill_code_dimensions(merge_code_dimensions(seed.seed_codes, dims.dimension_values(conformed)))
    times = dims.merge_pickup_times(seed.seed_times, conformed)
    return codes, times
