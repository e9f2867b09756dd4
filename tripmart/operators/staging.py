"""Staging: give raw trips the types of each warehouse profile.

Every function maps one row to one row; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.columns import nan_to_null, round_half_even_int, to_decimal
from tripmart.schemas import (
    COERCED_NUMERIC_FIELDS,
    FULL_STAGING_TYPES,
    INCREMENTAL_RAW_TYPES,
    LOWER_CASE_NAMES,
    REQUIRED_COLUMNS,
    TRIP_FILE_COLUMNS,
)


class MissingColumnsError(ValueError):
    """A trip file lacks columns the load requires."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing expected columns: {', '.join(missing)}")


def select_required(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep ``columns`` in that order; fail naming every one that is missing.

    Names match exactly, case included.  The check runs on the schema, before
    any data is read or written.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case the mixed-case trip columns and put them in file order; other columns follow."""
    renamed = df.withColumnsRenamed({k: v for k, v in LOWER_CASE_NAMES.items() if k in df.columns})
    trip = [LOWER_CASE_NAMES.get(c, c) for c in TRIP_FILE_COLUMNS if LOWER_CASE_NAMES.get(c, c) in renamed.columns]
    rest = [c for c in renamed.columns if c not in trip]
    return renamed.select(*trip, *rest)


def _lower(c: str) -> str:
    return LOWER_CASE_NAMES.get(c, c)


def stage_trips_full(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Full-profile staging: integer codes, DECIMAL(10,3) distance, DECIMAL(10,2) money.

    NaN becomes NULL.  Doubles narrow to INT by rounding ties to even and to
    decimals by rounding half away from zero; out-of-range values raise.
    The flag is kept as stored, as are the columns named in ``also``.
    """
    out = []
    for c in TRIP_FILE_COLUMNS:
        name = _lower(c)
        target = FULL_STAGING_TYPES[name]
        source = raw.schema[c].dataType
        if isinstance(target, T.IntegerType):
            e = round_half_even_int(c) if isinstance(source, T.DoubleType) else F.col(c).cast(target)
        elif isinstance(target, T.DecimalType):
            e = to_decimal(c, target)
        else:
            e = F.col(c)
        out.append(e.alias(name))
    return raw.select(*out, *also)


def stage_trips_stepwise(raw: DataFrame) -> DataFrame:
    """Stepwise staging: every number a double (exact), NaN as NULL, flag trimmed with empty as NULL."""
    out = []
    for c in TRIP_FILE_COLUMNS:
        name = _lower(c)
        if c == "store_and_fwd_flag":
            t = F.trim(F.col(c))
            e = F.when(t != "", t)
        elif c.startswith("tpep_"):
            e = F.col(c)
        else:
            e = nan_to_null(F.col(c).cast("double"))
        out.append(e.alias(name))
    return raw.select(*out)


def coerce_numeric(df: DataFrame, columns: list[str] = COERCED_NUMERIC_FIELDS) -> DataFrame:
    """Make ``columns`` doubles; NaN becomes NULL."""
    return df.withColumns({c: nan_to_null(F.col(f"`{c}`").cast("double")) for c in columns})


def fill_passenger_count(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """A missing (NULL or NaN) passenger count becomes 0.0; nothing else changes."""
    return df.withColumn(column, F.coalesce(nan_to_null(column), F.lit(0.0)))


def conform_trips_incremental(raw: DataFrame) -> DataFrame:
    """The incremental loader's 18-column raw table.

    Checks the 18 required columns (failing before anything is written),
    coerces the numeric fields with NaN as NULL, fills missing passengers
    with 0, lower-cases the names and makes the four integer codes INT.
    """
    df = coerce_numeric(select_required(raw))
    df = fill_passenger_count(df)
    df = normalize_names(df)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in INCREMENTAL_RAW_TYPES.items()])
