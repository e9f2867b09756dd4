"""Reading the delivered trip files and the dimensions an earlier load left behind."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.staging import MissingColumnsError, stage_trips_full
from tripmart.schemas import RAW_TRIP_SCHEMA, TRIP_FILE_COLUMNS

TRIP_FILES_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("file_month", T.StringType())])


def read_trips_parquet(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Read raw trip files with their own schema, every row and column as stored.

    ``path`` is a Parquet file or a folder of monthly files.  When the folder is
    laid out as ``file_month=YYYY-MM/``, the month comes from the folder name;
    otherwise it is the ``file_month`` column.  Asking for ``months`` prunes
    whole monthly folders (or row groups) at the scan.
    """
    df = spark.read.parquet(path)
    if months is not None:
        df = df.where(F.col("file_month").isin(list(months)))
    return df


def load_drifting_files(spark: SparkSession, months: dict[str, str]) -> DataFrame:
    """Monthly trip files of differing layouts in one full-profile staging table with their ``file_month``.

    ``months`` gives each month's file or folder.  Columns are matched by name in
    any letter case, whatever their order and number type.  A file may lack the
    airport fee, which is NULL then.  If any lacks another column, nothing is
    read and the error names all that are missing.
    """
    optional = "airport_fee"
    files = {month: spark.read.parquet(path) for month, path in months.items()}
    named = {month: {c.lower(): c for c in df.columns} for month, df in files.items()}
    missing = [f"{c} ({month})" for month, have in named.items() for c in TRIP_FILE_COLUMNS if c != optional and c.lower() not in have]
    if missing:
        raise MissingColumnsError(missing)
    staged = []
    for month, df in files.items():
        column = lambda f, have=named[month]: F.col(f"`{have[f.name.lower()]}`") if f.name.lower() in have else F.lit(None)
        same = df.select(*(column(f).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA), F.lit(month).alias("file_month"))
        staged.append(stage_trips_full(same, also=("file_month",)))
    rows = functools.reduce(DataFrame.unionByName, staged)
    return rows.select("file_month", *[c for c in rows.columns if c != "file_month"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
