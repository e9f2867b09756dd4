"""CSV deliveries in and CSV files out.

Delivered CSV lines arrive split by position into their 19 text fields
(``trip_csv_rows``).  Loading applies the bulk-load rules: every field is
trimmed of spaces and tabs; empty, blank or NaN fields are NULL; numbers must
be plain decimals and timestamps one of three layouts.  A line with any field
that breaks the rules is quarantined with the names of the failing fields
instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    DECIMAL_WITH_EXPONENT,
    PLAIN_DECIMAL,
    is_nan_text,
    nan_to_null,
    parse_number,
    parse_timestamp,
    plain_double,
    text_value,
    trim_blanks,
)
from tripmart.schemas import COERCED_NUMERIC_FIELDS, LOWER_CASE_NAMES, TRIP_FILE_COLUMNS
from tripmart.sources.csv_records import read_csv_records

#: Where a line comes from; records of real files have their text too.
LINE_COLUMNS = ["line_id", "csv_file", "line_no", "line_text"]


def _line_columns(rows: DataFrame) -> list[str]:
    return [c for c in LINE_COLUMNS if c in rows.columns]


def data_lines(rows: DataFrame) -> DataFrame:
    """Lines after the header line of each file; a line of unknown number counts as one."""
    return rows.where(F.col("line_no").isNull() | (F.col("line_no") > 1))


def _typed(field: str, text: Column) -> Column:
    """The typed value of a field's cleaned text under the load rules."""
    if field.startswith("tpep_"):
        return parse_timestamp(text)
    if field == "store_and_fwd_flag":
        return text
    return parse_number(text, PLAIN_DECIMAL)


def _cleaned_lines(rows: DataFrame) -> DataFrame:
    """Data lines with every field's cleaned text, computed once per field in its own projection."""
    return data_lines(rows).select(*_line_columns(rows), *[text_value(f).alias(f"_t_{f}") for f in TRIP_FILE_COLUMNS])


def parse_trip_lines(rows: DataFrame) -> DataFrame:
    """Typed fields plus ``failed_fields`` (names of fields that break the rules) per data line.

    Cleaning, typing and the failure check are separate projections, so each
    field's text is trimmed once and parsed once rather than inside every
    conditional that needs it.
    """
    cleaned = _cleaned_lines(rows)
    typed = cleaned.select(
        *_line_columns(rows),
        *[F.col(f"_t_{f}") for f in TRIP_FILE_COLUMNS],
        *[_typed(f, F.col(f"_t_{f}")).alias(LOWER_CASE_NAMES.get(f, f)) for f in TRIP_FILE_COLUMNS],
    )
    fails = [
        F.when(F.col(f"_t_{f}").isNotNull() & F.col(LOWER_CASE_NAMES.get(f, f)).isNull(), F.lit(f))
        for f in TRIP_FILE_COLUMNS
    ]
    return typed.select(
        *_line_columns(rows),
        *[LOWER_CASE_NAMES.get(f, f) for f in TRIP_FILE_COLUMNS],
        F.array_compact(F.array(*fails)).alias("failed_fields"),
    )


STAGING_COLUMNS = ["line_id"] + [LOWER_CASE_NAMES.get(c, c) for c in TRIP_FILE_COLUMNS]


def loaded_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines with no failing field, in the all-double staging layout."""
    return parsed.where(F.size("failed_fields") == 0).select(*STAGING_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines with at least one failing field: where they come from and the failing field names."""
    return parsed.where(F.size("failed_fields") > 0).select(*_line_columns(parsed), "failed_fields")


STAGING_TABLE, QUARANTINE_TABLE = "stg_yellow_tripdata", "quarantined_lines"


def lines_by_table(rows: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Parsed data lines with the ``table`` that each belongs to, and both tables' columns, for ``TableStore.replace_by_table``."""
    parsed = parse_trip_lines(rows)
    table = F.when(F.size("failed_fields") == 0, STAGING_TABLE).otherwise(QUARANTINE_TABLE)
    return parsed.withColumn("table", table), {
        STAGING_TABLE: STAGING_COLUMNS,
        QUARANTINE_TABLE: [*_line_columns(parsed), "failed_fields"],
    }


def ingest_trip_csv(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded staging rows, quarantined lines) of CSV deliveries."""
    parsed = parse_trip_lines(rows)
    return loaded_lines(parsed), quarantined_lines(parsed)


def coerce_numeric_fields(rows: DataFrame) -> DataFrame:
    """The 14 numeric fields as doubles; unparseable, empty, blank or NaN text gives NULL.

    Numbers may carry an exponent here.  VendorID is passed on as its text.
    """
    cleaned = data_lines(rows).select("line_id", "VendorID", *[text_value(f).alias(f"_t_{f}") for f in COERCED_NUMERIC_FIELDS])
    out = [F.col("line_id"), F.col("VendorID")]
    for field in COERCED_NUMERIC_FIELDS:
        out.append(parse_number(F.col(f"_t_{field}"), DECIMAL_WITH_EXPONENT).alias(field))
    return cleaned.select(*out)


FAULTS = ("empty", "blank", "nan", "bad")


def _fault(field: str) -> Column:
    """What is wrong with a field's text, one of FAULTS; else an empty text."""
    trimmed = trim_blanks(F.col(field))
    return (
        F.when(F.coalesce(F.col(field), F.lit("")) == "", "empty")
        .when(trimmed == "", "blank")
        .when(is_nan_text(trimmed), "nan")
        .when(_typed(field, trimmed).isNull(), "bad")
        .otherwise("")
    )


def csv_field_faults(rows: DataFrame) -> DataFrame:
    """Per file and field: empty, blank, NaN and unparseable values, and the file's quarantined lines.

    Every field of a line has one fault at most, found in a single pass over
    its text.  The faults are counted in one aggregation per file and then
    turned into one row per field, so the lines are never multiplied by the
    number of fields.
    """
    faults = data_lines(rows).select("csv_file", *[_fault(f).alias(f) for f in TRIP_FILE_COLUMNS])
    counts = [F.count_if(F.col(f) == fault).alias(f"{f}__{fault}") for f in TRIP_FILE_COLUMNS for fault in FAULTS]
    quarantined = F.count_if(F.array_contains(F.array(*TRIP_FILE_COLUMNS), "bad")).alias("quarantined_lines")
    per_file = faults.groupBy("csv_file").agg(*counts, quarantined)
    stacked = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"{field}__empty").alias("empty"),
                F.col(f"{field}__blank").alias("blank"),
                F.col(f"{field}__nan").alias("nan"),
                F.col(f"{field}__bad").alias("unparseable"),
            )
            for field in TRIP_FILE_COLUMNS
        ]
    )
    out = per_file.select("csv_file", "quarantined_lines", F.inline(stacked))
    return out.where((F.col("empty") + F.col("blank") + F.col("nan") + F.col("unparseable")) > 0).select(
        "csv_file", "field", "empty", "blank", "nan", "unparseable", "quarantined_lines"
    )


def read_trip_csv_lines(spark, path: str) -> DataFrame:
    """Delivered CSV files under ``path`` as records split by position into their 19 text fields.

    Comma separated and quoted with doubled quotes.  ``csv_file`` is the file's
    name, ``line_no`` the line on which the record starts (1 is the header) and
    ``line_text`` the record as it stands there.  Missing last fields are NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in TRIP_FILE_COLUMNS)
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = read_csv_records(spark, path)
    # As a generated row the record is split once; as a plain column it would be split again for every field.
    return records.select(*records.columns, F.inline(F.array(F.from_csv("line_text", schema, options))))


def read_trips_csv(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """(loaded staging rows, quarantined lines) of the CSV files under ``path``, by the load rules."""
    return ingest_trip_csv(read_trip_csv_lines(spark, path))


def reject_report(quarantined: DataFrame) -> DataFrame:
    """The quarantined records of real files, for people to find and correct: file, line, text and the header's names of the failing fields."""
    return quarantined.select("csv_file", "line_no", "line_text", F.col("failed_fields").alias("failing_fields"))


# -- writing CSV ----------------------------------------------------------------
#: Months that a task writes without sorting its rows.
OPEN_FILES = 100


def parquet_to_csv(raw: DataFrame, path: str) -> None:
    """Write raw trips as CSV with a header line and no index column, one folder per file month.

    Doubles are written with the fewest digits that read back (``plain_double``), timestamps as
    yyyy-MM-dd HH:mm:ss, NULL and NaN as empty fields, empty text as ``""``; text holding a comma,
    quote or line break is quoted with doubled quotes.  Outer spaces stay.
    """
    cols = []
    for field in raw.schema.fields:
        if field.dataType.typeName() == "double":
            cols.append(plain_double(nan_to_null(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = raw.select(*cols).write.partitionBy("file_month").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    rows = rows.option("escape", '"').option("nullValue", "").option("emptyValue", '""')
    rows = rows.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    # Each task keeps a file open for every month; otherwise Spark sorts all the text of a task by month, in memory.
    conf, writers = raw.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, OPEN_FILES)
    try:
        rows.mode("overwrite").csv(path)
    finally:
        conf.set(writers, before)


def read_csv_text(spark, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files back with every field as text (file month from the folder name)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )


def export_summary_csv(summary: DataFrame, path: str) -> bool:
    """Write a daily summary as one ordered CSV file with a header and CRLF line ends.

    Nothing is written when the summary has no rows, so an earlier export
    stays as it was.  The summary holds one row per day, so a single task
    writes it.  Returns whether a file was written.
    """
    if summary.isEmpty():
        return False
    (
        summary.coalesce(1)
        .sortWithinPartitions("pickup_date")
        .write.option("header", True)
        .option("lineSep", "\r\n")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .mode("overwrite")
        .csv(path)
    )
    return True
