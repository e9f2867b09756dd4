"""CSV files as records with their true line numbers, read by many tasks.

Spark reads the files in ranges of bytes, so one large file is shared by many
tasks, and no task knows how many lines lie before its range.  The lines are
therefore written once with the range that they come from; counts for each range,
added up along each file, then give every line its number.  Quotes are handled
the same way: a line begins inside a quoted field if an odd number of lines
with an odd number of quotes lie before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import written

_RANGE = ["file", "range_start"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, its range and a number that rises along the range."""
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("line_id"),
        (quotes % 2 == 1).alias("odd"),
        F.col("value").alias("text"),
    )


def _ranges(lines: DataFrame) -> DataFrame:
    """One row for each range: the lines and odd lines before it, the last odd line before it, and the file's last one if it has no partner."""
    counts = lines.groupBy(*_RANGE).agg(
        F.min("line_id").alias("first_id"),
        F.count("*").alias("lines"),
        F.count_if("odd").alias("odd_lines"),
        F.max(F.when(F.col("odd"), F.col("line_id"))).alias("last_odd_id"),
    )
    along = Window.partitionBy("file").orderBy("range_start")
    before, whole = along.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file")
    counts = counts.withColumn("lines_before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    counts = counts.withColumn("last_odd", F.col("last_odd_id") - F.col("first_id") + F.col("lines_before") + 1)
    return counts.select(
        *_RANGE,
        "first_id",
        "lines_before",
        F.coalesce(F.sum("odd_lines").over(before), F.lit(0)).alias("odd_before"),
        F.max("last_odd").over(before).alias("odd_line_before"),
        F.col("odd_lines").alias("odd_inside"),
        F.when(F.sum("odd_lines").over(whole) % 2 == 1, F.max("last_odd").over(whole)).alias("unclosed"),
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files under ``path``: ``line_id, csv_file, line_no, line_text``.

    ``csv_file`` is the file's name and ``line_no`` the line on which the record
    starts, from 1; header and blank lines count, but blank lines aren't records.
    ``line_text`` is the record as it stands in the file without its line end
    (LF or CRLF); a quoted field may hold line breaks.  A quote that its file
    never closes ends with its line, so it spoils one record only.  ``line_id``
    is unique.  The result doesn't depend on how files are split.
    """
    lines = written(_lines(spark, path), "csv-lines")
    numbered = lines.join(_ranges(lines), _RANGE)
    numbered = numbered.withColumn("line_no", F.col("line_id") - F.col("first_id") + F.col("lines_before") + 1)
    # Most ranges have no record of several lines; only the others are put in order.
    spread = (F.col("odd_inside") > 0) | (F.col("odd_before") % 2 == 1)
    within = Window.partitionBy(*_RANGE).orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    odd_before = F.col("odd_before") + F.coalesce(F.count_if("odd").over(within), F.lit(0))
    odd_line = F.coalesce(F.max(F.when(F.col("odd"), F.col("line_no"))).over(within), F.col("odd_line_before"))
    continued = (F.col("opened") % 2 == 1) & ~F.coalesce(F.col("odd_line") == F.col("unclosed"), F.lit(False))
    parts = (
        numbered.where(spread)
        .withColumns({"opened": odd_before, "odd_line": odd_line})
        .withColumn("start", F.when(continued, F.col("odd_line")).otherwise(F.col("line_no")))
    )
    part = F.struct("line_no", "line_id", "text")
    joined = parts.groupBy("file", F.col("start").alias("line_no")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["line_id"].alias("line_id"), "line_no", F.array_join("parts.text", "\n").alias("text"))
    records = numbered.where(~spread).select("file", "line_id", "line_no", "text").union(joined.select("file", "line_id", "line_no", "text"))
    return records.where(F.trim(F.regexp_replace("text", r"[\t\r]", "")) != "").select(
        "line_id",
        F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B"))).alias("csv_file"),
        "line_no",
        F.regexp_replace("text", r"\r\z", "").alias("line_text"),
    )
