"""CSV trip deliveries ingested as their files land.

Each landed file holds lines of a delivered CSV file, split into its 19 text
fields; a large delivery may land as several.  Every micro-batch is parsed with the bulk-load rules; good
lines go to staging and the rest to the quarantine table, both written as the
micro-batch's slice and committed together.  A slice is named after the files it
came from, so a replayed micro-batch rewrites the same slice, and another
landing folder or a new checkpoint adds to what is there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import TRIP_FILE_COLUMNS
from tripmart.sources.csv_text import QUARANTINE_TABLE, STAGING_TABLE, lines_by_table
from tripmart.sources.store import TableStore

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("csv_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TRIP_FILE_COLUMNS]
)


def stream_csv_deliveries(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, run_until_idle: bool = True, files_per_batch: int = 1
):
    """Load CSV line files landing in ``landing``, ``files_per_batch`` at a time, into staging and quarantine tables of ``store``."""

    def load(lines: DataFrame, epoch: int) -> None:
        names = sorted(r[0] for r in lines.select(F.input_file_name()).distinct().collect())
        batch = hashlib.sha256("\n".join(names).encode()).hexdigest()[:32]
        store.put_batch_by_table(*lines_by_table(lines), batch)
        store.mark_complete(batch)

    writer = (
        spark.readStream.schema(CSV_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
    )
    if run_until_idle:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def staged_lines(store: TableStore) -> DataFrame:
    return store.table(STAGING_TABLE)


def quarantine(store: TableStore) -> DataFrame:
    return store.table(QUARANTINE_TABLE)
