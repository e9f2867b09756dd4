"""Monthly trip files loaded as they land in a folder.

A file-source stream picks up new files, oldest first and by default one per
micro-batch, and hands them to the incremental loader, which makes one batch of
a month's files in a micro-batch.  Progress lives in two places: the stream's
checkpoint (which files were handed over) and the warehouse's load log (which
files are loaded).  After a stop, the stream replays at most the micro-batch
that was in flight; the loader skips what it completed of it and otherwise
writes it again, so no file is loaded twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.staging import select_required
from tripmart.plans.incremental import IncrementalWarehouse
from tripmart.sources.parquet import TRIP_FILES_SCHEMA


def trip_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """New Parquet trip files in ``landing`` as a stream, ``files_per_batch`` at a time, oldest first."""
    return (
        spark.readStream.schema(TRIP_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def stream_trip_files_to_fact(
    spark: SparkSession, landing: str, warehouse: IncrementalWarehouse, checkpoint: str, run_until_idle: bool = True, files_per_batch: int = 1
):
    """Load every file landing in ``landing`` into ``warehouse``, one incremental batch per month and ``files_per_batch`` files.

    With ``run_until_idle`` the stream processes what has landed and stops;
    otherwise it keeps watching the folder and the running query is returned.
    """

    def load(files: DataFrame, epoch: int) -> None:
        names = [r[0] for r in files.select(F.input_file_name()).distinct().collect()]
        if names:  # the stream's schema would turn a missing column into NULLs
            select_required(spark.read.parquet(*names))
            warehouse.load(files)

    writer = trip_file_stream(spark, landing, files_per_batch).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if run_until_idle:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def batch_results(warehouse: IncrementalWarehouse) -> DataFrame:
    """Per loaded file month: the fact rows it appended and their revenue."""
    log = warehouse.load_log().groupBy("file_month")
    return log.agg(F.sum("fact_rows").alias("fact_rows"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
