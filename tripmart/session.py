"""Session helpers: the shared work folder.

Join strategies are left to the planner.  Dimensions are written before the
fact reads them, so the planner knows their size on disk and broadcasts one
only below ``spark.sql.autoBroadcastJoinThreshold``; larger ones are joined by
shuffle, and adaptive execution converts a shuffle join to a broadcast when
the runtime size of a side turns out small, or splits skewed partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream progress.

    This is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session without that setting gets a fresh private folder, which also
    becomes its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read from there, so that a lost executor costs no earlier step."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
