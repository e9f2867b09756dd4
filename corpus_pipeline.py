"""Prepare a corpus for training: drop toxic and poor documents and near-duplicates, mask personal data, pack.

``run`` applies the stages in order to the ``documents`` of a folder.  Each
stage's result is written as Parquet in the shared work folder and read again,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import packing, personal_data, quality, toxicity
from tripmart.llm.components import written
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.queries import table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a network trained on the folder's ``labels`` scores below 0.5."""
    network = toxicity.train_on(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", network) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    return docs.where(quality.quality("text", quality.train_on(docs)) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first stored, of each group sharing 80 % of their five-word shingles.

    Documents are told apart by their row, so null and repeated ids do no harm.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    repeated = near_duplicates(rows, "__row").where(~F.col("kept")).select(F.col("id").alias("__row"))
    return rows.join(repeated, "__row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
