"""Ready-made jobs over a folder of delivered corpus tables (``documents``, ``labels``, ``pages``, ``embeddings``).

Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import near_duplicates as near_documents
from tripmart.llm import near_vectors as vectors
from tripmart.llm import main_text, packing, personal_data, quality, tokens, toxicity, warc
from tripmart.session import fresh_dir

#: Kinds whose spans follow from their patterns and checks alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_warc(table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).cast("bigint")
    records = warc.read_warc(archives)
    # A stored payload's digest is taken anew; a revisit only has the one it was written with.
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents without using labels: ``doc_id, score, kept``."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", quality.quality("text", quality.train_on(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and check-sum every piece."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return vectors.near_vectors(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data in all documents."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")
    base = F.filter(spans, lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    return near_documents.near_duplicates(table(spark, folder, "documents"), width=2).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; a fifth of them, by the checksum of their id, is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = toxicity.train_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids, decode these, and digest both."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    rows = table(spark, folder, "documents").select("doc_id", tokens.encode("text", ranks).alias("ids"))
    rows = rows.withColumn("decoded", tokens.decode("ids", ranks))
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text.main_text("html", main_text.learn_from(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
