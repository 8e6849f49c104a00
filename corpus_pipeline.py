"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's documents and the input table directory. Its output is
written to Parquet and read back, so no stage depends on the previous stage's executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jobs import toxicity_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.secret_scan import redact_secrets, scan_secrets
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.tables import read_table

REDACTED = "<SECRET>"
VOCABULARY_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials and update ``n_chars`` to match. Widely copied example credentials are kept."""
    redacted = redact_secrets(docs, scan_secrets(docs), REDACTED)
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences, returning one row per chunk with its token IDs and position."""
    return pack_documents(docs, Tokenizer.load(spark, VOCABULARY_FILE), EOS_TOKEN_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_live_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Null and empty texts pass every filter and are packed as a single EOS token. Rows with a null ID are never
    treated as near-duplicates, repeated rows are deduplicated, and an empty table produces no chunks.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
