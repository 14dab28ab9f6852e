"""From raw documents to token ids: filter, deduplicate, protect, mix and encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base)`` and returns a table
that is written before the next stage reads it, so a lost executor costs one stage's work at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs, mixture, pieces, pseudonyms, simhash, weak_quality
from marquee.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return weak_quality.drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def replace_private_values(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put pseudonyms for private values."""
    return pseudonyms.pseudonymize_documents(docs, jobs.pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or drop documents until every source has its share."""
    return mixture.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document in the mixture."""
    return pieces.encode_documents(docs, jobs.tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("private values", replace_private_values),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``base``, writing each below ``spark.checkpoint.dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
