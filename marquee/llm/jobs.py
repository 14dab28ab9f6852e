"""The corpus operators applied to a folder of tables, with production parameters.

Each job is ``fn(spark, base)``, where ``base`` holds ``documents.parquet`` and, for some,
``pages.parquet`` or ``labels.parquet``.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, hosts, mixture, passages, pieces, pseudonyms, rules, shards, simhash, toxicity, weak_quality

BLOCKED_ADDRESSES = ["net/", "example.com/de/"]
ALLOWED_ADDRESSES = ["example.net/en/", "org/fr/"]
TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


@cache
def pseudonym_key() -> str:
    """The secret for pseudonyms: ``PSEUDONYM_KEY`` from the environment, or one drawn for this process.

    Under a drawn key equal values stay linked within the run, but not with those of other runs.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Each document without the passages of 35 words or more that also occur elsewhere, as a digest."""
    found = passages.remove_repeated_passages(_documents(spark, base), window=35)
    removed = F.aggregate("passage_lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality by the weakly supervised classifier, and whether it is kept."""
    return weak_quality.judge_quality(_documents(spark, base))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash and its group of near copies."""
    return simhash.near_duplicate_groups(_documents(spark, base), shingle=4, distance=4)


def private_values_replaced(spark: SparkSession, base: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates, addresses and keys."""
    return pseudonyms.pseudonymize_documents(_documents(spark, base), pseudonym_key())


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    found = pieces.encode_documents(_documents(spark, base), tokenizer_file())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, copies together."""
    found = shards.shard_documents(_documents(spark, base), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def filtered_urls(spark: SparkSession, base: str) -> DataFrame:
    """Which pages' addresses are blocked, by rule or by the words of the address."""
    return hosts.filter_urls(spark.read.parquet(f"{base}/pages.parquet"), BLOCKED_ADDRESSES, ALLOWED_ADDRESSES)


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each document's measurements, the rules it breaks and whether the current policy keeps it."""
    ledger = rules.rule_ledger(_documents(spark, base))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rules.passes("base")).alias("base_failed"), rules.passes("v1").alias("kept"), "failed_rules")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mixture of all sources by weight takes."""
    return mixture.mixture_counts(_documents(spark, base))


def token_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How each document's byte-level tokens and pieces correspond, with its groups as a digest."""
    bytes_file = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    found = alignment.align_documents(_documents(spark, base), bytes_file, tokenizer_file())
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labels, chosen by id, is never learned from and can measure the result."""
    documents, labels = _documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = toxicity.train(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
