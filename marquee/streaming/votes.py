"""Streaming maintenance of the vote-log tables.

Every sink is a ``foreachBatch`` function whose effect is idempotent: running
the same micro-batch twice (after a crash between the write and the commit
of the stream's progress) leaves the tables as one run would.

* The clean log and the quarantine are partitioned by UTC day of casting.  A
  replay carries the same event time as its first copy, so checking whether
  an event was already logged only reads the day partitions the batch
  touches (dynamic partition pruning on the join with the batch).
* Current votes are folded per batch into a folder named after the batch, and
  over all batches when the table is read.  A batch run twice replaces its own
  folder only.  Refreshed ratings merge the published ratings with these votes
  at the same time, so there is no copy that could be left half made.
* Daily windows and trending lists are recomputed for the days a batch touches from the tables above, never incremented,
  so they too are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import normalize_client, utc_day, valid_score
from marquee.operators.topk import top_k_per_group
from marquee.plans.votes import VOTE_COLUMNS, merge_ratings, ratings_of
from marquee.session import checkpoint_root

TRENDING_LENGTH = 10

_LOG_SCHEMA = T.StructType([
    T.StructField("vote_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("title_id", T.StringType()), T.StructField("score", T.LongType()),
    T.StructField("voted_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()), T.StructField("day", T.DateType())])

_QUARANTINE_SCHEMA = T.StructType(_LOG_SCHEMA.fields + [T.StructField("month", T.DateType())])

_CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("title_id", T.StringType()),
    T.StructField("vote_id", T.LongType()), T.StructField("score", T.LongType()),
    T.StructField("voted_at", T.TimestampType()),
    T.StructField("vote_ids", T.ArrayType(T.LongType())), T.StructField("batch", T.LongType())])

_WINDOW_SCHEMA = T.StructType([
    T.StructField("title_id", T.StringType()), T.StructField("votes", T.LongType()),
    T.StructField("score_sum", T.LongType()), T.StructField("day", T.DateType())])

_TRENDING_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rank", T.LongType()),
    T.StructField("title_id", T.StringType()), T.StructField("votes", T.LongType()),
    T.StructField("month", T.DateType())])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, *partition: str) -> None:
    """Create an empty table at ``path`` unless one is there already."""
    try:
        spark.read.schema(schema).parquet(path)
        return
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition).parquet(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``df``; a large partition value has several writers."""
    (df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _append_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Append ``df`` grouped by partition value, so each batch adds few files.

    Adaptive execution splits a value that holds much of the batch among several writers.
    """
    df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def _keys_of(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality partition column (days) of a batch."""
    return [r[0] for r in df.select(col).distinct().collect()]


# ---------------------------------------------------------------- clean log

def append_new_events(batch: DataFrame, log_dir: str) -> list[dt.date]:
    """Append the batch's unseen events to ``<log_dir>/clean`` and ``<log_dir>/quarantine``.

    The clean log is partitioned by day of casting and the (small)
    quarantine by month, so checking for replays reads only the partitions
    of the days (months) the batch holds.  Returns the days of the batch's events,
    valid or not.
    """
    spark = batch.sparkSession
    clean_path, quarantine_path = f"{log_dir}/clean", f"{log_dir}/quarantine"
    ensure_table(spark, clean_path, _LOG_SCHEMA, "day")
    ensure_table(spark, quarantine_path, _QUARANTINE_SCHEMA, "month")
    ok = valid_score("score")

    def once(votes: DataFrame) -> DataFrame:
        return votes.dropDuplicates(["vote_id"]).select(
            *[normalize_client("client").alias("client") if c == "client" else F.col(c) for c in VOTE_COLUMNS],
            utc_day("voted_at").alias("day"))

    # Spark does not prune partitions of the build side of an anti join by itself, so the days
    # (and months) of the batch, a short list, filter the logged partitions explicitly.
    days = _keys_of(batch.select(utc_day("voted_at").alias("day")), "day")
    months = sorted({d.replace(day=1) for d in days if d is not None})
    seen_clean = _read(spark, clean_path, _LOG_SCHEMA).where(F.col("day").isin(days)).select("vote_id")
    # Copies are equal, so each kind of event is picked out before copies are dropped.
    new_clean = once(batch.where(ok)).join(seen_clean, "vote_id", "left_anti")
    _append_partitions(new_clean.select(*_LOG_SCHEMA.fieldNames()), clean_path, "day")
    invalid = once(batch.where(~ok)).withColumn("month", F.trunc("day", "month"))
    seen_bad = (_read(spark, quarantine_path, _QUARANTINE_SCHEMA).where(F.col("month").isin(months))
                .select("vote_id"))
    new_bad = invalid.join(seen_bad, "vote_id", "left_anti")
    _append_partitions(new_bad.select(*_QUARANTINE_SCHEMA.fieldNames()), quarantine_path, "month")
    return days


def clean_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The clean vote log written by the stream, in the batch job's columns."""
    ensure_table(spark, f"{log_dir}/clean", _LOG_SCHEMA, "day")
    return _read(spark, f"{log_dir}/clean", _LOG_SCHEMA).select(*VOTE_COLUMNS)


# ---------------------------------------------------------------- current votes

def fold_current_votes(batch: DataFrame, current_dir: str, batch_id: int) -> None:
    """Write a batch's latest valid vote per (user, title) to the batch's own folder.

    No other folder is touched.  A batch that is run again after a stop replaces only what it
    wrote itself, from the same input, so nothing is lost and nothing counts twice.
    """
    (batch.where(valid_score("score")).groupBy("user_id", "title_id")
     .agg(F.max(F.struct("voted_at", "vote_id", "score")).alias("latest"), F.collect_set("vote_id").alias("vote_ids"))
     .select("user_id", "title_id", "latest.vote_id", "latest.score", "latest.voted_at", "vote_ids")
     .write.mode("overwrite").parquet(f"{current_dir}/batch={batch_id}"))


def current_table(spark: SparkSession, current_dir: str) -> DataFrame:
    """Each user's current vote per title over all batches, in the batch job's columns.

    Votes are told apart by their ids, so a replay in a later batch does not count again.
    """
    ensure_table(spark, current_dir, _CURRENT_SCHEMA, "batch")
    folded = _read(spark, current_dir, _CURRENT_SCHEMA).groupBy("user_id", "title_id").agg(
        F.max(F.struct("voted_at", "vote_id", "score")).alias("latest"),
        F.size(F.array_distinct(F.flatten(F.collect_list("vote_ids")))).cast("bigint").alias("n_votes"))
    return folded.select("user_id", "title_id", "latest.vote_id", "latest.score", "latest.voted_at", "n_votes")


def refreshed_ratings(published: DataFrame, current_dir: str) -> DataFrame:
    """The published ratings merged with all current votes, worked out when read."""
    return merge_ratings(published, ratings_of(current_table(published.sparkSession, current_dir)))


# ---------------------------------------------------------------- daily windows

def refresh_days(spark: SparkSession, days: list[dt.date], log_dir: str, windows_dir: str,
                 trending_dir: str | None = None, k: int = TRENDING_LENGTH) -> None:
    """Recompute the daily (day, title) windows, and optionally the trending lists, of touched days."""
    ensure_table(spark, windows_dir, _WINDOW_SCHEMA, "day")
    if not days:
        return
    logged = _read(spark, f"{log_dir}/clean", _LOG_SCHEMA).where(F.col("day").isin(days))
    windows = (logged.groupBy("day", "title_id")
               .agg(F.count(F.lit(1)).alias("votes"), F.sum("score").cast("bigint").alias("score_sum"))
               .select(*_WINDOW_SCHEMA.fieldNames()))
    _overwrite_partitions(windows, windows_dir, "day")
    if trending_dir is not None:
        ensure_table(spark, trending_dir, _TRENDING_SCHEMA, "month")
        months = F.trunc("day", "month")
        touched = [r[0] for r in spark.createDataFrame([(d,) for d in days], "day date")
                   .select(months).distinct().collect()]
        month_windows = _read(spark, windows_dir, _WINDOW_SCHEMA).where(months.isin(touched))
        top = top_k_per_group(month_windows, ["day"], [F.col("votes").desc(), F.col("title_id").asc()], k)
        _overwrite_partitions(top.withColumn("month", months).select(*_TRENDING_SCHEMA.fieldNames()),
                              trending_dir, "month")


def daily_windows(spark: SparkSession, windows_dir: str) -> DataFrame:
    """The votes and score sums per day and title."""
    ensure_table(spark, windows_dir, _WINDOW_SCHEMA, "day")
    return _read(spark, windows_dir, _WINDOW_SCHEMA).select("day", "title_id", "votes", "score_sum")


def trending_titles(spark: SparkSession, trending_dir: str) -> DataFrame:
    """The most voted titles per day."""
    ensure_table(spark, trending_dir, _TRENDING_SCHEMA, "month")
    return _read(spark, trending_dir, _TRENDING_SCHEMA).select("day", "rank", "title_id", "votes")


# ---------------------------------------------------------------- running a stream

def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
               name: str, available_now: bool = True):
    """Start ``stream`` with a ``foreachBatch`` sink and checkpointed progress.

    With ``available_now`` it consumes everything present and stops; the
    checkpoint lets a later run continue exactly where this one ended.
    """
    writer = (stream.writeStream.queryName(name).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_log_sink(log_dir: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, log_dir)
    return sink


def current_votes_sink(current_dir: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        fold_current_votes(batch, current_dir, batch_id)
    return sink


def daily_sink(log_dir: str, windows_dir: str, trending_dir: str | None = None) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        days = append_new_events(batch, log_dir)
        refresh_days(batch.sparkSession, days, log_dir, windows_dir, trending_dir)
    return sink


def prepare(spark: SparkSession) -> None:
    """Streaming sinks cut lineage with checkpoints; make sure a folder is set."""
    checkpoint_root(spark)
