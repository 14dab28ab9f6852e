"""Streaming jobs, each consuming its input as a stream and returning its result table.

Each job reads the files present in a source folder as a stream
(``trigger(availableNow=True)``), keeps its progress in a checkpoint folder
and writes to output folders below ``out_dir``.  Running it again with the
same folders continues after the last committed batch, so a restart neither
loses nor repeats input.  By default the source is ``<base>/<table>.parquet``,
a file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import MISSING_MARKER, tokens
from marquee.plans.votes import arrivals_for_closed_days
from marquee.session import new_work_dir
from marquee.sources.catalogue import read_table
from marquee.streaming import votes as sv
from marquee.streaming.sources import stored_table, table_stream


def _votes(spark: SparkSession, base: str, source: str | None, file_glob: str | None,
           max_files: int | None) -> DataFrame:
    if source is None:
        source = base if file_glob else stored_table(base, "user_votes")
    return table_stream(spark, source, "user_votes", file_glob, max_files)


def _titles(spark: SparkSession, base: str, source: str | None, file_glob: str | None,
            max_files: int | None) -> DataFrame:
    if source is None:
        source = base if file_glob else stored_table(base, "titles")
    return table_stream(spark, source, "titles", file_glob, max_files)


def stream_vote_log_clean(spark: SparkSession, base: str, out_dir: str | None = None,
                          source: str | None = None, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new, valid vote event once to the clean log; quarantine invalid ones once."""
    out = out_dir or new_work_dir(spark, "stream_vote_log_clean")
    sv.prepare(spark)
    sv.run_stream(_votes(spark, base, source, file_glob, max_files_per_trigger),
                  sv.clean_log_sink(f"{out}/log"), f"{out}/checkpoint", "vote_log_clean")
    return sv.clean_log(spark, f"{out}/log")


def stream_current_user_votes(spark: SparkSession, base: str, out_dir: str | None = None,
                              source: str | None = None, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every batch into the current-vote table keyed by (user_id, title_id)."""
    out = out_dir or new_work_dir(spark, "stream_current_user_votes")
    sv.prepare(spark)
    sv.run_stream(_votes(spark, base, source, file_glob, max_files_per_trigger),
                  sv.current_votes_sink(f"{out}/current"), f"{out}/checkpoint", "current_user_votes")
    return sv.current_table(spark, f"{out}/current")


def stream_ratings_refresh(spark: SparkSession, base: str, out_dir: str | None = None,
                           source: str | None = None, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the published ratings merged with users' current votes as votes stream in."""
    out = out_dir or new_work_dir(spark, "stream_ratings_refresh")
    sv.prepare(spark)
    sv.run_stream(_votes(spark, base, source, file_glob, max_files_per_trigger),
                  sv.current_votes_sink(f"{out}/current"), f"{out}/checkpoint", "ratings_refresh")
    return sv.refreshed_ratings(read_table(spark, base, "ratings"), f"{out}/current")


def vote_stream_lateness_report(spark: SparkSession, base: str, out_dir: str | None = None,
                                source: str | None = None, file_glob: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day of arrival, the streamed votes for days already closed and what rewriting those days touches.

    The report is worked out from the clean log, so it does not depend on how the stream was cut.
    """
    return arrivals_for_closed_days(stream_vote_log_clean(
        spark, base, out_dir or new_work_dir(spark, "vote_stream_lateness"), source, file_glob,
        max_files_per_trigger))


def _daily(spark: SparkSession, base: str, out: str, source: str | None, file_glob: str | None,
           max_files: int | None, trending: bool) -> None:
    sv.prepare(spark)
    sv.run_stream(_votes(spark, base, source, file_glob, max_files),
                  sv.daily_sink(f"{out}/log", f"{out}/windows", f"{out}/trending" if trending else None),
                  f"{out}/checkpoint", "daily_title_votes")


def stream_daily_title_votes(spark: SparkSession, base: str, out_dir: str | None = None,
                             source: str | None = None, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid votes and score sums per (UTC day of casting, title), late events included."""
    out = out_dir or new_work_dir(spark, "stream_daily_title_votes")
    _daily(spark, base, out, source, file_glob, max_files_per_trigger, trending=False)
    return sv.daily_windows(spark, f"{out}/windows")


def stream_trending_daily(spark: SparkSession, base: str, out_dir: str | None = None,
                          source: str | None = None, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten most voted titles of each UTC day, maintained from the daily windows."""
    out = out_dir or new_work_dir(spark, "stream_trending_daily")
    _daily(spark, base, out, source, file_glob, max_files_per_trigger, trending=True)
    return sv.trending_titles(spark, f"{out}/trending")


def _complete_mode(spark: SparkSession, result: DataFrame, out: str, name: str) -> DataFrame:
    """Run a streaming aggregate in complete mode; each batch replaces the output table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/table")

    (result.writeStream.queryName(name).outputMode("complete").foreachBatch(sink)
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    # Without any input there was no batch, and so no table yet.
    sv.ensure_table(spark, f"{out}/table", result.schema)
    return spark.read.schema(result.schema).parquet(f"{out}/table")


def stream_title_type_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                             source: str | None = None, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running number of titles per type (NULL is a type) as the catalogue streams in.

    The counts live in Spark's checkpointed state store, one small entry per type.
    """
    out = out_dir or new_work_dir(spark, "stream_title_type_counts")
    titles = _titles(spark, base, source, file_glob, max_files_per_trigger)
    counts = titles.groupBy("type").agg(F.count(F.lit(1)).alias("title_count"))
    return _complete_mode(spark, counts, out, "title_type_counts")


def stream_genre_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                        source: str | None = None, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running genre counts (marker cells skipped, empty tokens dropped) as the catalogue streams in."""
    out = out_dir or new_work_dir(spark, "stream_genre_counts")
    titles = _titles(spark, base, source, file_glob, max_files_per_trigger)
    g = F.col("genres")
    genres = titles.where(g.isNotNull() & (g != F.lit(MISSING_MARKER))).select(
        F.explode(tokens("genres")).alias("genre"))
    counts = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("genre_count"))
    return _complete_mode(spark, counts, out, "genre_counts")


STREAM_DAILY_TITLE_VOTES_SQL = """
SELECT CAST(timezone('UTC', voted_at) AS DATE) AS day, title_id, count(*) AS votes,
       CAST(sum(score) AS BIGINT) AS score_sum
FROM (SELECT DISTINCT vote_id, title_id, score, voted_at FROM user_votes WHERE score BETWEEN 1 AND 10)
GROUP BY 1, 2
"""

STREAM_TRENDING_DAILY_SQL = f"""
WITH w AS ({STREAM_DAILY_TITLE_VOTES_SQL})
SELECT day, CAST(rn AS BIGINT) AS rank, title_id, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY votes DESC, title_id) AS rn FROM w)
WHERE rn <= 10
"""
