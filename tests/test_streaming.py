"""Streaming jobs: final tables equal the batch jobs, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from marquee.plans import questions as q
from marquee.plans import votes as v
from marquee.streaming import jobs
from tests.helpers import assert_same, rows_of


def _split(src: str, dst: str, name: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in row order (row order is arrival order)."""
    table = pq.read_table(src)
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def vote_parts(data_dir, tmp_path):
    folder = str(tmp_path / "incoming")
    _split(os.path.join(data_dir, "odd", "user_votes.parquet"), folder, "user_votes", 4)
    return folder


CASES = [
    (jobs.stream_vote_log_clean, v.VOTE_LOG_DEDUPE_SQL),
    (jobs.stream_current_user_votes, v.CURRENT_USER_VOTES_SQL),
    (jobs.stream_ratings_refresh, v.RATINGS_MERGE_SQL),
    (jobs.stream_daily_title_votes, jobs.STREAM_DAILY_TITLE_VOTES_SQL),
    (jobs.stream_trending_daily, jobs.STREAM_TRENDING_DAILY_SQL),
    (jobs.vote_stream_lateness_report, v.ARRIVALS_FOR_CLOSED_DAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_vote_stream_in_batches_equals_batch_job(spark, data_dir, vote_parts, tmp_path, fn, sql):
    base = os.path.join(data_dir, "odd")
    out = str(tmp_path / "out")
    got = fn(spark, base, out_dir=out, source=vote_parts, max_files_per_trigger=1)
    assert_same(got, sql, base)


@pytest.mark.parametrize("fn", [jobs.stream_vote_log_clean, jobs.stream_current_user_votes,
                                jobs.stream_ratings_refresh], ids=lambda f: f.__name__)
def test_restart_neither_loses_nor_repeats(spark, data_dir, tmp_path, fn):
    base = os.path.join(data_dir, "odd")
    incoming = str(tmp_path / "incoming")
    staged = _split(os.path.join(data_dir, "odd", "user_votes.parquet"), str(tmp_path / "staged"),
                    "user_votes", 4)
    os.makedirs(incoming)
    out = str(tmp_path / "out")
    for path in staged[:2]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    fn(spark, base, out_dir=out, source=incoming, max_files_per_trigger=1)
    for path in staged[2:]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    second = fn(spark, base, out_dir=out, source=incoming, max_files_per_trigger=1)
    whole = fn(spark, base, out_dir=str(tmp_path / "whole"), source=incoming)
    assert sorted(rows_of(second)) == sorted(rows_of(whole))


def test_rerunning_a_batch_changes_nothing(spark, data_dir, tmp_path):
    from marquee.sources.catalogue import read_table
    from marquee.streaming import votes as sv
    base = os.path.join(data_dir, "odd")
    batch = read_table(spark, base, "user_votes")
    current = str(tmp_path / "current")
    sv.fold_current_votes(batch, current, 0)
    once = sorted(rows_of(sv.current_table(spark, current)))
    sv.fold_current_votes(batch, current, 0)
    assert sorted(rows_of(sv.current_table(spark, current))) == once
    sv.fold_current_votes(batch.limit(500), current, 1)
    assert sorted(rows_of(sv.current_table(spark, current))) == once
    log = str(tmp_path / "log")
    sv.append_new_events(batch, log)
    first = sorted(rows_of(sv.clean_log(spark, log)))
    sv.append_new_events(batch, log)
    assert sorted(rows_of(sv.clean_log(spark, log))) == first


def test_a_batch_stopped_midway_is_made_whole_by_its_rerun(spark, data_dir, tmp_path):
    from marquee.sources.catalogue import read_table
    from marquee.streaming import votes as sv
    base = os.path.join(data_dir, "odd")
    votes = read_table(spark, base, "user_votes")
    current = str(tmp_path / "current")
    early, late = votes.where("vote_id % 2 = 0"), votes.where("vote_id % 2 = 1")
    sv.fold_current_votes(early, current, 0)
    # The stop leaves part of the second batch behind.
    sv.fold_current_votes(late.limit(100), current, 1)
    sv.fold_current_votes(late, current, 1)
    assert_same(sv.current_table(spark, current), v.CURRENT_USER_VOTES_SQL, base)
    assert_same(sv.refreshed_ratings(read_table(spark, base, "ratings"), current), v.RATINGS_MERGE_SQL, base)


@pytest.mark.parametrize("fn,sql", [(jobs.stream_title_type_counts, q.TITLES_PER_TYPE_SQL),
                                    (jobs.stream_genre_counts, q.GENRE_COUNTS_SQL)],
                         ids=["title_type_counts", "genre_counts"])
def test_catalogue_streams_equal_batch_counts(spark, data_dir, tmp_path, fn, sql):
    base = os.path.join(data_dir, "odd")
    incoming = str(tmp_path / "titles")
    _split(os.path.join(base, "titles.parquet"), incoming, "titles", 3)
    got = fn(spark, base, out_dir=str(tmp_path / "out"), source=incoming, max_files_per_trigger=1)
    assert_same(got, sql, base)


FOLDER_CASES = [
    (jobs.stream_daily_title_votes, jobs.STREAM_DAILY_TITLE_VOTES_SQL),
    (jobs.stream_genre_counts, q.GENRE_COUNTS_SQL),
    (jobs.stream_trending_daily, jobs.STREAM_TRENDING_DAILY_SQL),
    (jobs.stream_title_type_counts, q.TITLES_PER_TYPE_SQL),
    (jobs.stream_vote_log_clean, v.VOTE_LOG_DEDUPE_SQL),
    (jobs.vote_stream_lateness_report, v.ARRIVALS_FOR_CLOSED_DAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", FOLDER_CASES, ids=[c[0].__name__ for c in FOLDER_CASES])
def test_tables_stored_as_folders_are_streamed(spark, data_dir, tmp_path, fn, sql):
    base = os.path.join(data_dir, "odd")
    for name in ("user_votes", "titles"):
        _split(os.path.join(base, f"{name}.parquet"), str(tmp_path / f"{name}.parquet"), name, 3)
    assert_same(fn(spark, str(tmp_path)), sql, base)


def test_streams_without_input_give_empty_tables(spark, tmp_path):
    for name in ("user_votes", "titles"):
        (tmp_path / f"{name}.parquet").mkdir()
    for fn, _ in FOLDER_CASES:
        assert fn(spark, str(tmp_path)).count() == 0


def test_replay_check_reads_only_the_batch_days(spark, data_dir, tmp_path, capsys):
    import datetime as dt

    from pyspark.sql import functions as F

    from marquee.sources.catalogue import read_table
    from marquee.streaming import votes as sv
    log = str(tmp_path / "log")
    votes = read_table(spark, os.path.join(data_dir, "sf0.001"), "user_votes")
    sv.append_new_events(votes, log)
    first_day = votes.where(F.col("voted_at") < F.lit(dt.datetime(2019, 1, 2))).limit(5)
    day = dt.date(2019, 1, 1)
    seen = sv._read(spark, f"{log}/clean", sv._LOG_SCHEMA).where(F.col("day").isin([day]))
    capsys.readouterr()
    first_day.join(seen, "vote_id", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(day" in plan and "2019-01-01" in plan


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    from marquee.streaming.votes import _append_partitions
    # Made-up events, all of one day.
    rows = spark.range(400_000).selectExpr("id AS vote_id", "uuid() AS client", "DATE'2024-01-01' AS day").repartition(8)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        _append_partitions(rows, str(tmp_path / "log"), "day")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for f in os.listdir(tmp_path / "log" / "day=2024-01-01") if f.startswith("part-")]
    assert len(files) > 1
    assert spark.read.parquet(str(tmp_path / "log")).count() == 400_000
