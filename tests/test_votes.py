"""Vote-log jobs against their SQL statements, plus rerun and replay properties."""

from __future__ import annotations

import os

import pytest

from marquee.plans import votes as v
from tests.helpers import assert_same, rows_of

CASES = [
    (v.vote_log_dedupe, v.VOTE_LOG_DEDUPE_SQL),
    (v.current_user_votes, v.CURRENT_USER_VOTES_SQL),
    (v.ratings_from_votes, v.RATINGS_FROM_VOTES_SQL),
    (v.ratings_history, v.RATINGS_HISTORY_SQL),
    (v.ratings_merge, v.RATINGS_MERGE_SQL),
    (v.ratings_reconcile, v.RATINGS_RECONCILE_SQL),
    (v.daily_vote_totals, v.DAILY_VOTE_TOTALS_SQL),
    (v.late_vote_report, v.LATE_VOTE_REPORT_SQL),
    (v.votes_by_client, v.VOTES_BY_CLIENT_SQL),
    (v.trending_titles_weekly, v.TRENDING_TITLES_WEEKLY_SQL),
    (v.user_activity, v.USER_ACTIVITY_SQL),
    (v.revote_changes, v.REVOTE_CHANGES_SQL),
    (v.score_distribution_by_type, v.SCORE_DISTRIBUTION_BY_TYPE_SQL),
    (v.weighted_rank_from_votes, v.WEIGHTED_RANK_FROM_VOTES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, fn, sql):
    base = os.path.join(data_dir, folder)
    assert_same(fn(spark, base), sql, base)


def test_rerun_writes_same_rows(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    out = str(tmp_path / "log")
    first = sorted(rows_of(v.vote_log_dedupe(spark, base, out)))
    second = sorted(rows_of(v.vote_log_dedupe(spark, base, out)))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_replayed_log_changes_nothing(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    from marquee.sources.catalogue import read_table
    log = read_table(spark, base, "user_votes")
    once = sorted(rows_of(v.current_votes(v.clean_events(log))))
    twice = sorted(rows_of(v.current_votes(v.clean_events(log.unionByName(log)))))
    assert once == twice


def test_half_rounds_up(spark):
    from pyspark.sql import Row
    # Made-up current votes: one title with mean exactly 7.25, one with 7.5.
    rows = [Row(user_id=u, title_id="t1", score=s) for u, s in enumerate([7, 7, 7, 8])]
    rows += [Row(user_id=u, title_id="t2", score=s) for u, s in enumerate([7, 8])]
    got = {r["title_id"]: r["rating"] for r in v.ratings_of(spark.createDataFrame(rows)).collect()}
    assert got == {"t1": 7.3, "t2": 7.5}
