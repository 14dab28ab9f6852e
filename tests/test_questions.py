"""The ten catalogue questions and their variants against their SQL statements."""

from __future__ import annotations

import os

import pytest

from marquee.plans import questions as q
from tests.helpers import assert_same

CASES = [
    (q.title_types, q.TITLE_TYPES_SQL, True),
    (q.longest_titles_per_type, q.LONGEST_TITLES_PER_TYPE_SQL, True),
    (q.longest_title_per_type_single, q.LONGEST_TITLE_PER_TYPE_SINGLE_SQL, True),
    (q.titles_per_type, q.TITLES_PER_TYPE_SQL, True),
    (q.id_counts_per_type, q.ID_COUNTS_PER_TYPE_SQL, True),
    (q.titles_per_decade, q.TITLES_PER_DECADE_SQL, True),
    (q.decade_share, q.DECADE_SHARE_SQL, True),
    (q.most_translated_titles, q.MOST_TRANSLATED_TITLES_SQL, True),
    (q.most_translated_titles_keep_orphans, q.MOST_TRANSLATED_TITLES_KEEP_ORPHANS_SQL, True),
    (q.top_movies_weighted, q.TOP_MOVIES_WEIGHTED_SQL, True),
    (q.top_titles_weighted_global, q.TOP_TITLES_WEIGHTED_GLOBAL_SQL, True),
    (q.movie_rating_prior, q.MOVIE_RATING_PRIOR_SQL, True),
    (q.co_cast_count, q.CO_CAST_COUNT_SQL, True),
    (q.co_cast_count_single_anchor, q.CO_CAST_COUNT_SINGLE_ANCHOR_SQL, True),
    (q.shared_movies_per_credit, q.SHARED_MOVIES_PER_CREDIT_SQL, True),
    (q.shared_movies_distinct, q.SHARED_MOVIES_DISTINCT_SQL, True),
    (q.genre_counts, q.GENRE_COUNTS_SQL, True),
    (q.genre_counts_drop_marker, q.GENRE_COUNTS_DROP_MARKER_SQL, True),
    (q.genre_split_steps, q.GENRE_SPLIT_STEPS_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, fn, sql, ordered):
    base = os.path.join(data_dir, folder)
    assert_same(fn(spark, base), sql, base, ordered=ordered)
