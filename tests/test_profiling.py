"""Data-quality profiles against their SQL statements."""

from __future__ import annotations

import os

import pytest

from marquee.plans import profiling as p
from tests.helpers import assert_same

CASES = [
    (p.orphan_references, p.ORPHAN_REFERENCES_SQL),
    (p.exact_duplicate_rows, p.EXACT_DUPLICATE_ROWS_SQL),
    (p.column_null_profile, p.COLUMN_NULL_PROFILE_SQL),
    (p.genre_marker_audit, p.GENRE_MARKER_AUDIT_SQL),
    (p.title_name_collisions, p.TITLE_NAME_COLLISIONS_SQL),
    (p.namesake_groups, p.NAMESAKE_GROUPS_SQL),
    (p.translations_per_region, p.TRANSLATIONS_PER_REGION_SQL),
    (p.translation_counts, p.TRANSLATION_COUNTS_SQL),
    (p.rating_histogram, p.RATING_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, fn, sql):
    base = os.path.join(data_dir, folder)
    assert_same(fn(spark, base), sql, base)


def test_genre_audit_lists_every_class(spark, data_dir):
    rows = p.genre_marker_audit(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert [r["class"] for r in rows] == list(p.GENRE_DIRT_CLASSES)


def test_null_profile_keeps_one_column_at_a_time(spark, data_dir):
    # Several distinct counts in one pass would copy each row for every column.
    plan = p.column_null_profile(spark, os.path.join(data_dir, "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
