"""Person queries, per-group rankings and profiles against their SQL statements."""

from __future__ import annotations

import os

import pytest
from marquee.plans import rankings as rk


def test_movie_scores_agree_with_global_movie_ranking(spark, data_dir):
    from marquee.plans import questions as q
    base = os.path.join(data_dir, "sf0.01")
    per_type = {r["title_id"]: r["weighted_rating"]
                for r in rk.top_weighted_per_type(spark, base).where("type = 'movie'").collect()}
    assert per_type
    top = q.top_movies_weighted(spark, base).collect()
    best = max(per_type.values())
    assert abs(top[0]["weighted_rating"] - best) < 1e-12
