"""The most similar titles against DuckDB, with and without very active users."""

from __future__ import annotations

import os
import random

import pytest
from marquee.plans import votes
from tests.helpers import assert_same


def test_equals_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_dir, folder)
        assert_same(votes.similar_titles(spark, base), votes.SIMILAR_TITLES_SQL, base)
