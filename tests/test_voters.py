"""Votes in context and recommendations, against DuckDB and plain loops."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.running import large_keys, totals_before


def test_totals_of_one_key_are_cut_into_blocks(spark):
    rows = spark.range(10_000).selectExpr("'hot' AS key", "id", "id % 7 AS n")
    got = totals_before(rows, "key", F.expr("id div 100"), ["id"], {"before": "n"})
    assert got.where("before <> aggregate(sequence(0L, id), 0L, (s, i) -> s + i % 7) - n").count() == 0
    assert got.count() == 10_000


def test_only_large_keys_are_cut_into_blocks(spark):
    rows = spark.range(3_000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id % 500)) AS key", "id % 400 AS other", "id", "id % 7 AS n").localCheckpoint()
    large = large_keys(rows, ["key", "other"])
    assert large == {"key": ["hot"], "other": []}
    part = F.expr("id div 100")
    whole = totals_before(rows, "key", part, ["id"], {"before": "n"})
    assert sorted(totals_before(rows, "key", part, ["id"], {"before": "n"}, large["key"], rows).collect()) == sorted(whole.collect())
    uncut = totals_before(rows, "other", part, ["id"], {"before": "n"}, large["other"])
    assert "Join" not in uncut._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(uncut.collect()) == sorted(totals_before(rows, "other", part, ["id"], {"before": "n"}).collect())


@pytest.mark.parametrize("large", [None, [], ["a"]])
def test_rows_without_key_or_block_are_left_out(spark, large):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), ("a", None, 7), (None, 1, 8), ("b", 3, 9)], "key string, at long, n long")
    got = totals_before(rows, "key", F.col("at"), ["at"], {"before": "n"}, large)
    assert sorted((r.key, r.at, r.before) for r in got.collect()) == [("a", 1, 0), ("a", 2, 5), ("b", 3, 0)]
