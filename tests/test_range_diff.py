"""Differences of tables that hardly differ, found by comparing ranges first."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.reconcile import differing_ranges, table_diff, table_diff_by_ranges
from marquee.plans import votes
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_of_the_vote_log_equal_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(votes.vote_log_changes(spark, base), votes.VOTE_LOG_CHANGES_SQL, base)


def test_equal_ranges_are_left_out(spark):
    table = spark.range(200_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 11).alias("value"))
    changed = (table.where("id <> 5").withColumn("value", F.when(F.col("id") == 70_000, 3).otherwise(F.col("value")))
               .unionByName(table.where("id = 9")).toDF("key", "v"))
    got, want = (sorted(map(str, diff(table, changed).collect())) for diff in (table_diff_by_ranges, table_diff))
    assert got == want and len(got) == 4
    left, right = differing_ranges(table, changed)
    assert left.count() + right.count() < 20
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert table_diff_by_ranges(table, table).count() == 0
    assert table_diff_by_ranges(table.limit(0), table.limit(2)).count() == 2
