"""The alignment of two ordered results against plain dynamic programming."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.alignment import align_rows, heaviest_chain, unpaired_rows


def best_pairs(left, right):
    """The best alignment by trying all, as (pairs, places left, places right)."""
    table = {}
    for x in range(len(left), -1, -1):
        for y in range(len(right), -1, -1):
            options = [(0, (), ())]
            if x < len(left):
                options.append(table[x + 1, y])
            if y < len(right):
                options.append(table[x, y + 1])
            if x < len(left) and y < len(right) and left[x] == right[y]:
                n, a, b = table[x + 1, y + 1]
                options.append((n + 1, (x, *a), (y, *b)))
            table[x, y] = min(options, key=lambda option: (-option[0], option[1], option[2]))
    return table[0, 0][1:]


def test_small_cases_equal_trying_all():
    rng = random.Random(1)
    for _ in range(400):
        left, right = ([rng.randrange(rng.choice([2, 4, 9])) for _ in range(rng.randint(0, 9))] for _ in range(2))
        got = align_rows(np.array(left, np.int64), np.array(right, np.int64))
        assert tuple(map(tuple, (got[0].tolist(), got[1].tolist()))) == best_pairs(left, right)


def test_heaviest_chain_keeps_order_on_both_sides():
    pieces = np.array([(1, 9, 0, 9), (10, 12, 80, 3), (13, 90, -3, 50), (91, 95, -80, 5), (96, 99, -3, 4)])
    assert heaviest_chain(pieces) == [0, 2, 4]
    assert heaviest_chain(pieces[:0]) == []


def _table(spark, values):
    return spark.createDataFrame([(i + 1, str(v)) for i, v in enumerate(values)], "position long, digest string")


@pytest.mark.parametrize("seed", range(6))
def test_cut_results_equal_whole_ones(spark, seed):
    rng = random.Random(seed)
    left = [rng.choice([i, i, i, -rng.randrange(5)]) for i in range(600)]
    right = list(left)
    for _ in range(seed):
        at = rng.randrange(len(right) - 20)
        change = rng.choice(["drop", "add", "move", "repeat"])
        if change == "drop":
            del right[at:at + rng.randint(1, 3)]
        elif change == "add":
            right[at:at] = [rng.choice([-1, -2, 1000 + at])] * rng.randint(1, 3)
        elif change == "move":
            right.insert(rng.randrange(len(right)), right.pop(at))
        else:
            right[at:at] = right[at:at + 3]
    got = {(r.side, r.position) for r in unpaired_rows(_table(spark, left), _table(spark, right), small=0).collect()}
    values = {v: k for k, v in enumerate(set(left + right))}
    pairs = align_rows(np.array([values[v] for v in left]), np.array([values[v] for v in right]))
    want = {("expected_only", i + 1) for i in set(range(len(left))) - set(pairs[0].tolist())}
    assert got == want | {("actual_only", i + 1) for i in set(range(len(right))) - set(pairs[1].tolist())}


def test_one_row_missing_in_a_million(spark):
    rows = spark.range(1, 1_000_001).select(F.col("id").alias("position"), F.sha2(F.when(F.col("id") % 5 == 0, "common").otherwise(F.col("id").cast("string")), 256).alias("digest"))
    fewer = rows.where("position <> 400001").withColumn("position", F.col("position") - (F.col("position") > 400001).cast("long"))
    assert [tuple(r) for r in unpaired_rows(rows, fewer).collect()] == [("expected_only", 400001)]
    assert unpaired_rows(rows, rows).count() == 0
    assert unpaired_rows(rows.limit(0), rows.limit(0)).count() == 0
