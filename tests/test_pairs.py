"""Pairs sharing several items: exact against all-pairs SQL and a brute-force count."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest

from marquee.operators import pairs
from marquee.operators.pairs import pairs_sharing


@pytest.mark.parametrize("t", [1, 2, 3, 4])
def test_pairs_with_a_hot_item_match_brute_force(spark, t):
    # Made-up edges: item "hot" holds every member, plus small overlapping items.
    edges = [(f"m{i}", "hot") for i in range(40)]
    edges += [(f"m{i}", f"i{(i * j) % 17}") for i in range(40) for j in range(1, 5)]
    edges += [("m1", "i1"), ("m1", "i1"), ("lonely", "solo")]
    df = spark.createDataFrame(edges, "member string, item string")
    items = {}
    for m, i in set(edges):
        items.setdefault(m, set()).add(i)
    want = Counter()
    for a, b in itertools.combinations(sorted(items), 2):
        n = len(items[a] & items[b])
        if n >= t:
            want[(a, b)] = n
    got = {(r[0], r[1]): r[2] for r in pairs_sharing(df, "member", "item", t).collect()}
    assert got == dict(want)
    # The largest items are left out of the counting, and added afterwards.
    got = {(r[0], r[1]): r[2] for r in pairs_sharing(df, "member", "item", t, large=5).collect()}
    assert got == dict(want)


def test_only_finished_counts_leave_the_counting(spark, monkeypatch):
    # Made-up edges: everybody shares one item, and neighbours share three.
    edges = [(f"m{i:02}", "all") for i in range(50)] + [(f"m{i:02}", f"i{i // 2}-{j}") for i in range(50) for j in range(2)]
    sent = []

    def counted(*args):
        sent.append(shared_counts(*args))
        return sent[-1]

    shared_counts = pairs.shared_counts
    monkeypatch.setattr(pairs, "shared_counts", counted)
    found = pairs_sharing(spark.createDataFrame(edges, "member string, item string"), "member", "item", 3)
    assert found.count() == 25 == sent[0].count()
