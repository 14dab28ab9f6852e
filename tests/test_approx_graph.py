"""Sketches against exact counts, and graph walks against a brute-force walk."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import pytest

from marquee.plans import graph
from marquee.plans.questions import CO_CAST_COUNT_SQL
from tests.helpers import duck

_CLEAN = """SELECT DISTINCT vote_id, user_id, title_id FROM user_votes WHERE score BETWEEN 1 AND 10"""


def test_distances_along_a_chain(spark):
    from marquee.operators.graph import hop_distances
    # Made-up chain p0 - t0 - p1 - t1 - ... with a shortcut from p0 to p4 and a person apart.
    edges = [(f"p{i + d}", f"t{i}") for i in range(6) for d in (0, 1)] + [("p0", "s"), ("p4", "s"), ("q", "u")]
    walk = hop_distances(spark.createDataFrame(edges, "p string, t string"),
                         spark.createDataFrame([("p0",)], "p string"), "p", "t")
    assert dict(map(tuple, walk.collect())) == {"p0": 0, "p1": 1, "p4": 1, "p2": 2, "p3": 2, "p5": 2, "p6": 3}


def _credits(base):
    return duck("SELECT DISTINCT person_id, title_id FROM crew", base)


def _brute_distances(base, anchor):
    members = defaultdict(set)
    items = defaultdict(set)
    for p, t in _credits(base):
        members[t].add(p)
        items[p].add(t)
    sources = [r[0] for r in duck(f"SELECT person_id FROM people WHERE name = '{anchor[0]}' "
                                  f"AND born = {anchor[1]}", base)]
    dist = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        p = queue.popleft()
        for t in items[p]:
            for o in members[t]:
                if o not in dist:
                    dist[o] = dist[p] + 1
                    queue.append(o)
    return dist


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_collaboration_distance_matches_breadth_first_search(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = _brute_distances(base, ("Vela Quorin", 1951))
    got = {r["person_id"]: r["distance"] for r in graph.collaboration_distance(spark, base).collect()}
    assert got == want


def test_collaboration_distance_respects_max_hops(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    want = {p: d for p, d in _brute_distances(base, ("Vela Quorin", 1951)).items() if d <= 1}
    got = {r["person_id"]: r["distance"]
           for r in graph.collaboration_distance(spark, base, max_hops=1).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_components_match_union_find(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = defaultdict(list)
    for p, t in _credits(base):
        parent.setdefault(p, p)
        by_title[t].append(p)
    for ps in by_title.values():
        for o in ps[1:]:
            a, b = find(ps[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {}
    for ps in groups.values():
        label = min(ps)
        for p in ps:
            want[p] = (label, len(ps))
    got = {r["person_id"]: (r["component"], r["component_size"])
           for r in graph.collaboration_components(spark, base).collect()}
    assert got == want
