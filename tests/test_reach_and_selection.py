"""Paths, reach, retention and delay percentiles against brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from marquee.operators import graph as graph_operators
from marquee.operators.graph import shortest_paths
from marquee.operators.selection import exact_percentiles
from marquee.plans import graph, votes
from marquee.sources.catalogue import read_table
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delay_percentiles_equal_a_full_sort(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(votes.vote_delay_percentiles(spark, base), votes.VOTE_DELAY_PERCENTILES_SQL, base)


def test_percentiles_of_negative_equal_and_missing_values(spark):
    rows = [("a", v) for v in (-5, -5, 3, 1 << 61, None)] + [(None, 7)] + [("hot", i % 1000) for i in range(3000)]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", {"half": Fraction(1, 2), "most": Fraction(99, 100)})
    assert {tuple(r) for r in got.collect()} == {("a", 4, -5, 1 << 61, 1 << 61), (None, 1, 7, 7, 7), ("hot", 3000, 499, 989, 999)}
    assert exact_percentiles(spark.createDataFrame([], "g string, v long"), "g", "v", {"half": Fraction(1, 2)}).count() == 0


def _credits(base):
    people, titles = defaultdict(set), defaultdict(set)
    for person, title in duck("SELECT DISTINCT person_id, title_id FROM crew", base):
        people[title].add(person)
        titles[person].add(title)
    return people, titles


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_paths_follow_the_smallest_steps(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    people, titles = _credits(base)
    sources = [r[0] for r in duck("SELECT person_id FROM people WHERE name = 'Vela Quorin' AND born = 1951", base)]
    chains, nearest = {s: ([s], []) for s in sources}, set(sources)
    while nearest:
        found = {}
        for person in {p for s in nearest for t in titles[s] for p in people[t]} - chains.keys():
            title, via = min((t, p) for t in titles[person] for p in people[t] & nearest)
            found[person] = (chains[via][0] + [person], chains[via][1] + [title])
        chains |= found
        nearest = set(found)
    got = {r.person_id: (r.people, r.titles) for r in graph.credit_paths(spark, base).collect()}
    assert got == chains
    one = graph.credit_paths(spark, base, target=("Odo Brannick", 1944)).collect()
    wanted = {r[0] for r in duck("SELECT person_id FROM people WHERE name = 'Odo Brannick' AND born = 1944", base)}
    assert {(r.person_id, tuple(r.people), r.distance) for r in one} == {(p, tuple(chains[p][0]), len(chains[p][1])) for p in wanted & chains.keys()}
    assert graph.credit_paths(spark, base, ("Nobody At All", 1900)).count() == 0


def test_paths_through_a_long_chain(spark):
    edges = spark.createDataFrame([(f"p{i:02}", f"t{j:02}") for j in range(12) for i in (j, j + 1)], "person string, title string")
    got = {r.person: r for r in shortest_paths(edges, spark.createDataFrame([("p00",)], "person string"), "person", "title").collect()}
    assert got["p12"].distance == 12 and got["p12"]["items"] == [f"t{j:02}" for j in range(12)]


def test_links_are_not_shuffled_to_meet_few_people(spark, monkeypatch):
    rows = [("a", "t1"), ("b", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("c", None), (None, "t1"), (None, None), ("d", "t3")]
    edges, sources = spark.createDataFrame(rows, "person string, title string"), spark.createDataFrame([("a",), (None,)], "person string")
    plans, kind = [], type(edges)
    checkpoint = kind.checkpoint

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return checkpoint(rows, *args, **kwargs)

    def walk():
        with monkeypatch.context() as patch:
            patch.setattr(kind, "checkpoint", noted)
            plans.clear()
            found = shortest_paths(edges, sources, "person", "title")
        return {r.person: (r.members, r["items"]) for r in found.collect()}, [plan for plan in plans if "InMemoryTableScan" in plan]

    found, steps = walk()
    assert found == {"a": (["a"], []), "b": (["a", "b"], ["t1"]), "c": (["a", "b", "c"], ["t1", "t2"])}
    assert steps and not any("SortMergeJoin" in plan for plan in steps)
    monkeypatch.setattr(graph_operators, "_FEW_IDS", 0)
    many, steps = walk()
    assert many == found and any("SortMergeJoin" in plan for plan in steps)


def _check_reach(got, base):
    people, titles = _credits(base)
    near = {p: {q for t in ts for q in people[t]} for p, ts in titles.items()}
    assert got.keys() == near.keys()
    for person, (one, two) in got.items():
        exact = len(near[person]) - 1, len(set().union(*(near[q] for q in near[person]))) - 1
        for estimate, x in zip((one, two), exact):
            assert abs(estimate - x) <= max(2, 0.15 * x), person
