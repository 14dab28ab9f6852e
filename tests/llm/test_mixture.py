from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.mixture import WEIGHTS, mix_documents, mixture_counts


def plain_targets(sizes, share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        full = [s for s in free if shares[s] > most * sizes[s]]
        if not full:
            return target | shares
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]


def test_targets_and_draws(documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([3, 5, 40, 400]), rng.choice(["b"] * 9 + ["a", "é", "Z", None])) for i in range(900)]
    rows += [(1000, None, "empty"), (1001, " ", None), (None, "some words", "a"), (5, rows[5][1], rows[5][2])]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    table = documents(rows)
    found = mixture_counts(table).collect()
    want, taken = plain_targets(sizes), {}
    sources = {r[0]: r[2] for r in rows}
    for r in found:
        source = sources[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] = taken.get(source, 0) + r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 40)
    mixed = mix_documents(table)
    assert mixed.columns == table.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert sorted(map(str, found)) == sorted(map(str, mixture_counts(table.repartition(3)).collect()))


def test_empty_table_and_tables_without_words(documents):
    assert mixture_counts(documents([])).count() == 0
    assert [r.taken for r in mixture_counts(documents([(1, None), (2, "")])).collect()] == [0, 0]


def test_many_even_sources(documents):
    rows = [(i, "w " * 20, f"s{i % 20:02d}") for i in range(400)]
    want = plain_targets({f"s{i:02d}": 400 for i in range(20)})
    for r in mixture_counts(documents(rows)).collect():
        assert r.target == pytest.approx(want[f"s{r.doc_id % 20:02d}"])


def test_columns_named_like_the_plan_survive(documents):
    table = documents([(i, "some words", "web") for i in range(40)])
    for name in ("id", "row", "col", "_source", "_size", "_copies", "_rest", "_seed"):
        table = table.withColumn(name, F.col("doc_id"))
    mixed = mix_documents(table)
    assert mixed.columns == table.columns
    rows = mixed.collect()
    assert abs(len(rows) - 60) <= 5
    assert all(r._size == r._copies == r.row == r.doc_id for r in rows)
