from __future__ import annotations

import random

import numpy as np
import pytest

from marquee.llm import simhash
from marquee.llm.components import connected_components


def plain_components(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    cycle = [(200 + i, 200 + (i + 7) % 20) for i in range(20)]
    pairs = chain + star + cycle + [(7, 7), (100, 105)]
    random.Random(1).shuffle(pairs)
    links = spark.createDataFrame(pairs + [(None, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {n: r for n, r in plain_components(pairs).items() if n != r}


@pytest.mark.parametrize("block", [8192, 16])
def test_groups_equal_all_pairs_within_the_distance(spark, block):
    rng = random.Random(3)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 3, 30])):
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    pairs = [(a, b) for a in values for b in values if a <= b and (a ^ b).bit_count() <= 4]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = [(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(table, 4, block=block).collect()]
    assert plain_components(found + [(v, v) for v in values]) == plain_components(pairs)


def test_thresholds_add_up_and_avoid_crowded_partitions():
    even, crowded = np.full(256, 10), np.zeros(256, np.int64)
    crowded[3] = 2560
    chosen = simhash.choose_thresholds([even, crowded, even], 2)
    assert sum(t + 1 for t in chosen) == 3 and chosen[1] == -1


def test_fingerprint_follows_majority_of_shingle_hashes():
    import xxhash
    words = "The quick brown fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick  brown\nfox jumps over the lazy dog", 4) == want
    assert simhash.fingerprint("One two", 4) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_documents_nulls_copies_and_repeated_rows(documents):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text + " end"), (9, "other words of a text"), (9, "other words of a text"), (4, None), (2, ""),
            (None, "quite alone here today"), (None, text)]
    table = documents(rows)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(table).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (4, 2), (2, 2), (None, None), (None, 3)}
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 9]
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_dropping_copies_keeps_columns_named_like_its_own(documents):
    table = documents([(1, "one text of words"), (2, "one text of words"), (3, "something else entirely here")])
    for name in ("id", "key", "row", "root", "fingerprint"):
        table = table.withColumn(name, table["doc_id"])
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.key, r.row) for r in kept.collect()) == [(1, 1, 1), (3, 3, 3)]
