from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from marquee.llm.shards import shard_documents


@pytest.mark.parametrize("lone", [400, 0])
def test_even_shards_keep_copies_together(documents, lone):
    rows = [(i, f"alone {i}") for i in range(lone)]
    for group in range(60):
        rows += [(1000 + 10 * group + k, f"copy {group}") for k in range(2 + group % 3)]
    rows += [(5000 + i, "very common") for i in range(150)] + [(7000, None), (7001, ""), (None, "x"), (7002, "é"), (7002, "é")]
    found = shard_documents(documents(rows), 7).collect()
    assert len(found) == len(rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert texts == Counter((r.doc_id, r.size, r.text_crc32) for r in found)
    places = defaultdict(set)
    for r in found:
        places[r.text_crc32].add(r.shard)
    cut = sum(len(places[zlib.crc32(f"copy {g}".encode())]) > 1 for g in range(60))
    assert cut <= (6 if lone else 20)


def test_few_rows(documents):
    assert shard_documents(documents([]), 3).count() == 0
    assert sorted((r.shard, r.slot) for r in shard_documents(documents([(1, "a"), (2, "a")]), 3).collect()) == [(0, 0), (1, 0)]


def test_evenly_spread_groups_all_come_together(documents):
    rows = [(i, f"alone {i}") for i in range(8000)] + [(10_000 + i, f"copy {i // 40}") for i in range(4000)]
    places = defaultdict(set)
    for r in shard_documents(documents(rows), 40).collect():
        places[r.text_crc32].add(r.shard)
    # The cuts between 40 shards may split one group each.
    assert sum(len(places[zlib.crc32(f"copy {g}".encode())]) > 1 for g in range(100)) <= 39
