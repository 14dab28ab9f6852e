"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

The 64 fingerprint bits are cut into partitions.  If two fingerprints differ in at most
``d`` bits and the partitions' thresholds plus one add up to ``d + 1``, then in some
partition they differ by no more than its threshold.  So it is enough to probe each
partition within its own threshold and to verify what is found:

* bits that tend to be set together share a partition, so that correlation costs
  selectivity in few partitions only;
* the thresholds are unequal: dynamic programming chooses them from the number of
  candidates each would bring, counted from the key histograms of all fingerprints.

Candidates are compared inside tasks.  A task reports the links it found as a spanning
forest, so a large group of near copies costs as many rows as it has members.  A key
shared by more than ``block`` fingerprints is compared block by block in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.words import mix, text_blocks
from marquee.session import checkpoint_root

BITS = 64
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20
#: A shuffled probe costs about as much as comparing this many pairs.
_PROBE_COST = 20


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = ends - lengths, ends[min(shingle, len(parts)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _SHINGLES_AT_ONCE):
        stop = ends[at:at + _SHINGLES_AT_ONCE].tolist()
        pieces = [line[a:b] for a, b in zip(starts[at:at + len(stop)].tolist(), stop)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), ">u8", len(pieces))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">u8")[0])


def _fingerprint_rows(shingle: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                marks = [fingerprint(text.as_py(), shingle) for text in block.column("text")]
                yield pa.RecordBatch.from_pydict({
                    "key": block.column("key"), "id": block.column("id"),
                    "fingerprint": pa.array(np.array(marks, np.uint64).view(np.int64))})
    return rows


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together; a bit with itself counts how often it is set."""
    total, rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        bits = _bits(np.asarray(batch.column("fingerprint")).view(np.uint64)).astype(np.float64)
        total += bits.T @ bits
        rows += len(bits)
    pair = np.append(np.arange(BITS * BITS), BITS * BITS)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(pair), "n": pa.array(np.append(total.ravel(), rows).astype(np.int64))})


def group_bits(together: np.ndarray, rows: int, partitions: int) -> list[list[int]]:
    """Cut the bits into partitions of equal size, correlated bits together."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        size = len(free) // left
        rest = sorted(free)
        first = max(rest, key=lambda bit: related[bit, rest].max())
        group = [first]
        while len(group) < size:
            group.append(max((b for b in rest if b not in group), key=lambda bit: related[bit, group].sum()))
        groups.append(sorted(group))
        free -= set(group)
    return groups


def partition_keys(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, moved together."""
    out = np.zeros(len(values), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def flips(width: int, most: int) -> np.ndarray:
    """All masks of up to ``most`` of ``width`` bits."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(width), n)],
                    np.uint64)


def choose_thresholds(histograms: list[np.ndarray], distance: int) -> list[int]:
    """Thresholds (-1: leave the partition out) of least cost whose successors add up to ``distance + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for counts in histograms:
        width = len(counts).bit_length() - 1
        keys, costs, near = np.arange(len(counts)), [0.0], counts.copy()
        total = float(counts.sum())
        for most in range(distance + 1):
            if most:
                for chosen in combinations(range(width), most):
                    near = near + counts[keys ^ sum(1 << b for b in chosen)]
            costs.append(float(counts.astype(float) @ near) + _PROBE_COST * total * sum(comb(width, n) for n in range(most + 1)))
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for share in range(distance + 2 - spent):
                option = (cost + costs[share], chosen + [share - 1])
                if spent + share not in step or option < step[spent + share]:
                    step[spent + share] = option
        best = step
    return best[distance + 1][1]


def _count_keys(groups: list[list[int]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(1 << len(bits), np.int64) for bits in groups]
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for total, bits in zip(totals, groups):
                total += np.bincount(partition_keys(values, bits).astype(np.int64), minlength=len(total))
        for number, total in enumerate(totals):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"partition": pa.array(np.full(len(used), number)), "key": pa.array(used),
                                              "n": pa.array(total[used])})
    return rows


def _probe_rows(groups: list[list[int]], thresholds: list[int], crowded: list[dict[int, int]], tasks: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).view(np.uint64)
            spread = mix(values, values)
            for number, (bits, most, large) in enumerate(zip(groups, thresholds, crowded)):
                if most < 0:
                    continue
                own = partition_keys(values, bits)
                masks = flips(len(bits), most)
                key = np.concatenate([own, (own[:, None] ^ masks[None, :]).ravel()])
                value = np.concatenate([values, np.repeat(values, len(masks))])
                block = np.concatenate([spread, np.repeat(spread, len(masks))])
                indexed = np.arange(len(key)) < len(values)
                cell = mix(key, np.full(len(key), number, np.uint64))
                parts = [(np.zeros(0, np.uint64),) * 3 + (np.zeros(0, bool),)]
                if large:
                    hot = np.flatnonzero(np.isin(key, np.fromiter(large, np.uint64, len(large))))
                    cuts = np.fromiter((large[k] for k in key[hot].tolist()), np.uint64, len(hot))
                    # Every block of indexed fingerprints meets every block of probes.
                    for other in range(int(cuts.max(initial=0))):
                        use = hot[cuts > other]
                        mine = block[use] % cuts[cuts > other]
                        pair = np.where(indexed[use], mine * np.uint64(1 << 20) + np.uint64(other),
                                        np.uint64(other << 20) + mine)
                        parts.append((mix(cell[use], pair), key[use], value[use], indexed[use]))
                    calm = np.ones(len(key), bool)
                    calm[hot] = False
                    cell, key, value, indexed = cell[calm], key[calm], value[calm], indexed[calm]
                parts.append((cell, key, value, indexed))
                cell, _, value, indexed = (np.concatenate(column) for column in zip(*parts))
                task = (cell % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(task, kind="stable")
                cuts = np.flatnonzero(np.diff(task[order], prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                    some = order[a:b]
                    yield pa.RecordBatch.from_pydict({
                        "task": pa.array([task[some[0]]]), "cell": [cell[some].tobytes()],
                        "value": [value[some].tobytes()], "indexed": [indexed[some].tobytes()]})
    return rows


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of each linked pair; ``root`` holds each node's smallest known relative."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]


def _verified_links(distance: int):
    def links(table: pa.Table) -> pa.Table:
        cell, value = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64) for c in ("cell", "value"))
        indexed = np.frombuffer(b"".join(table["indexed"].to_pylist()), bool)
        nodes, node = np.unique(value, return_inverse=True)
        root = np.arange(len(nodes))
        order = np.flatnonzero(indexed)[np.argsort(cell[indexed], kind="stable")]
        probe = np.flatnonzero(~indexed)
        low = np.searchsorted(cell[order], cell[probe], "left")
        count = np.searchsorted(cell[order], cell[probe], "right") - low
        total = np.cumsum(count)
        at = 0
        while at < len(probe):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + _PAIRS_AT_ONCE, "right")))
            n = count[at:stop]
            within = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            a, b = np.repeat(node[probe[at:stop]], n), node[order[np.repeat(low[at:stop], n) + within]]
            near = (a < b) & (np.bitwise_count(nodes[a] ^ nodes[b]) <= distance)
            root = merge_links(root, a[near], b[near])
            at = stop
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(nodes[linked].view(np.int64)), "b": pa.array(nodes[root[linked]].view(np.int64))})
    return links


def link_fingerprints(values: DataFrame, distance: int, partitions: int = 4, block: int = 8192,
                      task_size: int = 2_000_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits of each other.

    ``values`` holds distinct fingerprints.  Only links enough to connect each group are
    returned.  With four partitions the histograms have 65,536 keys each; three suit
    collections of more than about a hundred million distinct fingerprints.
    """
    together, rows = np.zeros(BITS * BITS), 0
    for slot, n in values.mapInArrow(_count_bit_pairs, "slot long, n long").groupBy("slot").sum("n").collect():
        if slot < len(together):
            together[slot] = n
        else:
            rows = n
    groups = group_bits(together.reshape(BITS, BITS), rows, partitions)
    histograms = [np.zeros(1 << len(bits), np.int64) for bits in groups]
    counted = (values.mapInArrow(_count_keys(groups), "partition long, key long, n long")
               .groupBy("partition", "key").agg(F.sum("n").alias("n")).toArrow())
    for number, counts in enumerate(histograms):
        mine = counted.filter(pc.equal(counted["partition"], number))
        counts[np.asarray(mine["key"])] = np.asarray(mine["n"])
    thresholds = choose_thresholds(histograms, distance)
    crowded = [{int(key): int(-(-counts[key] // block)) for key in np.flatnonzero(counts > block)} for counts in histograms]
    probes = sum(1 + sum(comb(len(bits), n) for n in range(most + 1)) for bits, most in zip(groups, thresholds))
    tasks = max(8, -(-rows * probes // task_size))
    return (values.mapInArrow(_probe_rows(groups, thresholds, crowded, tasks),
                              "task long, cell binary, value binary, indexed binary")
            .groupBy("task").applyInArrow(_verified_links(distance), "a long, b long"))


def _grouped(documents: DataFrame, id_column: str, text_column: str, shingle: int, distance: int) -> DataFrame:
    """One row per document with ``key``, ``id``, ``fingerprint`` and ``root``, its group's mark."""
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    marked = rows.select(F.xxhash64("id", "text").alias("key"), "id", "text").mapInArrow(
        _fingerprint_rows(shingle), f"key long, id {kind}, fingerprint long").checkpoint()
    values = marked.select("fingerprint").distinct().checkpoint()
    roots = connected_components(link_fingerprints(values, distance))
    return (marked.join(roots, marked["fingerprint"] == roots["node"], "left")
            .select("key", "id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """Return each document's id, its fingerprint in hexadecimal and ``component_id``.

    Two documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to.  Texts that are null, empty or
    blank have fingerprint zero and are linked like any others.  Repeated rows come back as
    often as they occur; a group whose ids are all null has a null ``component_id``.
    """
    checkpoint_root(documents.sparkSession)
    rows = _grouped(documents, id_column, text_column, shingle, distance)
    groups = rows.groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(groups, "root").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Of rows that are equal in id and text one stays.  A document without an id stays only
    where no other of its group has one.
    """
    checkpoint_root(documents.sparkSession)
    rows = _grouped(documents, id_column, text_column, shingle, distance)
    kept = (rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
            .select(F.col("first.key").alias("key")))
    # The row travels as one value, so that no column of it can clash with the key.
    keyed = documents.select(F.xxhash64(f"`{id_column}`", f"`{text_column}`").alias("key"), F.struct("*").alias("row"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
