"""Removal of passages that occur more than once, with prefix-partitioned suffix trees.

A suffix starts at every word.  Two suffixes that share their first ``window``
words meet in an internal node of the corpus's suffix tree at least that deep,
and such a node is a repeated passage.  The tree is built in parts:

1. *Prefixes.*  One pass counts all suffixes by their first two words (hashed
   into a table of fixed size).  Rare prefixes are packed together, frequent
   ones are split by a longer prefix, so every part fits a task's memory.
2. *Sieve.*  Every window holds a phrase of half its length chosen by content
   alone (the one with the smallest hash), so copies of a window choose the same
   phrase.  Only windows whose phrase occurs elsewhere can repeat.
3. *Trees.*  The suffixes left over go to the part of their prefix.  There the
   nodes at depth ``window`` are formed by sorting; a suffix alone below its node
   starts no repeated window.
4. *Passages.*  Windows that overlap in a document merge into maximal passages,
   and the words they cover are removed.

A passage shared by very many documents adds one entry for each block of text to
a part, not one for each document: copies inside a block are matched before the
shuffle.  Nodes are told apart by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Words, find_words, repeats, text_blocks, whole_windows, window_hashes

_SLOTS = 1 << 12
_SHORT, _LONG = 2, 8


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group, with the group's values of every column as bytes."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.empty(0, int)
    stops = np.append(cuts[1:], len(groups))
    data = {"part": pa.array(groups[cuts], pa.int64())}
    for name, values in columns.items():
        values = values[order]
        data[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary())
    return pa.RecordBatch.from_pydict(data)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _prefix_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the slot of its short prefix and the hash of its long one (shorter near the end)."""
    padded = np.concatenate([words.hashes, np.zeros(_LONG - 1, np.uint64)])
    short = window_hashes(padded, _SHORT)[:len(words.hashes)]
    return (short % np.uint64(_SLOTS)).astype(np.int64), window_hashes(padded, _LONG)


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        for block in text_blocks(batch):
            words = find_words(block.column("text"))
            if len(words.hashes):
                total += np.bincount(_prefix_slots(words)[0], minlength=_SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def plan_parts(counts: np.ndarray, part_size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First part and number of parts for each prefix slot, and the number of parts in all.

    Neighbouring slots share a part until it is full; a slot larger than a part is
    spread over several by the longer prefix.
    """
    shares = np.maximum(1, -(-counts // part_size))
    first = np.zeros(len(counts), np.int64)
    part, filled = 0, 0
    for slot, (count, share) in enumerate(zip(counts.tolist(), shares.tolist())):
        if filled and (share > 1 or filled + count > part_size):
            part, filled = part + 1, 0
        first[slot] = part
        if share > 1:
            part += share
        else:
            filled += count
    return first, shares, part + 1


def _phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that choose the same phrase: first window, number of windows, phrase hash."""
    phrase = window // 2 + 1
    reach = window - phrase + 1
    hashes = window_hashes(words.hashes, phrase)
    starts = whole_windows(words, window)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    best, size = np.arange(len(hashes)), 1
    while 2 * size <= reach:
        left, right = best[:-size], best[size:]
        best, size = np.where(hashes[right] < hashes[left], right, left), 2 * size
    left, right = best[starts], best[starts + reach - size]
    chosen = np.where(hashes[right] < hashes[left], right, left)
    runs = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return starts[runs], np.diff(np.append(runs, len(starts))), hashes[chosen[runs]]


def _sieve_rows(window: int, parts: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block.column("text"))
                start, count, phrase = _phrases(words, window)
                if not len(start):
                    continue
                text = np.searchsorted(words.first, start, "right") - 1
                key = np.asarray(block.column("key"))[text]
                start = start - words.first[text]
                again, first = repeats(phrase)
                part = (phrase % np.uint64(parts)).astype(np.int64)
                # Phrases found twice in this block are settled: they only bear witness for other blocks.
                sent, settled = ~again | first, again
                yield _packed(np.concatenate([part[sent], parts + key[settled] % parts]), {
                    "label": np.concatenate([phrase[sent], np.zeros(settled.sum(), np.uint64)]),
                    "key": np.concatenate([key[sent], key[settled]]),
                    "start": np.concatenate([start[sent], start[settled]]).astype(np.uint32),
                    "count": np.concatenate([np.where(again, 0, count)[sent], count[settled]]).astype(np.uint32)})
    return rows


def _by_document(key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    packed = _packed(key, columns)
    return pa.Table.from_batches([packed.rename_columns(["key", *columns])])


def _settle_phrases(parts: int):
    def settle(table: pa.Table) -> pa.Table:
        label, key = _unpacked(table["label"], np.uint64), _unpacked(table["key"], np.int64)
        start, count = _unpacked(table["start"], np.uint32), _unpacked(table["count"], np.uint32)
        hit = count > 0
        if table["part"][0].as_py() < parts:
            hit &= repeats(label)[0]
        return _by_document(key[hit], {"start": start[hit], "count": count[hit]})
    return settle


def _marked(words: Words, texts: np.ndarray, starts: list, counts: list | None) -> np.ndarray:
    """Flags of the words at which the given ranges of each text lie; a range is one word without counts."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    for text, start_parts, count_parts in zip(texts, starts, counts or starts):
        if start_parts:
            start = words.first[text] + np.frombuffer(b"".join(start_parts), np.uint32).astype(np.int64)
            count = np.frombuffer(b"".join(count_parts), np.uint32) if counts else 1
            np.add.at(change, start, 1)
            np.add.at(change, start + count, -1)
    return np.cumsum(change[:-1]) > 0


def _suffix_rows(window: int, first_part: np.ndarray, shares: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.filter(pc.is_valid(batch.column("start")))):
                words = find_words(block.column("text"))
                marked = _marked(words, np.arange(len(block)), block.column("start").to_pylist(),
                                 block.column("count").to_pylist())
                at = np.flatnonzero(marked)
                if not len(at):
                    continue
                label = window_hashes(words.hashes, window)[at]
                slot, longer = _prefix_slots(words)
                slot, longer = slot[at], longer[at]
                part = first_part[slot] + (longer % shares[slot].astype(np.uint64)).astype(np.int64)
                text = np.searchsorted(words.first, at, "right") - 1
                again, first = repeats(label)
                sent = ~again | first
                yield _packed(part[sent], {
                    "label": label[sent], "key": np.asarray(block.column("key"))[text][sent],
                    "start": np.where(again, 0, at - words.first[text] + 1)[sent].astype(np.uint32)})
    return rows


def _lone_suffixes(table: pa.Table) -> pa.Table:
    """Suffixes that no other suffix joins at the depth of a window."""
    label, key = _unpacked(table["label"], np.uint64), _unpacked(table["key"], np.int64)
    start = _unpacked(table["start"], np.uint32)
    alone = ~repeats(label)[0] & (start > 0)
    return _by_document(key[alone], {"alone": start[alone] - np.uint32(1)})


def _cut(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = find_words(block.column("text"), hashed=False)
                texts = np.arange(len(block))
                at = _marked(words, texts, block.column("start").to_pylist(), block.column("count").to_pylist())
                at &= ~_marked(words, texts, block.column("alone").to_pylist(), None)
                change = np.zeros(len(at) + window, np.int64)
                change[:len(at)] += at
                change[window:] -= at
                removed = np.cumsum(change)[:len(at)] > 0
                kept, starts, lengths = [], [], []
                for text, first, stop in zip(block.column("text").to_pylist(), words.first, words.first[1:]):
                    gone = removed[first:stop]
                    parts = (text or "").encode().split()
                    if gone.any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                        starts.append(edges[::2])
                        lengths.append(edges[1::2] - edges[::2])
                        parts = [parts[i] for i in np.flatnonzero(~gone)]
                    else:
                        starts.append([])
                        lengths.append([])
                    kept.append(b" ".join(parts).decode())
                yield pa.RecordBatch.from_pydict({
                    "id": block.column("id"), "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "passage_starts": pa.array(starts, pa.list_(pa.int64())),
                    "passage_lengths": pa.array(lengths, pa.list_(pa.int64())), "kept": pa.array(kept, pa.string())})
    return rows


def remove_repeated_passages(documents: DataFrame, window: int = 35, id_column: str = "doc_id",
                             text_column: str = "text", part_size: int = 4_000_000) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts elsewhere.

    Returns one row per input row: the id, ``n_words``, ``passage_starts`` and
    ``passage_lengths`` (the removed passages as word ranges) and ``kept``, the remaining
    words joined by single spaces.  A null text has no words.  Rows repeated in full are
    copies of each other like any others, so their passages go from both; null ids are
    allowed.  Other columns are ignored.  ``part_size`` is the number of suffixes that a
    task may hold at once.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    counts = np.zeros(_SLOTS, np.int64)
    # The table of prefix counts has a fixed number of slots.
    for slot, n in rows.select("text").mapInArrow(_count_prefixes, "slot long, n long").groupBy("slot").sum("n").collect():
        counts[slot] = n
    first_part, shares, _ = plan_parts(counts, part_size)
    parts = max(1, -(-int(counts.sum()) // (8 * part_size)) * 4)

    placed = rows.repartition("key")
    phrases = rows.select("key", "text").mapInArrow(
        _sieve_rows(window, parts), "part long, label binary, key binary, start binary, count binary")
    zones = (phrases.groupBy("part").applyInArrow(_settle_phrases(parts), "key long, start binary, count binary")
             .groupBy("key").agg(F.collect_list("start").alias("start"), F.collect_list("count").alias("count")))
    zoned = placed.join(zones.hint("shuffle_hash"), "key", "left")
    suffixes = zoned.select("key", "text", "start", "count").mapInArrow(
        _suffix_rows(window, first_part, shares), "part long, label binary, key binary, start binary")
    lone = (suffixes.groupBy("part").applyInArrow(_lone_suffixes, "key long, alone binary")
            .groupBy("key").agg(F.collect_list("alone").alias("alone")))
    kind = rows.schema["id"].dataType.simpleString()
    return (zoned.join(lone.hint("shuffle_hash"), "key", "left")
            .mapInArrow(_cut(window), f"id {kind}, n_words long, passage_starts array<long>, "
                                      "passage_lengths array<long>, kept string")
            .withColumnRenamed("id", id_column))
