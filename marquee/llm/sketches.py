"""Document fingerprints that tell how far two texts differ: invertible Bloom lookup sketches.

A text's paragraphs (lines, long ones cut into pieces) are hashed, and each digest is added
to three cells of a small table.  Subtracting two tables cancels what the texts share, and
peeling off cells that hold a single digest recovers the digests found in one text only.
When too many differ for the table's size, both texts are sketched again with twice as many
cells, until the difference comes out whole.  All texts of a batch are worked on together.

Long lines are cut where eight bytes in a row have a certain hash, so a character put in or
taken out changes the piece around it and leaves all later ones as they are.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.words import find_lines, hash_spans, mix, text_bytes

CELLS = 12
#: A line is cut after about one in 64 places, never twice within 16 bytes, and at least every 512 bytes.
_CUT_WINDOW, _CUT_BITS, _LEAST_BYTES, _MOST_BYTES = 8, 6, 16, 512
_CUT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN_BYTES = 1 << 20
_TABLES = 3
_CHECK = np.uint64(0xC0FFEE)
_AT_ONCE = 1000
_CELL = np.dtype([("count", "<i4"), ("value", "<u8"), ("check", "<u4")])
_CHANGES = pa.struct({"removed": pa.list_(pa.int64()), "added": pa.list_(pa.int64())})


@dataclass
class Digests:
    """Paragraph digests of several texts, and the text that each belongs to."""

    value: np.ndarray
    owner: np.ndarray
    texts: int

    def of(self, chosen: np.ndarray) -> Digests:
        """The digests of some texts only, numbered anew."""
        place = np.full(self.texts, -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.owner] >= 0
        return Digests(self.value[kept], place[self.owner[kept]], len(chosen))


def _cut_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where lines are cut by their content; the places depend on nothing outside the line."""
    found = [np.empty(0, np.int64)]
    for at in range(0, len(data) - _CUT_WINDOW + 1, _SCAN_BYTES):
        part = data[at:at + _SCAN_BYTES + _CUT_WINDOW - 1]
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(part, _CUT_WINDOW)).view("<u8").ravel()
        found.append(np.flatnonzero((windows * _CUT_MULTIPLIER) >> np.uint64(64 - _CUT_BITS) == 0) + at + _CUT_WINDOW)
    cuts = np.concatenate(found)
    line = np.searchsorted(starts, cuts, "right") - 1
    inside = (cuts - _CUT_WINDOW >= starts[line]) & (cuts < ends[line])
    cuts, line = cuts[inside], line[inside]
    apart = np.ones(len(cuts), bool)
    apart[1:] = (np.diff(cuts) >= _LEAST_BYTES) | (line[1:] != line[:-1])
    return cuts[apart]


def paragraph_digests(texts: pa.Array) -> Digests:
    """Digests of all paragraph pieces; a piece that a text repeats gets another digest each time."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = find_lines(data, bounds)
    if len(starts):
        cut = np.sort(np.concatenate([starts, _cut_lines(data, starts, ends)]))
        line = np.searchsorted(starts, cut, "right") - 1
        starts, ends, owner = cut, np.minimum(np.append(cut[1:], len(data)), ends[line]), owner[line]
    pieces = np.maximum(1, -(-(ends - starts) // _MOST_BYTES))
    within = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends, owner = np.repeat(starts, pieces) + within * _MOST_BYTES, np.repeat(ends, pieces), np.repeat(owner, pieces)
    ends = np.minimum(ends, starts + _MOST_BYTES)
    value = np.full(len(starts), 1, np.uint64)
    filled = ends > starts
    if filled.any():
        value[filled] = hash_spans(data, starts[filled], ends[filled])
    order = np.lexsort((value, owner))
    new = np.ones(len(order), bool)
    new[1:] = (value[order][1:] != value[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    place = np.arange(len(order))
    repeat = np.empty(len(order), np.uint64)
    repeat[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return Digests(mix(value, repeat), owner, len(texts))


@dataclass
class Differences:
    """Digests that only one of two texts has: ``side`` is 1 for the first text and -1 for the second."""

    value: np.ndarray
    owner: np.ndarray
    side: np.ndarray

    def lists(self, texts: int, side: int) -> pa.Array:
        """The digests of one side as one sorted list for each text."""
        chosen = self.side == side
        value, owner = self.value[chosen].view(np.int64), self.owner[chosen]
        order = np.lexsort((value, owner))
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value[order], pa.int64()))


def _checks(value: np.ndarray) -> np.ndarray:
    return mix(value, np.full(len(value), _CHECK)) >> np.uint64(32)


class Sketches:
    """One table of ``cells`` cells for each text."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count = np.zeros(texts * cells, np.int64)
        self.value = np.zeros(texts * cells, np.uint64)
        self.check = np.zeros(texts * cells, np.uint64)

    def add(self, value: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        width = np.uint64(self.cells // _TABLES)
        check = _checks(value)
        for table in range(_TABLES):
            cell = owner * self.cells + table * int(width) + (mix(value, np.full(len(value), table, np.uint64)) % width).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.value, cell, value)
            np.bitwise_xor.at(self.check, cell, check)

    def __sub__(self, other: Sketches) -> Sketches:
        out = Sketches(self.texts, self.cells)
        out.count, out.value, out.check = self.count - other.count, self.value ^ other.value, self.check ^ other.check
        return out

    def peel(self) -> tuple[Differences, np.ndarray]:
        """Take out all digests that can be told; return them, and which texts came out whole."""
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        # Each digest that comes out may free others; a false match could go on without end.
        for _ in range(4 * self.cells + 8):
            pure = np.flatnonzero(np.abs(self.count) == 1)
            pure = pure[_checks(self.value[pure]) == self.check[pure]]
            if not len(pure):
                break
            owner = pure // self.cells
            order = np.lexsort((self.value[pure], owner))
            pure, owner = pure[order], owner[order]
            new = np.ones(len(pure), bool)
            new[1:] = (self.value[pure][1:] != self.value[pure][:-1]) | (owner[1:] != owner[:-1])
            pure, owner = pure[new], owner[new]
            found.append((self.value[pure], owner, self.count[pure]))
            self.add(found[-1][0], owner, -found[-1][2])
        left = (self.count != 0) | (self.value != 0) | (self.check != 0)
        return Differences(*map(np.concatenate, zip(*found))), ~left.reshape(self.texts, self.cells).any(axis=1)

    def texts_of(self) -> list[str]:
        """Each table as text: count, digests and checks of every cell."""
        rows = np.zeros((self.texts, self.cells), _CELL)
        rows["count"], rows["value"] = self.count.reshape(rows.shape), self.value.reshape(rows.shape)
        rows["check"] = self.check.reshape(rows.shape)
        return [b64encode(row.tobytes()).decode() for row in rows]

    @classmethod
    def of_text(cls, fingerprint: str) -> Sketches:
        """The table that a fingerprint holds."""
        cells = np.frombuffer(b64decode(fingerprint), _CELL)
        out = cls(1, len(cells))
        out.count, out.value, out.check = (cells[name].astype(column.dtype) for name, column in
                                           (("count", out.count), ("value", out.value), ("check", out.check)))
        return out


def sketch(digests: Digests, cells: int = CELLS) -> Sketches:
    out = Sketches(digests.texts, cells)
    out.add(digests.value, digests.owner)
    return out


def differences(one: Digests, two: Digests, first: Sketches, second: Sketches) -> Differences:
    """All digests that only one of each two texts has, from larger and larger sketches where small ones fail."""
    open_texts, cells, parts = np.arange(one.texts), first.cells, []
    found, whole = (first - second).peel()
    while True:
        done = whole[found.owner]
        parts.append((found.value[done], open_texts[found.owner[done]], found.side[done]))
        open_texts = open_texts[~whole]
        if not len(open_texts):
            return Differences(*map(np.concatenate, zip(*parts)))
        cells *= 2
        found, whole = (sketch(one.of(open_texts), cells) - sketch(two.of(open_texts), cells)).peel()


def likeness(one: Digests, two: Digests, differing: Differences) -> np.ndarray:
    """Share of paragraph pieces, from 0 to 1, that each two texts have in common; 1 for two empty texts."""
    total = np.bincount(one.owner, minlength=one.texts) + np.bincount(two.owner, minlength=two.texts)
    return 1 - np.bincount(differing.owner, minlength=one.texts) / np.maximum(total, 1)


def compare_texts(text: Column, *others: Column) -> Column:
    """Fingerprint a text column and others, and compare the first with each of the others.

    Returns a struct of ``fingerprints`` (one string per column, in order), ``near`` (the
    likeness to each of the others) and ``changes`` (for each of the others, the digests of the
    pieces ``removed`` from the first text and ``added`` in the other).  Equal texts have equal
    fingerprints; a null text counts as empty.  Repeated rows give equal results, an empty table
    gives none, and a text may have any length.
    """
    kind = pa.struct({"fingerprints": pa.list_(pa.string()), "near": pa.list_(pa.float64()), "changes": pa.list_(_CHANGES)})

    @F.arrow_udf("struct<fingerprints: array<string>, near: array<double>, changes: array<struct<removed: array<long>, added: array<long>>>>")
    def compared(*columns: pa.Array) -> pa.Array:
        blocks = []
        for at in range(0, len(columns[0]), _AT_ONCE):
            digests = [paragraph_digests(column.slice(at, _AT_ONCE)) for column in columns]
            sketches, texts = [sketch(d) for d in digests], digests[0].texts
            found = [differences(digests[0], d, sketches[0], s) for d, s in zip(digests[1:], sketches[1:])]
            near = [pa.array(likeness(digests[0], d, f)) for d, f in zip(digests[1:], found)]
            changes = [pa.StructArray.from_arrays([f.lists(texts, 1), f.lists(texts, -1)], fields=list(_CHANGES)) for f in found]
            marks = [pa.array(s.texts_of(), pa.string()) for s in sketches]
            blocks.append(pa.StructArray.from_arrays(
                [_side_by_side(marks, texts, pa.string()), _side_by_side(near, texts, pa.float64()), _side_by_side(changes, texts, _CHANGES)],
                fields=list(kind)))
        return pa.concat_arrays(blocks) if blocks else pa.array([], kind)

    return compared(text, *others)


def _side_by_side(columns: list[pa.Array], texts: int, kind: pa.DataType) -> pa.Array:
    """One list for each text with its value from every column."""
    width = len(columns)
    values = pa.concat_arrays(columns).take(pa.array(np.arange(texts * width).reshape(width, texts).T.ravel())) if width else pa.array([], kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(texts + 1) * width, pa.int32()), values)


def compare_fingerprints(first: Column, second: Column) -> Column:
    """Subtract two stored fingerprints; the texts themselves are not needed.

    Returns a struct of ``removed`` and ``added``, the digests of pieces that only the first or only
    the second text has, and ``whole``.  Where ``whole`` is false too much differs for the size of the
    fingerprints: the lists are incomplete, and ``compare_texts`` has to read the texts again.
    A null fingerprint gives null.
    """
    kind = pa.struct({**{field.name: field.type for field in _CHANGES}, "whole": pa.bool_()})

    @F.arrow_udf("struct<removed: array<long>, added: array<long>, whole: boolean>")
    def subtracted(ones: pa.Array, twos: pa.Array) -> pa.Array:
        rows = []
        for one, two in zip(ones.to_pylist(), twos.to_pylist()):
            if one is None or two is None:
                rows.append(None)
                continue
            found, whole = (Sketches.of_text(one) - Sketches.of_text(two)).peel()
            rows.append({"removed": found.lists(1, 1)[0].as_py(), "added": found.lists(1, -1)[0].as_py(), "whole": bool(whole[0])})
        return pa.array(rows, kind)

    return subtracted(first, second)
