"""Word positions and hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Everything here works on the
UTF-8 bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
_LINE_FEED = 10
_SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_OFFSET = np.uint64(0x632BE59BD9B4E019)


@dataclass
class Words:
    """The words of consecutive texts: text ``d`` owns words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit values."""
    value = (left * _BASE) ^ (right + _OFFSET)
    value ^= value >> np.uint64(29)
    value *= _MULTIPLIER
    value ^= value >> np.uint64(32)
    return value


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values; equal runs have equal hashes."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, size, done, out = values, 1, 0, None
    while True:
        if width & size:
            part = power[done:done + count]
            out = part if out is None else mix(out, part)
            done += size
        if 2 * size > width:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are not empty."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    total = np.cumsum(lengths)
    at = 0
    while at < len(starts):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + _SLICE_BYTES, "right")))
        size = lengths[at:stop]
        offsets = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(offsets, size)
        powers = np.multiply.accumulate(np.full(int(size.max()), _BASE | np.uint64(1)))
        letters = data[place + np.repeat(starts[at:stop], size)]
        out[at:stop] = np.add.reduceat(_BYTE_VALUES[letters] * powers[place], offsets)
        at = stop
    return mix(out, lengths.astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them; a null text has none."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data_buffer, np.uint8)[low:high] if high > low else np.empty(0, np.uint8)
    return data, offsets - low


def find_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; a line ends at the next line feed, or else with its text."""
    feeds = np.flatnonzero(data == _LINE_FEED)
    starts = np.unique(np.concatenate([feeds + 1, bounds[:-1]]))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds[1:], starts, "right")
    return starts, np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, starts)], bounds[1:][owner]), owner


def find_words(texts: pa.Array, hashed: bool = True) -> Words:
    """The words of every text of an Arrow string array; a null text has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, offsets, none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    after = np.empty(len(data), bool)
    after[0], after[1:] = True, space[:-1]
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(after & ~space)
    before = np.empty(len(data), bool)
    before[-1], before[:-1] = True, space[1:]
    before[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(before & ~space) + 1
    hashes = hash_spans(data, starts, ends) if hashed and len(starts) else np.empty(0, np.uint64)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``size`` text bytes; a longer text is a piece of its own."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    total = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again, and whether it is the first of its kind."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    first[order[1:]] = ~same
    return again, first


def whole_windows(words: Words, window: int) -> np.ndarray:
    """Positions of all words at which a window starts that ends in the same text."""
    text = words.texts()
    return np.flatnonzero(text[:max(0, len(text) - window + 1)] == text[window - 1:])
