"""How the tokens of two tokenizers correspond: a byte-level one (A) and a piece model (B).

Both encode the same bytes, a space and the text, so the places at which tokens of both end
cut a text into groups that hold the same bytes, and every pair of tokens that overlap is a
*link*.  How often two ids are linked in the whole corpus tells which token of A stands for
one of B, for instance to carry embeddings over to a new vocabulary.

1. Every text is encoded once; the ids are written, and read by both passes.
2. The first pass finds the pairs of ids that each task links.  A minimal perfect hash of
   the distinct pairs numbers them without gaps, so that counts are plain vectors, which
   are added up in a tree of tasks.
3. The second pass aligns the texts again and looks up the counts of their links.

Only pairs of tokens whose bytes can overlap ever occur.  The two vocabularies bound their
number, however large the corpus is, and so the size of what is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.words import mix, text_blocks
from marquee.session import new_work_dir

#: How byte-level tokenizers of this kind cut a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLOCK_BYTES = 1 << 20
_SLICE = 1 << 16
_FAN_IN = 32
_HELD_PAIRS = 1 << 21


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [value for value in range(256) if value not in printed]
    return {chr(value): value for value in printed} | {chr(256 + i): value for i, value in enumerate(others)}


class TokenizerPair:
    """Encodes a text with both tokenizers and knows the bytes of every token."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        stated = json.loads(byte_file)
        model, letters = stated["model"], _byte_letters()
        special = {token["content"] for token in stated["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if stated["normalizer"] or stated["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("the first tokenizer must be byte-level, with ids in the order of its merges")
        self._bytes = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = SentencePieceProcessor(model_proto=piece_file)
        self.a_tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_tokens[i] = token
        self.b_tokens = [bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self._pieces.id_to_piece, range(self._pieces.get_piece_size())))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both; none if the text is empty or the tokens do not spell a space and the text."""
        if text:
            whole = f" {text}"
            a, b = self._bytes.encode_ordinary(whole), self._pieces.encode(text, num_threads=1)
            spelled = whole.encode()
            if b"".join(map(self.b_tokens.__getitem__, b)) == spelled == b"".join(map(self.a_tokens.__getitem__, a)):
                return a, b
        return [], []


@lru_cache(maxsize=1)
def _tokenizers(byte_file: bytes, piece_file: bytes) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


class PairIndex:
    """A minimal perfect hash: numbers distinct 64-bit keys from 0 without gaps.

    On each level the keys that have a slot to themselves set its bit, and the others go on
    to the next level; a key's number is the count of bits before its own.  The keys are kept
    in the order of their numbers, to tell unknown keys from known ones.
    """

    def __init__(self, keys: np.ndarray):
        self._bits: list[np.ndarray] = []
        self._before: list[np.ndarray] = []
        left, total = keys.astype(np.uint64), 0
        while len(left):
            slot = self._slots(left, len(self._bits), size := len(left) // 32 + 1)
            alone = np.bincount(slot.astype(np.int64), minlength=64 * size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self._bits.append(bits)
            self._before.append(total + np.concatenate([[0], ones[:-1]]))
            left, total = left[~alone[slot]], total + int(ones[-1])
        self.keys = np.empty(len(keys), np.uint64)
        self.keys[self._number(keys.astype(np.uint64))] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(keys, np.full(len(keys), level, np.uint64)) % np.uint64(64 * size)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self._bits, self._before)):
            slot = self._slots(keys[left], level, len(bits))
            word, place = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            held = bits[word]
            found = (held >> place) & np.uint64(1) == 1
            lower = np.bitwise_count(held & ((np.uint64(1) << place) - np.uint64(1)))
            out[left[found]] = (before[word] + lower)[found]
            left = left[~found]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that were not given."""
        number = self._number(keys.astype(np.uint64))
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        return np.where(self.keys[number] == keys.astype(np.uint64), number, -1)


@dataclass
class Alignment:
    """All links of some texts: the ids they link, whether a token of A or of B ends there, and their text."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    text: np.ndarray

    def keys(self, b_size: int) -> np.ndarray:
        return self.a.astype(np.uint64) * np.uint64(b_size) + self.b.astype(np.uint64)


def align(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, a_first: np.ndarray) -> Alignment:
    """Link overlapping tokens; text ``d`` owns tokens ``a_first[d]`` to ``a_first[d + 1]`` of ``a``."""
    a_stops, b_stops = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    marks = np.zeros(int(a_stops[-1]) + 1 if len(a) else 1, np.uint8)
    marks[a_stops] |= 1
    marks[b_stops] |= 2
    kind = marks[marks > 0]
    a_ends, b_ends = kind & 1 > 0, kind & 2 > 0
    a_token, b_token = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    owner = np.repeat(np.arange(len(a_first) - 1), np.diff(a_first))
    return Alignment(a[a_token], b[b_token], a_ends, b_ends, owner[a_token])


def _digits(size: int) -> np.ndarray:
    """The decimal digits of all ids below ``size``, with zero bytes behind short ones."""
    names = np.arange(size).astype("S")
    return names.view(np.uint8).reshape(size, names.itemsize)


def write_groups(links: Alignment, a_digits: np.ndarray, b_digits: np.ndarray, texts: int) -> pa.Array:
    """The groups of every text, like ``a1,a2|b1;a3|b2,b3``."""
    both = links.a_ends & links.b_ends
    group = np.cumsum(both) - both
    a_group, b_group = group[links.a_ends], group[links.b_ends]
    a_count, b_count = np.bincount(a_group), np.bincount(b_group)
    a_place = np.arange(len(a_group)) + (np.cumsum(b_count) - b_count)[a_group]
    b_place = np.arange(len(b_group)) + np.cumsum(a_count)[b_group]
    width = max(a_digits.shape[1], b_digits.shape[1])
    letters = np.zeros((len(a_group) + len(b_group), width + 1), np.uint8)
    letters[a_place, :a_digits.shape[1]] = a_digits[links.a[links.a_ends]]
    letters[b_place, :b_digits.shape[1]] = b_digits[links.b[links.b_ends]]
    letters[a_place, width] = np.where(both[links.a_ends], ord("|"), ord(","))
    last = np.append(links.text[1:] != links.text[:-1], True) if len(links.text) else links.text > 0
    letters[b_place, width] = np.where(last[links.b_ends], 0, np.where(both[links.b_ends], ord(";"), ord(",")))
    owner = np.empty(len(letters), np.int64)
    owner[a_place], owner[b_place] = links.text[links.a_ends], links.text[links.b_ends]
    sizes = np.bincount(owner, np.count_nonzero(letters, axis=1), minlength=texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(letters[letters > 0])).cast(pa.string())


def _read_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a column of packed ids, and where those of each row start."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), np.uint32), np.cumsum([0] + [len(x) // 4 for x in packed])


@dataclass
class PairCounts:
    """How often each pair of ids is linked in the corpus, by the pair's number."""

    index: PairIndex
    counts: np.ndarray
    best: np.ndarray


class _Sizes:
    """The number of bytes of every token of both vocabularies."""

    def __init__(self, pair: TokenizerPair):
        self.a = np.array([len(token) for token in pair.a_tokens])
        self.b = np.array([len(token) for token in pair.b_tokens])

    def align(self, block: pa.RecordBatch) -> Alignment:
        a, a_first = _read_ids(block.column("a"))
        return align(a, _read_ids(block.column("b"))[0], self.a, self.b, a_first)


def _sum_sorted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def encode_both(documents: DataFrame, byte_file: str, piece_file: str, id_column: str, text_column: str) -> tuple[DataFrame, _Sizes]:
    """Write every row's id and the packed ids of its tokens (``a``, ``b``) below the checkpoint folder."""
    spark = documents.sparkSession
    with open(byte_file, "rb") as first, open(piece_file, "rb") as second:
        files = first.read(), second.read()
    sent = spark.sparkContext.broadcast(files)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*sent.value)
        for batch in batches:
            for block in text_blocks(batch, size=_BLOCK_BYTES):
                found = [[np.array(ids, np.uint32).tobytes() for ids in pair.encode(text.as_py())] for text in block.column("text")]
                yield pa.RecordBatch.from_pydict({"id": block.column("id"), "a": pa.array([a for a, _ in found], pa.binary()),
                                                  "b": pa.array([b for _, b in found], pa.binary())})

    folder = new_work_dir(spark, "alignment")
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(encode, f"id {kind}, a binary, b binary").write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder), _Sizes(TokenizerPair(*files))


def count_pairs(encoded: DataFrame, sizes: _Sizes) -> PairCounts:
    """Count the links of every pair of ids over all rows of :func:`encode_both`."""
    spark, b_size = encoded.sparkSession, len(sizes.b)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            return _sum_sorted(*(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*held))) if held else (np.zeros(0, np.int64),) * 2

        for batch in batches:
            for block in text_blocks(batch, "a", 4 * _BLOCK_BYTES):
                held.append(np.unique(sizes.align(block).keys(b_size).astype(np.int64), return_counts=True))
                if sum(len(keys) for keys, _ in held) > _HELD_PAIRS:
                    held = [summed()]
        keys, counts = summed()
        for at in range(0, len(keys), _SLICE):
            yield pa.RecordBatch.from_pydict({"pair": keys[at:at + _SLICE], "n": counts[at:at + _SLICE]})

    folder = new_work_dir(spark, "token-pairs")
    encoded.select("a", "b").mapInArrow(pairs, "pair long, n long").write.parquet(folder)
    sums = spark.read.parquet(folder)
    index = PairIndex(np.sort(np.asarray(sums.select("pair").distinct().toArrow()["pair"], np.int64)))
    counts = _sum_vectors(sums, index)
    best = np.zeros(b_size, np.int64)
    np.maximum.at(best, (index.keys % np.uint64(b_size)).astype(np.int64), counts)
    return PairCounts(index, counts, best)


def _sum_vectors(sums: DataFrame, index: PairIndex) -> np.ndarray:
    """Each task's counts as a vector in slices, added up ``_FAN_IN`` tasks at a time."""
    sent = sums.sparkSession.sparkContext.broadcast(index)
    size = len(index.keys)

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, sent.value.find(np.asarray(batch.column("pair"))), np.asarray(batch.column("n")))
        for at in range(0, size, _SLICE):
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "start": pa.array([at], pa.int64()), "counts": [total[at:at + _SLICE].tobytes()]})

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, batch = 0, None
        for batch in group:
            for part in batch.column("counts"):
                total = total + np.frombuffer(part.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"task": [batch.column("task")[0].as_py() // _FAN_IN], "start": batch.column("start")[:1],
                                          "counts": [total.tobytes()]})

    tasks, kind = sums.rdd.getNumPartitions(), "task long, start long, counts binary"
    level = sums.mapInArrow(vector, kind)
    while tasks > 1:
        level = level.groupBy("start", F.expr(f"task div {_FAN_IN}")).applyInArrow(add, kind)
        tasks = -(-tasks // _FAN_IN)
    counts = np.zeros(size, np.int64)
    for row in level.toLocalIterator():
        counts[row.start:row.start + _SLICE] = np.frombuffer(row.counts, np.int64)
    return counts


def align_documents(documents: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Return each row's id, its ``groups`` as text and how well its links agree with the corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links; ``count_sum``
    adds up the links' corpus-wide counts, and ``n_best`` counts those that no other link of
    their B id exceeds.  ``groups`` looks like ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that the tokens do not spell exactly, have no tokens: zeros
    and an empty string.  Repeated rows count each time; null ids are kept; other columns are
    ignored.  A single text has to fit into a worker's memory about forty times.
    """
    encoded, sizes = encode_both(documents, byte_file, piece_file, id_column, text_column)
    sent = documents.sparkSession.sparkContext.broadcast(count_pairs(encoded, sizes))
    b_size, digits = len(sizes.b), (_digits(len(sizes.a)), _digits(len(sizes.b)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for block in text_blocks(batch, "a", 2 * _BLOCK_BYTES):
                links, texts = sizes.align(block), len(block)
                counts = known.counts[known.index.find(links.keys(b_size))]
                per_text = np.zeros((6, texts), np.int64)
                for row, values in zip(per_text, (links.a_ends, links.b_ends, links.a_ends & links.b_ends, np.ones(len(counts), bool),
                                                  counts == known.best[links.b])):
                    row[:] = np.bincount(links.text[values], minlength=texts)
                np.add.at(per_text[5], links.text, counts)
                yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, per_text), write_groups(links, *digits, texts)],
                                                 ["id", *names, "groups"])

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kind = encoded.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in names)
    return encoded.mapInArrow(look_up, f"id {kind}, {columns}, groups string").withColumnRenamed("id", id_column)
