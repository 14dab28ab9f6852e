"""Exact encoding with merge-type (BPE) SentencePiece models, by backtracking, and decoding.

Instead of merging symbol by symbol, the encoder walks along the text with the longest
vocabulary piece at each place, found by an Aho-Corasick automaton.  A piece is accepted
if it can stand beside the one before it: merging the joined text of the two must give
the same two pieces again.  If no piece fits, the walk steps back, and a bitfield
remembers the positions from which the text cannot be completed.  A sequence in which all
neighbours fit is the one that the merges produce.

Texts are cut where no vocabulary piece spans two characters, above all before white
space, and the pieces' encodings are kept for reuse within a worker process.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from marquee.llm.words import text_blocks

_SPACE = "▁"
_REMEMBERED = 300_000
_REMEMBERED_PAIRS = 500_000
_LONGEST_REMEMBERED = 40


class PieceCodec:
    """Encodes and decodes like the library that wrote the model, without sampling or end marks."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        normalizer = proto.normalizer_spec
        if proto.trainer_spec.model_type != model_format.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of the merge type, with byte fallback")
        if (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces
                or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("models that rewrite characters or white space are not supported")
        if any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self._prefix = _SPACE if normalizer.add_dummy_prefix else ""
        self._texts = [piece.piece for piece in proto.pieces]
        self._sizes = [len(piece) for piece in self._texts]
        self._scores = [piece.score for piece in proto.pieces]
        self._ids = {piece.piece: i for i, piece in enumerate(proto.pieces) if piece.type == kinds.NORMAL}
        if not {c for piece in self._ids for c in piece} <= self._ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._bytes = {int(piece.piece[1:-1], 16): i for i, piece in enumerate(proto.pieces) if piece.type == kinds.BYTE}
        self._spelled = [piece.replace(_SPACE, " ").encode() for piece in self._texts]
        for value, i in self._bytes.items():
            self._spelled[i] = bytes([value])
        self._shorter = {i: next((self._ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self._ids), -1)
                         for piece, i in self._ids.items()}
        self._joints = {piece[n - 1:n + 1] for piece in self._ids for n in range(1, len(piece))}
        self._words = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", re.DOTALL)
        self._cut_at_space = not any(b == _SPACE != a for a, b in self._joints)
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._fitting: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Encode a short text of known characters by the merges themselves: best score first, then leftmost."""
        parts = list(text)
        while True:
            options = [(-self._scores[self._ids[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                       if a + b in self._ids]
            if not options:
                return [self._ids[part] for part in parts]
            at = min(options)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging the joined text of two pieces gives the two again; -1 stands for the start of the text."""
        pair = [piece] if before < 0 else [before, piece]
        if len(self._fitting) > _REMEMBERED_PAIRS:
            self._fitting.clear()
        fits = self._fitting[before, piece] = self.merge("".join(self._texts[i] for i in pair)) == pair
        return fits

    def _walk(self, text: str) -> list[int]:
        """The encoding of a text of known characters."""
        longest, sizes, shorter, fitting, out = [0] * len(text), self._sizes, self._shorter, self._fitting, []
        for end, (size, piece) in self._automaton.iter(text):
            longest[end - size + 1] = piece
        failed, at, before, piece = bytearray(len(text) // 8 + 1), 0, -1, longest[0]
        while True:
            while piece >= 0:
                end = at + sizes[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = fitting.get((before, piece))
                    if self._fits(before, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                before = out[-1] if out else -1
                at -= sizes[piece]
                continue
            out.append(piece)
            if end == len(text):
                return out
            at, before, piece = end, piece, longest[end]

    def _part(self, text: str) -> bytes:
        """Ids, as 32-bit numbers, of a part that no piece reaches out of."""
        known = self._known.get(text)
        if known is not None:
            return known
        joints = self._joints
        for cut in range(len(text) - 1, 0, -1):
            if text[cut - 1:cut + 1] not in joints:
                break
        else:
            cut = 0
        if not cut:
            known = self._run(text)
        elif len(text) <= _LONGEST_REMEMBERED:
            known = self._part(text[:cut]) + self._part(text[cut:])
        else:
            known = b"".join(map(self._run, self._runs(text)))
        if len(text) <= _LONGEST_REMEMBERED:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            self._known[text] = known
        return known

    def _run(self, text: str) -> bytes:
        """Encode a run in which pieces may span all neighbours, or a single unknown character."""
        ids = self._walk(text) if text[0] in self._ids else [self._bytes[value] for value in text.encode()]
        return array("i", ids).tobytes()

    def _runs(self, text: str) -> Iterator[str]:
        start = 0
        for at in range(1, len(text) + 1):
            if at == len(text) or text[at - 1:at + 1] not in self._joints:
                yield text[start:at]
                start = at

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        if not text:
            return b""
        text = self._prefix + text.replace(" ", _SPACE)
        known, part = self._known.get, self._part
        return b"".join([known(word) or part(word) for word in (self._words.findall(text) if self._cut_at_space else [text])])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; bytes that are not valid UTF-8 become replacement characters."""
        text = b"".join(map(self._spelled.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self._prefix else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Return each row's id, its token ids (``ids``) and the text they decode to (``decoded``).

    ``model_file`` is read where the job starts.  Null texts count as empty: no ids.  Repeated
    rows and null ids are kept as they are; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    PieceCodec(model)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            for block in text_blocks(batch):
                found = [codec.encode_bytes(text.as_py() or "") for text in block.column("text")]
                offsets = np.cumsum([0] + [len(ids) // 4 for ids in found]).astype(np.int32)
                ids = np.frombuffer(b"".join(found), np.int32)
                decoded = [codec.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "id": block.column("id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    "decoded": pa.array(decoded, pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_column))
