from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from marquee.llm.pieces import PieceCodec, encode_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encodes_and_decodes_like_the_library(model_file):
    theirs = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ours = PieceCodec(open(model_file, "rb").read())
    rng = random.Random(11)
    pieces = [theirs.id_to_piece(i).replace("▁", " ") for i in range(3, theirs.get_piece_size())]
    texts = ["", " ", "  a  b ", "\n\n", "▁x▁", "a\0b", "<s></s><unk>", "éﬁ", "퟿\U0001f600", "<0x41>"]
    texts += [" " * n + tail for n in range(1, 60) for tail in ("", "a", "1", "\n")]
    for _ in range(3000):
        texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))))
        texts.append("".join(rng.choice("aabeinorst  .,'") for _ in range(rng.randint(1, 60))))
        texts.append("".join(rng.choice("=-_*#/ \t\n{}()<>;a0") for _ in range(rng.randint(1, 40))))
        texts.append("".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x4e00, 0x9fff)])) for _ in range(9)))
    for text in texts:
        ids = ours.encode(text)
        assert ids == theirs.encode(text), repr(text)
        assert ours.decode(ids) == theirs.decode(ids), repr(text)


def test_rows_with_nulls_repeats_and_long_texts(spark, documents, model_file):
    long = "abcdefgh" * 20_000
    rows = encode_documents(documents([(1, None), (None, ""), (2, "two words"), (2, "two words"), (3, long)]), model_file)
    found = {r.doc_id: (r.ids, r.decoded) for r in rows.collect()}
    theirs = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert found[1] == found[None] == ([], "")
    assert found[2] == (theirs.encode("two words"), "two words") and found[3] == (theirs.encode(long), long)
    assert encode_documents(documents([]), model_file).count() == 0
