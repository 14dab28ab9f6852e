from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm.alignment import PairIndex, align_documents


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignments(texts, files):
    """The same with plain loops and the tokenizers' own libraries."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [value for value in range(256) if value not in printed]
    letters = {chr(v): v for v in printed} | {chr(256 + i): v for i, v in enumerate(hidden)}
    all_links, all_groups = [], []
    for text in texts:
        spans = ([], [])
        if text:
            for side, ids in enumerate((first.encode(" " + text, add_special_tokens=False).ids, second.encode(text))):
                at = 0
                for i in ids:
                    token = second.id_to_piece(i) if side else first.id_to_token(i)
                    spelled = (bytes([int(token[3:5], 16)]) if second.is_byte(i) else token.replace("▁", " ").encode()) if side else bytes(letters[c] for c in token)
                    spans[side].append((at, at + len(spelled), i, spelled))
                    at += len(spelled)
            if any(b"".join(s[3] for s in side) != (" " + text).encode() for side in spans):
                spans = ([], [])
        a, b = spans
        all_links.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(x[2]) for x in side if low <= x[0] < high) for side in spans))
        all_groups.append((len(a), len(b), len(cuts), ";".join(groups)))
    count = Counter(link for links in all_links for link in links)
    best = {}
    for (a, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(g[0], g[1], g[2], len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), g[3])
            for g, links in zip(all_groups, all_links)]


def test_agrees_with_plain_loops(documents, files):
    texts = [None, "", " ", "plain words, plain words", "plain words, plain words", "tokenization of uncommonness", "x▁y", "\n\n a  b\t",
             "<|endoftext|> </s> <0x41>", "naïve Übergröße 東京 \U0001f600\0", "1234567 89", "don't we'll", "ab" * 3000]
    rows = align_documents(documents(list(enumerate(texts))), *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_alignments(texts, files)


def test_clashing_names_and_empty_tables(spark, files):
    table = spark.createDataFrame([(None, "some text", 1, 2), (7, "some text", 3, 4)], "id long, text string, a int, n_links int")
    rows = align_documents(table, *files, id_column="id").collect()
    assert {r.id for r in rows} == {None, 7} and rows[0][1:] == rows[1][1:]
    assert align_documents(table.limit(0), *files, id_column="id").count() == 0


def test_numbers_distinct_keys_without_gaps():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 40, 50_000))
    index = PairIndex(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    unknown = np.setdiff1d(np.arange(1000), keys)
    assert (index.find(unknown) == -1).all() and len(PairIndex(keys[:0]).find(keys)) == len(keys)
