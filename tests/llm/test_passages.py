from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm.passages import plan_parts, remove_repeated_passages
from marquee.llm.words import find_words


def brute_force(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s:s + window]) for _, w in texts for s in range(len(w) - window + 1))
    out = []
    for i, w in texts:
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s:s + window])] > 1:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


def check(documents, rows, window, **options):
    got = remove_repeated_passages(documents(rows), window, **options).collect()
    found = sorted(((r.doc_id, r.n_words, sum(r.passage_lengths), r.kept) for r in got), key=repr)
    assert found == brute_force(rows, window)


def test_matches_brute_force_on_texts_with_shared_passages(documents):
    rng = random.Random(5)
    passages = [[rng.choice("abcdef") * rng.randint(1, 3) for _ in range(rng.randint(4, 30))] for _ in range(12)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [str(rng.random())[2:6] for _ in range(rng.randint(1, 20))]
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(words)))
    for window in (2, 7, 12):
        check(documents, rows, window, part_size=50)


def test_periodic_text_copies_nulls_and_empty_texts(documents):
    periodic = "one two three " * 40
    rows = [(1, periodic), (2, None), (3, ""), (4, " \n"), (5, "x " * 34), (6, "y " * 36), (7, "a b"), (7, "a b"),
            (None, "é ü same " * 30), (8, "é ü same " * 30)]
    check(documents, rows, 35)
    check(documents, rows, 2)


def test_empty_table_and_clashing_columns(spark, documents):
    assert remove_repeated_passages(documents([])).count() == 0
    odd = spark.createDataFrame([(1, "a b c", 5, "x")], "doc_id long, text string, `key` int, `start` string")
    assert remove_repeated_passages(odd, 2).collect()[0].kept == "a b c"


def test_parts_hold_rare_prefixes_together_and_split_frequent_ones():
    first, shares, parts = plan_parts(np.array([3, 3, 3, 25, 1]), 10)
    assert shares.tolist() == [1, 1, 1, 3, 1]
    assert first.tolist() == [0, 0, 0, 1, 4] and parts == 5


def test_words_follow_byte_classes_and_text_ends():
    words = find_words(pa.array(["a b c", None, "", "c", "\x1c d\x0b"]))
    assert np.diff(words.first).tolist() == [2, 0, 0, 1, 2]
    assert words.hashes[1] == words.hashes[2] and len(set(words.hashes.tolist())) == 4
