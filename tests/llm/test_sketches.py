from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm import sketches


def pieces(text):
    """The pieces of a text, found place by place."""
    out = []
    for line in (text or "").encode().split(b"\n") if text else []:
        cuts, last = [0], -99
        for end in range(8, len(line)):
            if int.from_bytes(line[end - 8:end], "little") * 0x9E3779B97F4A7C15 % 2 ** 64 < 2 ** 58:
                cuts += [end] if end - last >= 16 else []
                last = end
        for start, end in zip(cuts, [*cuts[1:], len(line)]):
            out += [line[i:min(i + 512, end)] for i in range(start, end, 512)] or [b""]
    if text and text.endswith("\n"):
        out.pop()
    return Counter(out)


def test_likeness_is_the_share_of_common_pieces(spark):
    rng = random.Random(8)
    pairs = [("", None), ("a", ""), ("same\ntext", "same\ntext"), ("x\n" * 400, "x\n" * 390), ("é" * 3000, "é" * 3000 + "b")]
    for _ in range(200):
        lines = ["".join(rng.choice("abc ") for _ in range(rng.choice([0, 3, 120, 300]))) for _ in range(rng.randint(0, 60))]
        other = [line for line in lines if rng.random() < 0.7] + ["new"] * rng.randint(0, 9)
        pairs.append(("\n".join(lines), "\n".join(other)))
    table = spark.createDataFrame(pairs, "one string, two string")
    found = table.select("one", "two", sketches.compare_texts(table.one, table.two).alias("c")).collect()
    for row in found:
        a, b = pieces(row.one), pieces(row.two)
        total = a.total() + b.total()
        assert row.c.near[0] == pytest.approx(2 * (a & b).total() / total if total else 1)
        assert (row.c.fingerprints[0] == row.c.fingerprints[1]) == (a == b)
        assert (len(row.c.changes[0].removed), len(row.c.changes[0].added)) == ((a - b).total(), (b - a).total())


def test_larger_sketches_recover_what_small_ones_cannot():
    one = sketches.paragraph_digests(pa.array(["\n".join(map(str, range(500)))]))
    two = sketches.paragraph_digests(pa.array(["\n".join(map(str, range(100, 600)))]))
    assert not (sketches.sketch(one) - sketches.sketch(two)).peel()[1][0]
    found, whole = (sketches.sketch(one, 600) - sketches.sketch(two, 600)).peel()
    assert whole[0] and sorted(found.side) == [-1] * 100 + [1] * 100
    assert set(found.value[found.side == 1]) <= set(one.value) and set(found.value[found.side == -1]) <= set(two.value)


def test_one_character_changes_little_of_a_long_line(spark):
    rng = random.Random(3)
    line = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(2000))
    table = spark.createDataFrame([(line, "x" + line), (line, line[:6000] + line[6001:]), (line, line + "x"), ("a" * 100_000, "b" + "a" * 100_000)],
                                  "one string, two string")
    near = [row.near[0] for row in table.select(sketches.compare_texts(table.one, table.two).near.alias("near")).collect()]
    assert min(near[:3]) > 0.95 and near[3] > 0.9


def test_stored_fingerprints_can_be_subtracted(spark):
    lines = [f"line {i}" for i in range(300)]
    rows = [("\n".join(lines), "\n".join(lines[:-1] + ["new", "newer"])), ("\n".join(lines), "\n".join(lines[:100])), (None, "")]
    table = spark.createDataFrame(rows, "one string, two string")
    both = table.select(sketches.compare_texts(table.one, table.two).alias("c"))
    found = both.select("c.changes", sketches.compare_fingerprints(both.c.fingerprints[0], both.c.fingerprints[1]).alias("stored")).collect()
    assert [row.stored.whole for row in found] == [True, False, True]
    assert (found[0].stored.removed, found[0].stored.added) == (found[0].changes[0].removed, found[0].changes[0].added)
    assert (len(found[0].stored.removed), len(found[0].stored.added)) == (1, 2) and found[2].stored.removed == []
    missing = spark.createDataFrame([(None, "x")], "one string, two string")
    assert missing.select(sketches.compare_fingerprints(missing.one, missing.two).alias("c")).first().c is None


def test_empty_table(spark):
    table = spark.createDataFrame([], "one string, two string")
    assert table.select(sketches.compare_texts(table.one, table.two)).count() == 0
