"""Aligning two ordered results as a line diff does, whatever their length.

The alignment pairs as many equal rows as possible, in order.  Finding it compares every row
with every other in the worst case, so the results are first cut where the cut is certain:

1. Rows that occur once on each side lie on *diagonals* (the difference of their positions).
   The heaviest chain of diagonals gives one possible alignment, and so an upper bound on the
   number of rows that the best one leaves unpaired.
2. In a stretch of equal rows on one diagonal, the best alignment pairs either all or none of
   the rows that occur once.  If there are more of them than may stay unpaired, it pairs them.

What lies between two such stretches is independent of the rest and aligned in a task of its
own.  With few differences these parts are tiny.  There are at most about as many certain
stretches as the square root of the number of rows, which bounds what the cuts take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.operators.numbering import index_rows
from marquee.session import new_work_dir

#: Results with fewer rows in all are aligned at once.
SMALL = 4000
_PIECE = 4096
_MOST_PIECES = 100_000


def align_rows(expected: np.ndarray, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the paired rows of two arrays: most pairs, then smallest places in ``expected``, then in ``actual``."""
    same = 0
    while same < min(len(expected), len(actual)) and expected[same] == actual[same]:
        same += 1
    left, right = expected[same:], actual[same:]
    # Row x of the table has a bit wherever one more row of ``right`` lengthens the best alignment with left[x:].
    steps = np.zeros((len(left) + 1, (len(right) + 7) // 8), np.uint8)
    best = np.zeros(len(right) + 1, np.int32)
    for x in range(len(left) - 1, -1, -1):
        longer = np.where(right == left[x], best[1:] + 1, best[:-1])
        best = np.append(np.maximum.accumulate(longer[::-1])[::-1], 0).astype(np.int32)
        steps[x] = np.packbits(best[:-1] > best[1:])
    pairs, at, missing = [(i, i) for i in range(same)], 0, int(best[0])
    for x in range(len(left)):
        if not missing:
            break
        found = np.flatnonzero(right[at:] == left[x])
        if len(found):
            y = at + int(found[0])
            if int(np.unpackbits(steps[x + 1], count=len(right))[y + 1:].sum()) == missing - 1:
                pairs.append((same + x, same + y))
                at, missing = y + 1, missing - 1
    places = np.array(pairs, np.int64).reshape(-1, 2)
    return places[:, 0], places[:, 1]


def heaviest_chain(pieces: np.ndarray) -> list[int]:
    """Indexes of pieces (first row, last row, diagonal, weight) that follow each other on both sides, with most weight."""
    ends = pieces[:, 1] + pieces[:, 2]
    ranks = np.searchsorted(np.sort(ends), ends) + 1
    before = np.searchsorted(np.sort(ends), pieces[:, 0] + pieces[:, 2])
    tree = [(0, -1)] * (len(pieces) + 1)
    total, previous = [0] * len(pieces), [-1] * len(pieces)
    # A piece can be followed only by those that begin after its end.
    events = sorted([(row, 0, k) for k, row in enumerate(pieces[:, 0])] + [(row, 1, k) for k, row in enumerate(pieces[:, 1])])
    for _, ended, k in events:
        place = int(ranks[k] if ended else before[k])
        if ended:
            while place <= len(pieces):
                tree[place] = max(tree[place], (total[k], k))
                place += place & -place
        else:
            weight, previous[k] = 0, -1
            while place > 0:
                weight, previous[k] = max((weight, previous[k]), tree[place])
                place -= place & -place
            total[k] = weight + int(pieces[k, 3])
    chain, k = [], max(range(len(pieces)), key=total.__getitem__, default=-1)
    while k >= 0:
        chain.append(k)
        k = previous[k]
    return chain[::-1]


def _last_at_or_before(starts: np.ndarray, position: str) -> Column:
    """The index of the last of the sorted ``starts`` that is not above the position, -1 if there is none."""
    @F.arrow_udf(LongType())
    def index(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, np.asarray(positions), "right") - 1, pa.int64())

    return index(F.col(position))


def _certain_stretches(rows: DataFrame) -> np.ndarray:
    """First row, last row and diagonal of stretches whose rows are paired for certain; ``rows`` has both sides."""
    once = (rows.groupBy("digest").agg(F.count_if("expected").alias("e"), F.count_if(~F.col("expected")).alias("a"),
                                       F.min(F.when(F.col("expected"), F.col("position"))).alias("position"),
                                       F.min(F.when(~F.col("expected"), F.col("position"))).alias("other"))
            .where("e = 1 AND a = 1").select("position", (F.col("other") - F.col("position")).alias("diagonal")))
    folder = new_work_dir(rows.sparkSession, "rows-once")
    once.write.parquet(folder)
    once = rows.sparkSession.read.parquet(folder)
    pieces = np.array(once.groupBy("diagonal", F.expr(f"position div {_PIECE}"))
                      .agg(F.min("position").alias("low"), F.max("position").alias("high"), F.count("*").alias("n"))
                      .orderBy(F.desc("n"), "low").limit(_MOST_PIECES).select("low", "high", "diagonal", "n").collect(), np.int64).reshape(-1, 4)
    chain = pieces[heaviest_chain(pieces)]
    if not len(chain):
        return np.zeros((0, 3), np.int64)
    turns = chain[np.append(True, np.diff(chain[:, 2]) != 0)]
    # The first diagonal also serves the rows before it.
    starts, diagonals = np.append(0, turns[1:, 0]), turns[:, 2]
    # A diagonal ends where the next one's rows begin on the other side.
    limits = np.append(turns[1:, 0] + turns[1:, 2], np.iinfo(np.int64).max)
    which = _last_at_or_before(starts, "position")
    expected = rows.where("expected").select("position", "digest", which.alias("turn"))
    lookup = rows.sparkSession.createDataFrame([(k, int(d), int(x)) for k, (d, x) in enumerate(zip(diagonals, limits))], "turn long, diagonal long, beyond long")
    placed = expected.join(F.broadcast(lookup), "turn").withColumn("other", F.when(F.col("position") + F.col("diagonal") < F.col("beyond"), F.col("position") + F.col("diagonal")))
    actual = rows.where("NOT expected").select(F.col("position").alias("other"), F.col("digest").alias("facing"))
    unequal = placed.join(actual, "other", "left").where("facing IS NULL OR digest <> facing").select("position")
    # Both ends, and each change of diagonal, end a stretch too.
    count = rows.where("expected").count()
    breaks = unequal.unionByName(rows.sparkSession.createDataFrame([(0,), (count + 1,)], "position long"))
    numbered = index_rows(breaks, [F.col("position")], "rank").checkpoint()
    unpaired = numbered.count() - 2
    gaps = (numbered.join(numbered.select((F.col("rank") - 1).alias("rank"), F.col("position").alias("next")), "rank")
            .where(F.col("next") - F.col("position") - 1 > unpaired).select("position", "next"))
    long = sorted((int(r.position) + 1, int(r.next) - 1) for r in gaps.collect())
    stretches = [(max(low, int(start)), min(high, int(stop) - 1), int(diagonal)) for low, high in long
                 for start, stop, diagonal in _crossing(starts, diagonals, count, low, high)]
    stretches = np.array([s for s in stretches if s[1] - s[0] + 1 > unpaired], np.int64).reshape(-1, 3)
    if not len(stretches):
        return stretches
    inside = once.withColumn("stretch", _last_at_or_before(stretches[:, 0], "position")).where("stretch >= 0")
    bounds = rows.sparkSession.createDataFrame([(k, int(s[1]), int(s[2])) for k, s in enumerate(stretches)], "stretch long, stop long, along long")
    certain = (inside.join(F.broadcast(bounds), "stretch").where("position <= stop AND diagonal = along").groupBy("stretch")
               .agg(F.min("position").alias("low"), F.max("position").alias("high"), F.first("along").alias("diagonal"), F.count("*").alias("n"))
               .where(F.col("n") > unpaired).select("low", "high", "diagonal").orderBy("low"))
    return np.array(certain.collect(), np.int64).reshape(-1, 3)


def _crossing(starts: np.ndarray, diagonals: np.ndarray, count: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """The parts of the rows from ``low`` to ``high`` that each keep to one diagonal."""
    stops = np.append(starts[1:], count + 1)
    for k in range(int(np.searchsorted(starts, low, "right")) - 1, int(np.searchsorted(starts, high, "right"))):
        yield starts[k], stops[k], diagonals[k]


def unpaired_rows(expected: DataFrame, actual: DataFrame, small: int = SMALL) -> DataFrame:
    """Rows of two ordered results that the best alignment leaves unpaired: ``side`` and ``position``.

    Both inputs have ``position``, from 1 without gaps, and ``digest``, equal for equal rows.  The
    best alignment has the most pairs; of several, the one with the smallest positions in
    ``expected``, compared pair by pair, then in ``actual``.  A part in which the two share almost
    nothing is aligned in one task, which takes an eighth of a byte for each pair of its rows.
    """
    rows = (expected.select("position", "digest", F.lit(True).alias("expected"))
            .unionByName(actual.select("position", "digest", F.lit(False).alias("expected"))))
    folder = new_work_dir(rows.sparkSession, "aligned-rows")
    rows.write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    certain = _certain_stretches(rows) if rows.count() > small else np.zeros((0, 3), np.int64)
    parts = []
    for side, shift, name in (("expected", 0, "expected_only"), ("NOT expected", certain[:, 2], "actual_only")):
        part = _last_at_or_before(certain[:, 0] + shift, "position")
        stop = F.get(F.lit((certain[:, 1] + shift).tolist()).cast("array<long>"), F.col("part").cast("int")) if len(certain) else F.lit(0)
        parts.append(rows.where(side).withColumn("part", part).where((F.col("part") < 0) | (F.col("position") > stop))
                     .select("part", F.lit(name).alias("side"), "position", "digest"))

    def align(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        sides = [part.filter(pc.equal(part["side"], name)) for name in ("expected_only", "actual_only")]
        ids = np.unique(np.concatenate([side["digest"].to_numpy() for side in sides]), return_inverse=True)[1]
        pairs = align_rows(ids[:len(sides[0])], ids[len(sides[0]):])
        left = [side.take(np.delete(np.arange(len(side)), paired)) for side, paired in zip(sides, pairs)]
        return pa.concat_tables(left).select(["side", "position"])

    return parts[0].unionByName(parts[1]).groupBy("part").applyInArrow(align, "side string, position long")
