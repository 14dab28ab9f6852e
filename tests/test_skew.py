"""Results stay whole and exact when one key holds a third of all rows.

All rows are made up for the test; expected values come from plain Python.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.operators.topk import group_max_with_ties, top_k_per_group
from marquee.plans.votes import clean_events, current_votes, ratings_of
from marquee.sources.catalogue import SCHEMAS


def _votes(seed: int = 7):
    rng = random.Random(seed)
    start = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for vid in range(1, 3001):
        title = "tt_hot" if vid % 3 == 0 else f"tt{rng.randrange(200)}"
        user = rng.randrange(150)
        score = rng.choice([None, 0, 11] + list(range(1, 11)) * 8)
        voted = start + dt.timedelta(minutes=rng.randrange(500_000))
        late = dt.timedelta(days=rng.randrange(10)) if rng.random() < 0.05 else dt.timedelta(seconds=1)
        rows.append((vid, user, title, score, voted, voted + late, rng.choice(["web", " IOS", None])))
    rows += rng.sample(rows, 100)
    return rows


def test_current_votes_and_ratings_with_a_hot_title(spark):
    rows = _votes()
    df = spark.createDataFrame(rows, SCHEMAS["user_votes"]).repartition(9)
    best, seen = {}, defaultdict(set)
    for vid, user, title, score, voted, _, _ in rows:
        if score is None or not 1 <= score <= 10:
            continue
        key = (user, title)
        seen[key].add(vid)
        if key not in best or (voted, vid) > best[key][:2]:
            best[key] = (voted, vid, score)
    got = {(r["user_id"], r["title_id"]): (r["vote_id"], r["score"], r["n_votes"])
           for r in current_votes(clean_events(df)).collect()}
    assert got == {k: (v[1], v[2], len(seen[k])) for k, v in best.items()}
    sums = defaultdict(lambda: [0, 0])
    for (_, title), (_, _, score) in best.items():
        sums[title][0] += score
        sums[title][1] += 1
    ratings = {r["title_id"]: (r["rating"], r["votes"]) for r in ratings_of(current_votes(clean_events(df))).collect()}
    assert ratings == {t: (((20 * s + n) // (2 * n)) / 10, n) for t, (s, n) in sums.items()}
    assert ratings["tt_hot"][1] > max(v for t, (_, v) in ratings.items() if t != "tt_hot")


def test_per_group_top_k_and_ties_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"g{i % 50}", f"k{i:05d}", rng.randrange(40)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, k string, v bigint").repartition(11)
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 5)
    got = defaultdict(list)
    for r in top.orderBy("g", "rank").collect():
        got[r["g"]].append((r["rank"], r["k"]))
    groups = defaultdict(list)
    for g, k, v in rows:
        groups[g].append((-v, k))
    want = {g: [(i + 1, k) for i, (_, k) in enumerate(sorted(items)[:5])] for g, items in groups.items()}
    assert dict(got) == want
    ties = sorted((r["g"], r["k"]) for r in group_max_with_ties(df, "g", "v").collect())
    maxima = {g: max(-nv for nv, _ in items) for g, items in groups.items()}
    assert ties == sorted((g, k) for g, k, v in rows if v == maxima[g])
