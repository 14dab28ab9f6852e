"""Hand-built rows where each pair of question forms gives different answers.

All rows are made up for the test.  Expected values were worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.reconcile import ordered_diff as positions_of
from marquee.operators.reconcile import table_diff as bag_diff
from marquee.plans import questions as q
from marquee.sources.catalogue import SCHEMAS

MARK = "\\N"
TITLES = [
    ("t1", "movie", "Alpha", 1977, 120, "Action,Sci-Fi"),
    ("t2", "movie", "Beta", 1980, 120, "Action,,Drama,"),
    ("t3", "movie", "Émile", 1989, 90, MARK),
    ("t4", "short", "Alpha", 1990, 10, "Drama," + MARK),
    ("t5", "short", "Zed", None, None, None),
    ("t6", "game", "Gamma", 2000, None, ""),
    ("t7", "movie", "Delta", None, 100, "Drama, Drama,Drama"),
]
AKAS = ["t9"] * 4 + ["t1"] * 3 + ["t2"] * 2 + ["t3"] * 2 + ["t4"]
RATINGS = [("t1", 9.0, 75000), ("t2", 6.0, 25000), ("t3", 10.0, 0), ("t4", 8.0, 25000),
           ("t9", 2.0, 25000)]
PEOPLE = [("p1", "Ann", 1951), ("p2", "Ann", 1980), ("p3", "Bo", 1944), ("p4", "Cy", None),
          ("p5", "Di", 1960), ("p6", "Di", 1960)]
CREW = [("t1", "p1", "actor"), ("t1", "p3", "director"), ("t1", "p3", "writer"), ("t1", "p4", "actress"),
        ("t2", "p2", "actor"), ("t2", "p3", "director"), ("t2", "p5", "actor"),
        ("t4", "p1", "self"), ("t4", "p3", "producer"), ("t4", "p6", "actor"), ("t4", "p4", "actress")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = {
        "titles": [(i, t, n, None, 0, y, None, r, g) for i, t, n, y, r, g in TITLES],
        "akas": [(i, f"name {k}", None, None, None, None, 0) for k, i in enumerate(AKAS)],
        "ratings": RATINGS,
        "people": [(i, n, b, None) for i, n, b in PEOPLE],
        "crew": [(t, p, c, None, None) for t, p, c in CREW],
        "user_votes": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_types_in_order(spark, base):
    assert rows(q.title_types(spark, base)) == [("game",), ("movie",), ("short",)]


def test_longest_with_ties_drops_all_null_group(spark, base):
    assert rows(q.longest_titles_per_type(spark, base)) == [
        ("movie", "Alpha", 120), ("movie", "Beta", 120), ("short", "Alpha", 10)]


def test_single_longest_keeps_all_null_group(spark, base):
    assert rows(q.longest_title_per_type_single(spark, base)) == [
        ("game", "Gamma", None), ("movie", "Alpha", 120), ("short", "Alpha", 10)]


def test_counts_fewest_first(spark, base):
    assert rows(q.titles_per_type(spark, base)) == [("game", 1), ("short", 2), ("movie", 4)]
    assert rows(q.id_counts_per_type(spark, base, "premiered")) == [
        ("game", 1), ("short", 1), ("movie", 3)]


def test_decades_and_shares(spark, base):
    assert rows(q.titles_per_decade(spark, base)) == [
        ("1980s", 2), ("1970s", 1), ("1990s", 1), ("2000s", 1)]
    assert rows(q.decade_share(spark, base)) == [
        ("1980s", 28.5714), ("1970s", 14.2857), ("1990s", 14.2857), ("2000s", 14.2857)]


def test_orphan_uses_up_a_place(spark, base):
    assert rows(q.most_translated_titles(spark, base, 3)) == [("Alpha", 3), ("Beta", 2)]
    assert rows(q.most_translated_titles_keep_orphans(spark, base, 3)) == [
        (None, 4), ("Alpha", 3), ("Beta", 2)]


def test_weighted_movies(spark, base):
    got = rows(q.top_movies_weighted(spark, base))
    assert [t for t, _ in got] == ["Alpha", "Émile", "Beta"]
    assert [round(s, 6) for _, s in got] == [8.8125, 8.25, 7.125]
    prior = q.movie_rating_prior(spark, base).first()
    assert (prior["prior"], prior["rated_titles"], prior["total_votes"]) == (8.25, 3, 100000)


def test_weighted_global_puts_unrated_last(spark, base):
    got = rows(q.top_titles_weighted_global(spark, base))
    assert [t for t, _ in got[:4]] == ["Alpha", "Alpha", "Émile", "Beta"]
    assert [round(s, 6) for _, s in got[:4]] == [8.541667, 7.583333, 7.166667, 6.583333]
    assert sorted(t for t, s in got[4:]) == ["Delta", "Gamma", "Zed"]
    assert all(s is None for _, s in got[4:])


def test_co_cast_namesakes(spark, base):
    assert rows(q.co_cast_count(spark, base, ("Di", 1960))) == [(4,)]
    assert rows(q.co_cast_count_single_anchor(spark, base, ("Di", 1960))) == [(2,)]
    assert rows(q.co_cast_count(spark, base, ("Nobody", 1900))) == [(0,)]


def test_shared_movies(spark, base):
    assert rows(q.shared_movies_per_credit(spark, base, ("Ann", 1951), ("Bo", 1944))) == [
        ("Alpha",), ("Alpha",)]
    assert rows(q.shared_movies_distinct(spark, base, ("Ann", 1951), ("Bo", 1944))) == [("Alpha",)]


def test_genre_counts_marker_rules(spark, base):
    assert rows(q.genre_counts(spark, base)) == [
        ("Drama", 4), ("Action", 2), (" Drama", 1), ("Sci-Fi", 1), (MARK, 1)]
    assert rows(q.genre_counts_drop_marker(spark, base)) == [
        ("Drama", 4), ("Action", 2), (" Drama", 1), ("Sci-Fi", 1)]


def test_split_steps(spark, base):
    got = {(r[0], r[1]): (r[2], r[3]) for r in q.genre_split_steps(spark, base).collect()}
    assert [got[("t2", i)] for i in range(4)] == [
        ("", "Action,,Drama,"), ("Action", ",Drama,"), ("", "Drama,"), ("Drama", "")]
    assert ("t2", 4) not in got
    assert got[("t5", 0)] == ("", None) and ("t5", 1) not in got
    assert got[("t6", 0)] == ("", "") and ("t6", 1) not in got


def test_bag_diff_both_directions_null_safe(spark, base):
    diff = bag_diff(q.longest_titles_per_type(spark, base), q.longest_title_per_type_single(spark, base))
    assert sorted(rows(diff), key=str) == sorted(
        [("expected_only", "movie", "Beta", 120), ("actual_only", "game", "Gamma", None)], key=str)


def test_bag_diff_counts_repeats(spark, base):
    first, second = ("Ann", 1951), ("Bo", 1944)
    diff = bag_diff(q.shared_movies_per_credit(spark, base, first, second),
                    q.shared_movies_distinct(spark, base, first, second))
    assert rows(diff) == [("expected_only", "Alpha")]
    same = q.longest_titles_per_type(spark, base)
    assert rows(bag_diff(same, same)) == []


def test_order_counts_in_positional_diff(spark, base):
    types = q.title_types(spark, base)
    reversed_types = types.orderBy(F.col("type").desc())
    got = rows(positions_of(types, reversed_types, None, None, ["expected"], ["actual"]))
    assert sorted(got) == [(1, "game", "short"), (3, "short", "game")]


def test_bag_diff_replicates_large_counts(spark):
    # Made-up rows: one value repeated more times than one replication chunk holds.
    many = spark.range(10000).select(F.lit("x").alias("v"))
    few = spark.range(1).select(F.lit("x").alias("v"))
    diff = bag_diff(many, few)
    assert diff.count() == 9999
    assert diff.where(F.col("side") != "expected_only").count() == 0
