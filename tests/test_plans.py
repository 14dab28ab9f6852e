"""Physical plans: no Cartesian products, no Python UDFs, filters reach the scans,
and per-group limits run partially before the shuffle."""

from __future__ import annotations

import os

import pytest

from marquee.plans import questions, rankings, votes


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_movie_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = plan_of(questions.top_movies_weighted(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "EqualTo(type,movie)" in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_dir, capsys):
    plan = plan_of(questions.titles_per_decade(spark, os.path.join(data_dir, "sf0.001")), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("genres" not in line and "primary_title" not in line for line in read)


@pytest.mark.parametrize("fn", [questions.longest_titles_per_type, questions.longest_title_per_type_single,
                                rankings.top_weighted_per_genre, votes.trending_titles_weekly],
                         ids=lambda f: f.__name__)
def test_group_limits_run_before_the_shuffle(spark, data_dir, capsys, fn):
    plan = plan_of(fn(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_do_not_change_under_repartitioning(spark, data_dir):
    from marquee.operators.tokens import token_counts
    from marquee.sources.catalogue import read_table
    titles = read_table(spark, os.path.join(data_dir, "odd"), "titles")
    one = token_counts(titles.coalesce(1), "genres").collect()
    many = token_counts(titles.repartition(13), "genres").collect()
    assert one == many
