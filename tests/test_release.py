"""Releases of the catalogue: their values, and what readers see when a run fails."""

from __future__ import annotations

import os
import re
import threading

import pytest

from marquee.plans import ingest, release
from marquee.plans.records import records_of
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(release.catalogue_release(spark, base), release.CATALOGUE_RELEASE_SQL, base)


def test_readers_keep_the_last_whole_release(spark, data_dir, tmp_path, monkeypatch):
    base, root = os.path.join(data_dir, "odd"), str(tmp_path)
    assert release.newest_release(spark, root) is None
    with pytest.raises(ValueError):
        release.read_release(spark, root, "chart")
    first = release.publish(spark, base, root)
    chart = release.read_release(spark, root, "chart").collect()

    def fail(*_, **__):
        raise RuntimeError("stopped while ranking")

    with monkeypatch.context() as patch:
        patch.setattr(release, "weighted_rank", fail)
        with pytest.raises(RuntimeError):
            release.publish(spark, base, root)
    assert release.newest_release(spark, root) == first
    second = release.publish(spark, base, root)
    assert release.newest_release(spark, root) == second != first
    assert sorted(release.read_release(spark, root, "chart").collect()) == sorted(chart)
    assert release.read_release(spark, root, "titles").count() > 0


def test_tables_do_not_wait_for_each_other(spark, data_dir, tmp_path, monkeypatch):
    # Nobody passes before all tables are there.
    together = threading.Barrier(len(ingest.INGEST_TABLES), timeout=60)
    monkeypatch.setattr(ingest, "check_schema", lambda *_: together.wait())
    assert ingest.catalogue_ingest(spark, os.path.join(data_dir, "odd"), str(tmp_path)).count() == len(ingest.INGEST_TABLES)


def test_repeated_names_and_credits_are_listed_once_without_extra_shuffles(spark):
    titles = spark.createDataFrame([("t1", "movie", "A", 1990, "Drama"), ("t2", "movie", "B", None, None)],
                                   "title_id string, type string, primary_title string, premiered long, genres string")
    akas = spark.createDataFrame([("t1", "b"), ("t1", "a"), ("t1", "b"), ("t1", None), (None, "c")], "title_id string, title string")
    ratings = spark.createDataFrame([("t1", 7.5, 10)], "title_id string, rating double, votes long")
    people = spark.createDataFrame([("p1", "Ann"), ("p2", "Bob")], "person_id string, name string")
    crew = spark.createDataFrame([("t1", "p2", "actor"), ("t1", "p1", "writer"), ("t1", "p2", "actor"), ("t1", "p1", "actor"),
                                  ("t1", "p9", "actor"), ("t1", None, "actor"), ("t1", None, "actor"), (None, "p1", "actor")],
                                 "title_id string, person_id string, category string")
    records = records_of(titles, akas, ratings, people, crew)
    got = {r.title_id: (r.names, [tuple(c) for c in r.credits]) for r in records.collect()}
    assert got == {"t1": (["a", "b"], [(None, None, "actor"), ("p1", "Ann", "actor"), ("p1", "Ann", "writer"), ("p2", "Bob", "actor"),
                                       ("p9", None, "actor")]), "t2": ([], [])}
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", records._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("," in key for key in keys)
