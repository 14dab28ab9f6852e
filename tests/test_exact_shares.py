"""Shares at exact halves, rejected rows kept complete, and column types."""

from __future__ import annotations

import datetime as dt

from marquee.plans import questions, rankings, votes
from marquee.sources.catalogue import SCHEMAS


def _write(spark, base, name, rows):
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")


def test_23_of_640_rounds_away_from_zero_everywhere(spark, tmp_path):
    base = str(tmp_path)
    titles = [{"title_id": f"tt{i}", "type": "movie" if i < 23 else "short", "primary_title": "t", "is_adult": 0,
               "premiered": 1994} for i in range(640)]
    _write(spark, base, "titles", titles)
    shares = {r.type: r.share for r in rankings.decade_type_counts(spark, base).collect()}
    assert shares == {"movie": 3.5938, "short": 96.4063}
    when = dt.datetime(2019, 5, 1)
    _write(spark, base, "user_votes", [{"vote_id": i, "user_id": i, "title_id": "tt0", "score": 1 if i < 23 else 9,
                                        "voted_at": when, "received_at": when} for i in range(640)])
    assert {r.score: r.share for r in votes.score_distribution_by_type(spark, base).collect()} == {1: 3.5938, 9: 96.4063}
    other = str(tmp_path / "other")
    _write(spark, other, "titles", [t | {"premiered": 1994 if i < 23 else 2004} for i, t in enumerate(titles)])
    assert [r.percentage for r in questions.decade_share(spark, other).collect()] == [96.4063, 3.5938]


def test_rejected_rows_keep_microseconds_and_nulls(spark, data_dir, tmp_path):
    import json
    import os

    from marquee.plans.ingest import catalogue_ingest
    counts = catalogue_ingest(spark, os.path.join(data_dir, "odd"), str(tmp_path)).collect()
    assert all(r.rows_read == r.rows_kept + r.rows_rejected for r in counts)
    rows = [json.loads(r.row) for r in spark.read.parquet(f"{tmp_path}/quarantine").where("table_name = 'user_votes'").collect()]
    assert rows and all(set(row) == set(SCHEMAS["user_votes"].fieldNames()) for row in rows)
    assert any(not row["voted_at"].split(".")[1].startswith("000000") for row in rows)


def test_normalised_lines_number_cases_as_bigint(spark):
    from marquee.plans.runs import normalize_lines
    lines = spark.createDataFrame([(1, 1, "a  b ")], "case_no int, line_no long, line string")
    assert normalize_lines(lines).dtypes == [("case_no", "bigint"), ("line_no", "bigint"), ("line", "string")]
