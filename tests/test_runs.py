"""Answer-set runs, the judge, the comparison building blocks and ingest."""

from __future__ import annotations

import os

import pytest

from marquee.plans import ingest, records, runs
from tests.helpers import assert_same, duck

CASES = [
    (runs.table_diff, runs.TABLE_DIFF_SQL),
    (runs.ordered_diff, runs.ORDERED_DIFF_SQL),
    (runs.diff_preview, runs.DIFF_PREVIEW_SQL),
    (runs.results_export, runs.RESULTS_EXPORT_SQL),
    (ingest.catalogue_ingest, ingest.CATALOGUE_INGEST_SQL),
    (records.catalogue_records, records.CATALOGUE_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, fn, sql):
    base = os.path.join(data_dir, folder)
    assert_same(fn(spark, base), sql, base)


def test_answer_set_writes_every_case_in_order(spark, data_dir, tmp_path):
    from marquee.plans import questions as q
    base = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "answers")
    counts = {r["case_no"]: r["row_count"] for r in runs.answer_set_run(spark, base, out).collect()}
    assert sorted(counts) == list(range(1, 11))
    text = []
    for name in sorted(os.listdir(f"{out}/case_07")):
        if name.startswith("part-"):
            with open(f"{out}/case_07/{name}", encoding="utf-8") as fh:
                text += fh.read().splitlines()
    assert len(text) == counts[7] == 250
    want = [f"{t}|{r!r}" for t, r in duck(q.TOP_MOVIES_WEIGHTED_SQL, base)]
    assert [line.rsplit("|", 1)[0] for line in text] == [w.rsplit("|", 1)[0] for w in want]
    assert [float(line.rsplit("|", 1)[1]) for line in text] == [float(w.rsplit("|", 1)[1]) for w in want]


def test_judge_finds_the_known_disagreements(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "judge")
    verdicts = {r["case_no"]: r for r in runs.answer_judge(spark, base, out).collect()}
    assert sorted(verdicts) == list(range(1, 11))
    assert verdicts[1]["passed"] and verdicts[4]["passed"] and verdicts[5]["passed"]
    assert not verdicts[2]["passed"] and not verdicts[7]["passed"]
    assert verdicts[7]["first_mismatch"] is not None
    totals = spark.read.parquet(f"{out}/totals").first()
    assert totals["total"] == 10
    assert totals["passed"] + totals["failed"] == 10
    assert totals["passed"] == sum(1 for v in verdicts.values() if v["passed"])
    previews = spark.read.parquet(f"{out}/previews")
    failed = {n for n, v in verdicts.items() if not v["passed"]}
    assert {r[0] for r in previews.select("case_no").distinct().collect()} == failed
    assert previews.where("position > 30").count() == 0
    differences = spark.read.parquet(f"{out}/differences")
    first = {r[0]: r[1] for r in differences.groupBy("case_no").agg({"position": "min"}).collect()}
    assert first == {n: verdicts[n]["first_mismatch"] for n in failed}
    seven = differences.where("case_no = 7 AND position = 1").first()
    assert seven["expected_row"] is not None and seven["actual_row"] is not None
    preview_rows = previews.count()
    runs.answer_judge(spark, base, out)
    assert spark.read.parquet(f"{out}/previews").count() == preview_rows


def test_judge_counts_a_failing_query_as_failed(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")

    def broken(spark_, base_):
        return spark_.read.parquet(os.path.join(base_, "no_such_table.parquet"))

    cases = ((1, runs.AUTHORITATIVE[0][1]), (2, broken))
    got = runs.judge(spark, base, str(tmp_path / "j"), cases, ((1, runs.VARIANT[0][1]), (2, broken)))
    rows = {r["case_no"]: r["passed"] for r in got.collect()}
    assert rows == {1: True, 2: False}


def test_report_shows_differences_and_errors(spark, tmp_path):
    def table(*rows):
        return lambda spark_, base_: spark_.createDataFrame(rows, "name string, score double").coalesce(1)

    def broken(spark_, base_):
        return spark_.read.parquet(f"{tmp_path}/no_such_table")

    # Made-up answers: case 1 agrees but for white space, case 2 differs once and lacks a row, case 3 fails.
    expected = ((1, table(("a  b", 1.5))), (2, table(("x  y", 1.0), (" ", None), ("z", None), ("w", 2.0))), (3, broken))
    actual = ((1, table(("a b ", 1.5))), (2, table(("x y", 1.0), ("z", 0.1234567))), (3, table(("q", 1.0))))
    got = runs.report_failed_cases(spark, "", str(tmp_path / "report"), expected, actual)
    rows = {(r["case_no"], r["position"]): r for r in got.collect()}
    assert sorted(rows) == [(2, 1), (2, 2), (2, 3), (3, 0)]
    assert tuple(rows[2, 1])[2:] == ("x  y|1.000000", "x y|1.000000", True, False, None)
    assert tuple(rows[2, 2])[2:] == ("z|", "z|0.123457", True, True, None)
    assert tuple(rows[2, 3])[2:] == ("w|2.000000", None, True, True, None)
    assert tuple(rows[3, 0])[2:6] == (None, None, False, True) and "no_such_table" in rows[3, 0]["error"]


def test_report_agrees_with_the_judge(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    verdicts = {r["case_no"]: r["first_mismatch"] for r in runs.answer_judge(spark, base).collect() if not r["passed"]}
    report = runs.judge_report_tables(spark, base).where("differs").groupBy("case_no").agg({"position": "min"})
    assert {r[0]: r[1] for r in report.collect()} == verdicts


def test_normalized_lines_are_stable(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    once = runs.result_text_normalize(spark, base, str(tmp_path / "a"))
    rows = sorted(tuple(r) for r in once.collect())
    twice = sorted(tuple(r) for r in runs.normalize_lines(once).collect())
    assert rows == twice
    per_case = {}
    for case_no, line_no, line in rows:
        per_case.setdefault(case_no, []).append(line_no)
        assert line == line.rstrip() and "  " not in line
    for nums in per_case.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_ingest_rejects_a_changed_schema(spark, tmp_path):
    # Made-up ratings table whose votes column is text instead of an integer.
    folder = tmp_path / "bad"
    spark.createDataFrame([("tt1", 7.5, "12")], "title_id string, rating double, votes string") \
        .write.parquet(str(folder / "ratings.parquet"))
    with pytest.raises(ingest.SchemaMismatch):
        ingest.check_schema(spark, str(folder), "ratings")


@pytest.mark.parametrize("odd_part", ["title_id string, rating double, votes bigint, source string",
                                      "title_id string, rating double, votes string", "title_id string, rating double"])
def test_ingest_checks_every_part_file(spark, tmp_path, odd_part):
    # Made-up ratings table in two parts, of which the second has a column too many, too few or of another type.
    path = str(tmp_path / "ratings.parquet")
    spark.createDataFrame([("tt1", 7.5, 12)], "title_id string, rating double, votes bigint").write.parquet(path)
    spark.createDataFrame([("tt2", 8.0, None)], "title_id string, rating double, votes bigint").write.mode("append").parquet(path)
    ingest.check_schema(spark, str(tmp_path), "ratings")
    spark.createDataFrame([], odd_part).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.check_schema(spark, str(tmp_path), "ratings")


@pytest.mark.parametrize("fn,sql", [(runs.answer_set_run, runs.ANSWER_SET_RUN_SQL),
                                    (runs.variant_set_run, runs.VARIANT_SET_RUN_SQL)],
                         ids=["answer_set_run", "variant_set_run"])
def test_row_counts_match_sql(spark, data_dir, fn, sql):
    base = os.path.join(data_dir, "odd")
    assert_same(fn(spark, base), sql, base)


def test_aligned_answers_report_a_missing_row_once(spark, data_dir):
    rows = [("a", 1.0), ("b  c", -0.0), (None, 2.0), (" ", None), ("d", 3.0), ("d", 3.0)]
    left = spark.createDataFrame(rows, "name string, score double").coalesce(1)
    right = spark.createDataFrame([("b c ", 0.0), (None, 2.0), ("d", 3.0), ("x", 4.0)], "title string, value double").coalesce(1)
    got = {tuple(r) for r in runs.aligned_diff(spark, "", left, right).collect()}
    assert got == {(1, "expected_only", 1, "a|1.000000"), (1, "expected_only", 5, "d|3.000000"), (1, "actual_only", 4, "x|4.000000")}
    base = os.path.join(data_dir, "sf0.001")
    failed = {r.case_no for r in runs.answer_judge(spark, base).collect() if not r.passed}
    assert {r.case_no for r in runs.aligned_diff(spark, base).select("case_no").distinct().collect()} == failed
