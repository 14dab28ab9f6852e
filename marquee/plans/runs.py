"""Running the ten questions in both forms, exporting them, and judging the pair.

``answer_set_run`` and ``variant_set_run`` run the ten authoritative and the
ten variant answers and write each result as headerless pipe-separated text.
``answer_judge`` compares the two sets case by case, position by position,
writes a report (verdicts, previews and differing positions of failed cases,
and totals) and returns one verdict per case.  The single-pair comparisons
(``table_diff``, ``ordered_diff``, ``diff_preview``) and ``results_export``
are the building blocks, each runnable on its default pair.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import normalize_space
from marquee.operators.numbering import index_rows
from marquee.operators.reconcile import (
    aligned_diff as align_lines,
    diff_preview as preview_of,
    number_sides,
    numbered_differences,
    numbered_preview,
    numbered_report,
    numbered_verdict,
    ordered_diff as positions_of,
    reconcile_summary as summarize,
    table_diff as bag_diff,
)
from marquee.plans import questions as q
from marquee.session import new_work_dir
from marquee.sources.text_sink import delimited_lines, format_value, write_lines

Query = Callable[[SparkSession, str], DataFrame]

# The ten authoritative answers, by case number.
AUTHORITATIVE: tuple[tuple[int, Query], ...] = (
    (1, q.title_types), (2, q.longest_titles_per_type), (3, q.titles_per_type),
    (4, q.titles_per_decade), (5, q.decade_share), (6, q.most_translated_titles),
    (7, q.top_movies_weighted), (8, q.co_cast_count), (9, q.shared_movies_per_credit),
    (10, q.genre_counts),
)
# The ten variant answers to the same questions.
VARIANT: tuple[tuple[int, Query], ...] = (
    (1, q.title_types), (2, q.longest_title_per_type_single), (3, q.id_counts_per_type),
    (4, q.titles_per_decade), (5, q.decade_share), (6, q.most_translated_titles_keep_orphans),
    (7, q.top_titles_weighted_global), (8, q.co_cast_count_single_anchor),
    (9, q.shared_movies_distinct), (10, q.genre_counts_drop_marker),
)
PREVIEW_ROWS = 30
# Cases run as concurrent Spark jobs from this many driver threads; each case is independent.
CASE_WORKERS = 4


def _each_case(work: Callable, cases, workers: int = CASE_WORKERS) -> list:
    """Run ``work`` on every case in its own driver thread; results in case order.

    Independent cases are submitted as concurrent Spark jobs so that small
    cases do not leave the cluster idle.  An exception in any case is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(work, cases))


def run_answer_set(spark: SparkSession, base: str, cases: tuple[tuple[int, Query], ...],
                   out_dir: str) -> DataFrame:
    """Write every case as text (``<out>/case_NN``) and as numbered lines (``<out>/lines``).

    Returns ``(case_no, row_count)``, counted from the written lines.  A case
    whose query fails raises, failing the run.
    """
    def write_case(case: tuple[int, Query]) -> None:
        case_no, fn = case
        lines = delimited_lines(fn(spark, base))
        write_lines(lines, f"{out_dir}/case_{case_no:02d}")
        (lines.select(F.lit(case_no).cast("bigint").alias("case_no"), "line_no", "line")
         .write.mode("overwrite").parquet(f"{out_dir}/lines/case_no={case_no}"))

    _each_case(write_case, cases)
    written = spark.read.parquet(f"{out_dir}/lines")
    counts = written.groupBy(F.col("case_no").cast("bigint").alias("case_no")).agg(
        F.count(F.lit(1)).alias("row_count"))
    every = spark.createDataFrame([(n,) for n, _ in cases], "case_no bigint")
    return (every.join(counts, "case_no", "left")
            .select("case_no", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("case_no"))


def answer_set_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the ten authoritative answers and write each result as pipe-separated text."""
    return run_answer_set(spark, base, AUTHORITATIVE, out_dir or new_work_dir(spark, "answers"))


def variant_set_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the ten variant answers and write each result as pipe-separated text."""
    return run_answer_set(spark, base, VARIANT, out_dir or new_work_dir(spark, "variants"))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """White-space-normalised lines, blank ones dropped, renumbered 1.. within each case.

    Positions come from a distributed numbering over (case_no, line_no);
    each case's offset is taken from a one-row-per-case table.
    """
    kept = (lines.select("case_no", "line_no", normalize_space("line").alias("line"))
            .where(F.col("line") != F.lit("")))
    numbered = index_rows(kept, [F.col("case_no").asc(), F.col("line_no").asc()], "_pos")
    starts = numbered.groupBy("case_no").agg(F.min("_pos").alias("_start"))
    return (numbered.join(F.broadcast(starts), "case_no")
            .select(F.col("case_no").cast("bigint").alias("case_no"), (F.col("_pos") - F.col("_start") + 1).alias("line_no"), "line"))


def result_text_normalize(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Lines written by the authoritative run, normalised for white-space-blind comparison."""
    out = out_dir or new_work_dir(spark, "answers")
    run_answer_set(spark, base, AUTHORITATIVE, out)
    return normalize_lines(spark.read.parquet(f"{out}/lines"))


_VERDICT_SCHEMA = T.StructType([
    T.StructField("case_no", T.LongType()), T.StructField("passed", T.BooleanType()),
    T.StructField("expected_rows", T.LongType()), T.StructField("actual_rows", T.LongType()),
    T.StructField("first_mismatch", T.LongType())])


_PREVIEW_SCHEMA = "case_no bigint, side string, position bigint, row string"
_DIFFERENCE_SCHEMA = "case_no bigint, position bigint, expected_row string, actual_row string"


def _as_json(df: DataFrame, prefix: str) -> Column:
    """One side of a differing position as JSON; NULL when that side has no row there."""
    cols = [c for c in df.columns if c.startswith(prefix)]
    present = F.col(f"{prefix}present")
    return F.when(present, F.to_json(F.struct(*[F.col(c) for c in cols if c != f"{prefix}present"])))


def judge(spark: SparkSession, base: str, out_dir: str,
          expected_cases: tuple[tuple[int, Query], ...] = AUTHORITATIVE,
          actual_cases: tuple[tuple[int, Query], ...] = VARIANT) -> DataFrame:
    """Compare two answer sets case by case and write the report below ``out_dir``.

    The report holds ``verdicts`` (one row per case), ``totals``, ``previews``
    (the first rows of each side of every failed case, values as JSON) and
    ``differences`` (every differing position of every failed case).  A case
    whose query raises is failed.  Each run replaces all four tables.
    """
    actual_by_case = dict(actual_cases)

    def judge_case(case: tuple[int, Query]):
        case_no, expected_fn = case
        try:
            expected = expected_fn(spark, base)
            actual = actual_by_case[case_no](spark, base)
            e, a = number_sides(expected, actual)
            row = numbered_verdict(e, a).first()
            passed = bool(row["passed"])
            verdict = (case_no, passed, row["expected_rows"], row["actual_rows"], row["first_mismatch"])
        except Exception:
            return (case_no, False, None, None, None), None, None
        if passed:
            return verdict, None, None
        names = [f"c{i}" for i in range(len(expected.columns))]
        preview = numbered_preview(e, a, names, PREVIEW_ROWS).select(
            F.lit(case_no).cast("bigint").alias("case_no"), "side", "position",
            F.to_json(F.struct(*names)).alias("row"))
        diff = numbered_differences(e, a, [f"e_{c}" for c in names],
                                    [f"a_c{i}" for i in range(len(actual.columns))],
                                    ("e_present", "a_present"))
        diff = diff.select(F.lit(case_no).cast("bigint").alias("case_no"), "position",
                           _as_json(diff, "e_").alias("expected_row"),
                           _as_json(diff, "a_").alias("actual_row"))
        return verdict, preview, diff

    outcomes = _each_case(judge_case, expected_cases)
    verdicts = [v for v, _, _ in outcomes]
    previews = [p for _, p, _ in outcomes if p is not None]
    differences = [d for _, _, d in outcomes if d is not None]
    for name, parts, schema in (("previews", previews, _PREVIEW_SCHEMA),
                                ("differences", differences, _DIFFERENCE_SCHEMA)):
        table = reduce(lambda x, y: x.unionByName(y), parts) if parts else spark.createDataFrame([], schema)
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    spark.createDataFrame(verdicts, _VERDICT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir}/verdicts")
    result = spark.read.parquet(f"{out_dir}/verdicts")
    summarize(result).write.mode("overwrite").parquet(f"{out_dir}/totals")
    return result.orderBy("case_no")


def answer_judge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Judge the variant answers against the authoritative ones; one verdict per case."""
    return judge(spark, base, out_dir or new_work_dir(spark, "judge"))


def _report_line(df: DataFrame) -> Column:
    """A row's values joined by ``|``, doubles with six decimals, NULL as empty text."""
    values = [(F.col(f.name), F.format_string("%.6f", F.col(f.name)) if isinstance(f.dataType, T.DoubleType)
               else format_value(F.col(f.name), f.dataType)) for f in df.schema.fields]
    return F.concat_ws("|", *[F.when(c.isNull(), F.lit("")).otherwise(text) for c, text in values])


def report_failed_cases(spark: SparkSession, base: str, out_dir: str,
                        expected_cases: tuple[tuple[int, Query], ...] = AUTHORITATIVE,
                        actual_cases: tuple[tuple[int, Query], ...] = VARIANT) -> DataFrame:
    """Both sides of every failed case, position by position, or the error that stopped it.

    Each case is written to its own folder below ``<out_dir>/cases``.  A case whose query fails
    gives one row at position 0 with the error's text, and the others still run.
    """
    actual_by_case = dict(actual_cases)

    def report_case(case: tuple[int, Query]) -> tuple[int, str] | None:
        case_no, expected_fn = case
        try:
            rows = numbered_report(expected_fn(spark, base), actual_by_case[case_no](spark, base),
                                   _report_line, PREVIEW_ROWS)
            rows.write.mode("overwrite").parquet(f"{out_dir}/cases/case_no={case_no}")
        except Exception as error:
            return case_no, str(error)
        return None

    errors = [e for e in _each_case(report_case, expected_cases) if e is not None]
    failed = spark.createDataFrame(errors, "case_no bigint, error string").select(
        "case_no", F.lit(0).cast("bigint").alias("position"), F.lit(None).cast("string").alias("expected_line"),
        F.lit(None).cast("string").alias("actual_line"), F.lit(False).alias("in_preview"),
        F.lit(True).alias("differs"), "error")
    stopped = {case_no for case_no, _ in errors}
    for case_no, _ in expected_cases:
        if case_no not in stopped:
            rows = spark.read.parquet(f"{out_dir}/cases/case_no={case_no}")
            if not rows.where("differs").isEmpty():
                failed = failed.unionByName(rows.select(
                    F.lit(case_no).cast("bigint").alias("case_no"), "*", F.lit(None).cast("string").alias("error")))
    return failed


def judge_report_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Why the variant answers fail: first rows of both sides, all differences, and errors."""
    return report_failed_cases(spark, base, out_dir or new_work_dir(spark, "judge_report"))


def align_cases(spark: SparkSession, base: str, expected_cases: tuple[tuple[int, Query], ...] = AUTHORITATIVE,
                actual_cases: tuple[tuple[int, Query], ...] = VARIANT) -> DataFrame:
    """The rows missing on either side of every case, once both answers are aligned; passed cases have none.

    A case whose query fails raises, failing the run.
    """
    actual_by_case = dict(actual_cases)

    def align_case(case: tuple[int, Query]) -> DataFrame:
        case_no, expected_fn = case
        rows = align_lines(expected_fn(spark, base), actual_by_case[case_no](spark, base), _report_line)
        return rows.select(F.lit(case_no).cast("bigint").alias("case_no"), "*")

    return reduce(lambda x, y: x.unionByName(y), _each_case(align_case, expected_cases))


def aligned_diff(spark: SparkSession, base: str, expected: DataFrame | None = None, actual: DataFrame | None = None) -> DataFrame:
    """Align the variant answers with the authoritative ones like a line diff, or two other ordered results as case 1."""
    if expected is None or actual is None:
        return align_cases(spark, base)
    return align_cases(spark, base, ((1, lambda *_: expected),), ((1, lambda *_: actual),))


def reconcile_summary(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Totals of the judged comparison: cases, passed and failed."""
    return summarize(answer_judge(spark, base, out_dir))


def table_diff(spark: SparkSession, base: str) -> DataFrame:
    """Bag difference between the two answers to the longest-title question."""
    return bag_diff(q.longest_titles_per_type(spark, base), q.longest_title_per_type_single(spark, base))


TABLE_DIFF_SQL = f"""
WITH e AS ({q.LONGEST_TITLES_PER_TYPE_SQL}),
     a AS ({q.LONGEST_TITLE_PER_TYPE_SINGLE_SQL}),
     net AS (SELECT type, primary_title, runtime_minutes, sum(d) AS n FROM (
               SELECT *, 1 AS d FROM e UNION ALL SELECT *, -1 AS d FROM a)
             GROUP BY type, primary_title, runtime_minutes HAVING sum(d) <> 0)
SELECT CASE WHEN n > 0 THEN 'expected_only' ELSE 'actual_only' END AS side,
       type, primary_title, runtime_minutes
FROM net, range(CAST(abs(n) AS BIGINT)) r(i)
"""


def _rounded(df: DataFrame) -> DataFrame:
    return df.select("primary_title", F.round("weighted_rating", 6).alias("weighted_rating"))


def ordered_diff(spark: SparkSession, base: str) -> DataFrame:
    """Positions where the two weighted rankings disagree (ratings rounded to 6 places)."""
    return positions_of(_rounded(q.top_movies_weighted(spark, base)),
                        _rounded(q.top_titles_weighted_global(spark, base)), None, None,
                        ["expected_title", "expected_rating"], ["actual_title", "actual_rating"])


_R6 = "CAST(round(CAST(weighted_rating AS DECIMAL(38, 12)), 6) AS DOUBLE)"

ORDERED_DIFF_SQL = f"""
WITH e AS (SELECT row_number() OVER (ORDER BY weighted_rating DESC) AS position, primary_title,
                  {_R6} AS r FROM ({q.TOP_MOVIES_WEIGHTED_SQL})),
     a AS (SELECT row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST) AS position, primary_title,
                  {_R6} AS r FROM ({q.TOP_TITLES_WEIGHTED_GLOBAL_SQL}))
SELECT CAST(coalesce(e.position, a.position) AS BIGINT) AS position,
       e.primary_title AS expected_title, e.r AS expected_rating,
       a.primary_title AS actual_title, a.r AS actual_rating
FROM e FULL JOIN a ON e.position = a.position
WHERE e.position IS NULL OR a.position IS NULL
   OR e.primary_title IS DISTINCT FROM a.primary_title OR e.r IS DISTINCT FROM a.r
"""


def diff_preview(spark: SparkSession, base: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows of each answer to the longest-title question, when they differ."""
    expected = q.longest_titles_per_type(spark, base)
    actual = q.longest_title_per_type_single(spark, base)
    return preview_of(expected, actual, bag_diff(expected, actual), n)


DIFF_PREVIEW_SQL = f"""
WITH e AS (SELECT * FROM ({q.LONGEST_TITLES_PER_TYPE_SQL})),
     a AS (SELECT * FROM ({q.LONGEST_TITLE_PER_TYPE_SINGLE_SQL})),
     d AS ({TABLE_DIFF_SQL}),
     ep AS (SELECT 'expected' AS side, row_number() OVER (ORDER BY type, primary_title) AS position, *
            FROM e),
     ap AS (SELECT 'actual' AS side, row_number() OVER (ORDER BY type NULLS FIRST) AS position, * FROM a)
SELECT side, CAST(position AS BIGINT) AS position, type, primary_title, runtime_minutes
FROM (SELECT * FROM ep UNION ALL SELECT * FROM ap)
WHERE position <= 30 AND EXISTS (SELECT 1 FROM d)
"""


def results_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the movie ranking as pipe-separated text to ``<out>/lines``; return the numbered lines."""
    out = out_dir or new_work_dir(spark, "export")
    lines = delimited_lines(q.top_movies_weighted(spark, base))
    write_lines(lines, f"{out}/lines")
    return lines


RESULTS_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC) AS BIGINT) AS line_no,
       primary_title || '|' || CAST(weighted_rating AS VARCHAR) AS line
FROM ({q.TOP_MOVIES_WEIGHTED_SQL})
"""



def _row_counts_sql(statements: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({n} AS BIGINT) AS case_no, count(*) AS row_count FROM ({sql})"
        for n, sql in enumerate(statements, start=1))


ANSWER_SET_RUN_SQL = _row_counts_sql((
    q.TITLE_TYPES_SQL, q.LONGEST_TITLES_PER_TYPE_SQL, q.TITLES_PER_TYPE_SQL,
    q.TITLES_PER_DECADE_SQL, q.DECADE_SHARE_SQL, q.MOST_TRANSLATED_TITLES_SQL,
    q.TOP_MOVIES_WEIGHTED_SQL, q.CO_CAST_COUNT_SQL, q.SHARED_MOVIES_PER_CREDIT_SQL,
    q.GENRE_COUNTS_SQL))

VARIANT_SET_RUN_SQL = _row_counts_sql((
    q.TITLE_TYPES_SQL, q.LONGEST_TITLE_PER_TYPE_SINGLE_SQL, q.ID_COUNTS_PER_TYPE_SQL,
    q.TITLES_PER_DECADE_SQL, q.DECADE_SHARE_SQL, q.MOST_TRANSLATED_TITLES_KEEP_ORPHANS_SQL,
    q.TOP_TITLES_WEIGHTED_GLOBAL_SQL, q.CO_CAST_COUNT_SINGLE_ANCHOR_SQL, q.SHARED_MOVIES_DISTINCT_SQL,
    q.GENRE_COUNTS_DROP_MARKER_SQL))
