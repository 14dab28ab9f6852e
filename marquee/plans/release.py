"""Publishing the catalogue: nine tables that readers see together or not at all.

A run writes everything into a folder of its own.  Only when all of it is there does one row go
into the list of releases, as a single file that appears at once.  Readers ask the list for the
newest release, so a failed run leaves them with the one before it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.numbering import number_small
from marquee.operators.weighted import weighted_rank
from marquee.plans.ingest import INGEST_TABLES, catalogue_ingest, valid_sql
from marquee.plans.questions import BAYES_SCORE_SQL, PRIOR_NUMERATOR_SQL
from marquee.plans.records import CATALOGUE_RECORDS_SQL, records_of
from marquee.plans.votes import RATINGS_MERGE_SQL, latest_scores, merge_ratings, ratings_of
from marquee.session import new_work_dir

_RELEASES = "number long, folder string"


def _releases(spark: SparkSession, root: str) -> DataFrame:
    """The list of all releases published below ``root``."""
    try:
        return spark.read.schema(_RELEASES).parquet(f"{root}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RELEASES)


def newest_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the release that readers should use; None before the first."""
    newest = _releases(spark, root).orderBy(F.col("number").desc(), "folder").first()
    return newest and f"{root}/{newest.folder}"


def read_release(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the newest release: ``ratings_refreshed``, ``records``, ``chart`` or a clean table by its name.

    Readers who need several tables of one release ask ``newest_release`` once and read below its folder.
    """
    folder = newest_release(spark, root)
    if folder is None:
        raise ValueError(f"nothing has been released below {root}")
    return spark.read.parquet(f"{folder}/clean/{table}" if table in INGEST_TABLES else f"{folder}/{table}")


def publish(spark: SparkSession, base: str, root: str, m: float = 25000.0, k: int = 250) -> str:
    """Build a release from the raw tables in a new folder below ``root`` and publish it; return the folder.

    Rejected rows land in ``quarantine`` with the name of their table and influence nothing else.
    """
    name = f"release-{uuid.uuid4().hex}"
    folder = f"{root}/{name}"
    catalogue_ingest(spark, base, folder)
    titles, akas, published, people, crew, votes = (spark.read.parquet(f"{folder}/clean/{table}") for table in INGEST_TABLES)

    merge_ratings(published, ratings_of(latest_scores(votes))).write.parquet(f"{folder}/ratings_refreshed")
    ratings = spark.read.parquet(f"{folder}/ratings_refreshed").select("title_id", "rating", "votes")

    def write_records() -> None:
        records_of(titles, akas, ratings, people, crew).write.parquet(f"{folder}/records")

    def write_chart() -> None:
        best = weighted_rank(titles, ratings, "title_id", F.col("type") == "movie", m, k, labels=["primary_title"])
        chart = number_small(best, [F.col("weighted_rating").desc(), F.col("title_id")], "rank")
        chart.select("rank", "title_id", "primary_title", "weighted_rating").write.parquet(f"{folder}/chart")

    with ThreadPoolExecutor(2) as pool:
        for job in [pool.submit(write_records), pool.submit(write_chart)]:
            job.result()

    number = (_releases(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, name)], _RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")
    return folder


def catalogue_release(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Publish a new release; return for each title its rating, votes, lengths of its lists and place in the chart."""
    folder = publish(spark, base, out_dir or new_work_dir(spark, "catalogue_release"))
    chart = spark.read.parquet(f"{folder}/chart").select("title_id", F.col("rank").cast("long").alias("chart_rank"))
    return spark.read.parquet(f"{folder}/records").join(chart, "title_id", "left").select(
        "title_id", "rating", "votes", *[F.size(c).cast("long").alias(c) for c in ("genres", "names", "credits")], "chart_rank")


_KEPT_SQL = ",\n".join(f"kept_{t} AS (SELECT * FROM {t} WHERE {valid_sql(t)})" for t in INGEST_TABLES)
_NAMED_SQL = ", ".join(f"{t} AS (SELECT * FROM kept_{t})" for t in INGEST_TABLES)

CATALOGUE_RELEASE_SQL = f"""
WITH {_KEPT_SQL},
refreshed AS (WITH {_NAMED_SQL} SELECT title_id, rating, votes FROM ({RATINGS_MERGE_SQL})),
records AS (WITH {_NAMED_SQL.replace("kept_ratings", "refreshed")} SELECT * FROM ({CATALOGUE_RECORDS_SQL})),
movies AS (SELECT title_id, rating, votes FROM kept_titles JOIN refreshed USING (title_id) WHERE type = 'movie'),
prior AS (SELECT {PRIOR_NUMERATOR_SQL} / CAST(sum(votes) AS DOUBLE) AS prior FROM movies),
chart AS (SELECT title_id, row_number() OVER (ORDER BY {BAYES_SCORE_SQL} DESC, title_id) AS chart_rank
          FROM movies, prior QUALIFY chart_rank <= 250)
SELECT title_id, rating, votes, len(genres) AS genres, len(names) AS names, len(credits) AS credits, chart_rank
FROM records LEFT JOIN chart USING (title_id)
"""
