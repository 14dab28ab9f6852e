"""Per-group rankings and per-group profiles of titles and their ratings.

Per-group top-k lists use a rank filter directly above the window, which
Spark executes as a partial group limit before the shuffle.  Profiles are
two-level aggregates: first on (group, value) pairs, then per group, so no
window ever spans a whole group of data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import bucket_label, distinct_tokens, percentage, tokens
from marquee.operators.topk import lookup, top_k_per_group
from marquee.operators.weighted import score_candidates, weighted_mean, weighted_rank_per_group
from marquee.plans.questions import PRIOR_NUMERATOR_SQL, BAYES_SCORE_SQL, SMOOTHING_VOTES
from marquee.sources.catalogue import read_table

GROUP_LENGTH = 10


def _rated(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    titles = read_table(spark, base, "titles").select("title_id", *cols)
    return titles.join(read_table(spark, base, "ratings").select("title_id", "rating", "votes"),
                       "title_id", "inner")


def _named(spark: SparkSession, base: str, winners: DataFrame) -> DataFrame:
    """Add the winners' titles.  There are at most k winners for each type, genre or decade."""
    return lookup(winners, read_table(spark, base, "titles"), "title_id", ["primary_title"])


def top_weighted_per_type(spark: SparkSession, base: str, m: float = SMOOTHING_VOTES,
                          k: int = GROUP_LENGTH) -> DataFrame:
    """The k best titles of each type, each type shrunk towards its own prior."""
    cand = _rated(spark, base, ["type"])
    ranked = weighted_rank_per_group(cand, "type", "title_id", m, k)
    return _named(spark, base, ranked).select("type", "rank", "title_id", "primary_title", "weighted_rating")


_PER_GROUP_RANK = """
SELECT {group}, CAST(rn AS BIGINT) AS rank, title_id, primary_title, weighted_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY weighted_rating DESC, title_id) AS rn
  FROM scored) WHERE rn <= 10
"""

TOP_WEIGHTED_PER_TYPE_SQL = f"""
WITH cand AS (SELECT t.title_id, t.type, t.primary_title, r.rating, r.votes
              FROM titles t JOIN ratings r USING (title_id) WHERE t.type IS NOT NULL),
     p AS (SELECT type, {PRIOR_NUMERATOR_SQL} / CAST(sum(votes) AS DOUBLE) AS prior
           FROM cand GROUP BY type HAVING sum(votes) > 0),
     scored AS (SELECT cand.*, {BAYES_SCORE_SQL} AS weighted_rating FROM cand JOIN p USING (type))
{_PER_GROUP_RANK.format(group="type")}
"""


def _scored_movies(spark: SparkSession, base: str, cols: list[str], m: float) -> DataFrame:
    cand = _rated(spark, base, ["type", *cols]).where(F.col("type") == F.lit("movie"))
    prior = cand.agg(weighted_mean("rating", "votes")).scalar()
    return score_candidates(cand, prior, m)


def _order() -> list[Column]:
    return [F.col("weighted_rating").desc(), F.col("title_id").asc()]

_MOVIES_SCORED = f"""
WITH cand AS (SELECT t.title_id, t.primary_title, t.genres, t.premiered, r.rating, r.votes
              FROM titles t JOIN ratings r USING (title_id) WHERE t.type = 'movie'),
     p AS (SELECT {PRIOR_NUMERATOR_SQL} / CAST(sum(votes) AS DOUBLE) AS prior FROM cand),
     movies AS (SELECT cand.*, {BAYES_SCORE_SQL} AS weighted_rating FROM cand, p)"""


def top_weighted_per_genre(spark: SparkSession, base: str, m: float = SMOOTHING_VOTES,
                           k: int = GROUP_LENGTH) -> DataFrame:
    """The k best movies of each genre under the one global movie prior."""
    scored = _scored_movies(spark, base, ["genres"], m)
    per_genre = scored.select("title_id", "weighted_rating",
                              F.explode(distinct_tokens("genres")).alias("genre"))
    ranked = top_k_per_group(per_genre, ["genre"], _order(), k)
    return _named(spark, base, ranked).select("genre", "rank", "title_id", "primary_title", "weighted_rating")


TOP_WEIGHTED_PER_GENRE_SQL = _MOVIES_SCORED + r""",
     scored AS (SELECT DISTINCT title_id, primary_title, weighted_rating, g AS genre FROM (
                  SELECT *, unnest(string_split(genres, ',')) AS g FROM movies WHERE genres IS NOT NULL)
                WHERE g <> '' AND g <> '\N')
""" + _PER_GROUP_RANK.format(group="genre")


def top_weighted_per_decade(spark: SparkSession, base: str, m: float = SMOOTHING_VOTES,
                            k: int = GROUP_LENGTH) -> DataFrame:
    """The k best movies of each decade of premiere under the one global movie prior."""
    scored = _scored_movies(spark, base, ["premiered"], m).where(F.col("premiered").isNotNull())
    per_decade = scored.withColumn("decade", bucket_label("premiered"))
    ranked = top_k_per_group(per_decade, ["decade"], _order(), k)
    return _named(spark, base, ranked).select("decade", "rank", "title_id", "primary_title", "weighted_rating")


TOP_WEIGHTED_PER_DECADE_SQL = _MOVIES_SCORED + """,
     scored AS (SELECT *, CAST(CAST(floor(premiered / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade
                FROM movies WHERE premiered IS NOT NULL)
""" + _PER_GROUP_RANK.format(group="decade")


def type_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per type: counts, longest runtime and its ties, rating coverage and mean."""
    titles = read_table(spark, base, "titles").select("title_id", "type", "runtime_minutes")
    ratings = read_table(spark, base, "ratings").select("title_id", "rating", "votes")
    rated = titles.join(ratings, "title_id", "left")
    per_runtime = rated.groupBy("type", "runtime_minutes").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("rating").alias("_rated"),
        F.sum("votes").alias("_votes"),
        F.sum(F.col("rating").cast("decimal(12,6)") * F.col("votes").cast("decimal(18,0)")).alias("_num"))
    rt = F.col("runtime_minutes")
    known = rt.isNotNull()
    profile = per_runtime.groupBy("type").agg(
        F.sum("_n").cast("bigint").alias("title_count"),
        F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).cast("bigint").alias("runtime_known"),
        F.max(rt).alias("max_runtime"),
        F.coalesce(F.max_by(F.when(known, F.col("_n")), F.when(known, rt)), F.lit(0))
        .cast("bigint").alias("longest_count"),
        F.sum("_rated").cast("bigint").alias("rated_count"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.sum("_num").alias("_num"))
    return profile.select(
        "type", "title_count", "runtime_known", "max_runtime", "longest_count", "rated_count",
        "total_votes",
        F.try_divide(F.col("_num").cast("double"), F.col("total_votes").cast("double"))
        .alias("weighted_rating"))


TYPE_PROFILE_SQL = """
WITH r AS (SELECT t.type, t.runtime_minutes, x.rating, x.votes
           FROM titles t LEFT JOIN ratings x USING (title_id)),
     m AS (SELECT type, max(runtime_minutes) AS max_runtime FROM titles GROUP BY type)
SELECT r.type, count(*) AS title_count, count(r.runtime_minutes) AS runtime_known,
       max(m.max_runtime) AS max_runtime,
       count(*) FILTER (WHERE r.runtime_minutes = m.max_runtime) AS longest_count,
       count(r.rating) AS rated_count, CAST(coalesce(sum(r.votes), 0) AS BIGINT) AS total_votes,
       CAST(sum(CAST(r.rating AS DECIMAL(12, 6)) * CAST(r.votes AS DECIMAL(18, 0))) AS DOUBLE)
         / CAST(nullif(sum(r.votes), 0) AS DOUBLE) AS weighted_rating
FROM r JOIN m ON r.type IS NOT DISTINCT FROM m.type GROUP BY r.type
"""


def decade_type_counts(spark: SparkSession, base: str, width: int = 10) -> DataFrame:
    """Titles per (decade, type) and each type's share of its decade."""
    titles = read_table(spark, base, "titles").where(F.col("premiered").isNotNull())
    counts = titles.groupBy(bucket_label("premiered", width).alias("decade"), "type").agg(
        F.count(F.lit(1)).alias("num_titles"))
    decade_total = F.sum("num_titles").over(Window.partitionBy("decade"))
    return (counts.withColumn("share", percentage("num_titles", decade_total))
            .orderBy(F.col("decade").asc(), F.col("type").asc_nulls_first()))


DECADE_TYPE_COUNTS_SQL = """
WITH c AS (SELECT CAST(CAST(floor(premiered / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
                  type, count(*) AS num_titles
           FROM titles WHERE premiered IS NOT NULL GROUP BY 1, 2)
SELECT decade, type, num_titles,
       CAST(round(CAST(CAST(num_titles AS DOUBLE) / sum(num_titles) OVER (PARTITION BY decade) * 100.0
                       AS DECIMAL(38, 10)), 4) AS DOUBLE) AS share
FROM c ORDER BY decade, type NULLS FIRST
"""


def genre_decade_counts(spark: SparkSession, base: str, width: int = 10) -> DataFrame:
    """Genre occurrences per decade of premiere (marker and empty tokens dropped)."""
    titles = read_table(spark, base, "titles").where(F.col("premiered").isNotNull())
    exploded = titles.select(bucket_label("premiered", width).alias("decade"),
                             F.explode(tokens("genres", ",", "\\N")).alias("genre"))
    return (exploded.groupBy("genre", "decade").agg(F.count(F.lit(1)).alias("genre_count"))
            .orderBy(F.col("decade").asc(), F.col("genre_count").desc(), F.col("genre").asc()))


GENRE_DECADE_COUNTS_SQL = r"""
SELECT genre, decade, count(*) AS genre_count FROM (
  SELECT CAST(CAST(floor(premiered / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
         unnest(string_split(genres, ',')) AS genre
  FROM titles WHERE premiered IS NOT NULL AND genres IS NOT NULL)
WHERE genre <> '' AND genre <> '\N' GROUP BY genre, decade ORDER BY decade, genre_count DESC, genre
"""


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: titles, rated titles, votes and the vote-weighted mean rating.

    Titles are joined to their ratings before the genres are exploded, so the
    join shuffles one row per title rather than one per genre token.
    """
    titles = read_table(spark, base, "titles").select("title_id", "genres")
    ratings = read_table(spark, base, "ratings").select("title_id", "rating", "votes")
    per_genre = titles.join(ratings, "title_id", "left").select(
        F.explode(distinct_tokens("genres")).alias("genre"), "rating", "votes")
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("rating").alias("rated_titles"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        weighted_mean("rating", "votes").alias("weighted_rating"))


GENRE_RATING_SUMMARY_SQL = r"""
WITH g AS (SELECT DISTINCT title_id, genre FROM (
             SELECT title_id, unnest(string_split(genres, ',')) AS genre FROM titles
             WHERE genres IS NOT NULL) WHERE genre <> '' AND genre <> '\N')
SELECT g.genre, count(*) AS titles, count(r.rating) AS rated_titles,
       CAST(coalesce(sum(r.votes), 0) AS BIGINT) AS total_votes,
       CAST(sum(CAST(r.rating AS DECIMAL(12, 6)) * CAST(r.votes AS DECIMAL(18, 0))) AS DOUBLE)
         / CAST(nullif(sum(r.votes), 0) AS DOUBLE) AS weighted_rating
FROM g LEFT JOIN ratings r USING (title_id) GROUP BY g.genre
"""
