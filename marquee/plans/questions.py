"""The ten catalogue questions, each in an authoritative and a variant form.

The two forms of a question differ in how they treat ties, NULL groups,
orphan ids, namesakes, repeated credits and the missing-value marker; the
comparison jobs in ``marquee.plans.runs`` show where they disagree.

Every query has a DuckDB SQL statement beside it (``*_SQL``) stating the
same result over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import MISSING_MARKER
from marquee.operators.cooccurrence import (
    co_member_count,
    match_people,
    shared_items_distinct,
    shared_items_per_credit,
    smallest_id,
)
from marquee.operators.grouping import (
    bucket_counts,
    bucket_share,
    distinct_values,
    non_null_counts,
    value_counts,
)
from marquee.operators.tokens import split_steps, token_counts
from marquee.operators.topk import group_argmax, group_max_with_ties, top_referenced
from marquee.operators.weighted import prior_stats, weighted_rank, weighted_rank_global
from marquee.sources.catalogue import read_table

# Default anchors of the person questions: (name, birth year).
FIRST_ANCHOR = ("Vela Quorin", 1951)
SECOND_ANCHOR = ("Odo Brannick", 1944)
# Smoothing weight and length of the weighted rankings.
SMOOTHING_VOTES = 25000.0
RANKING_LENGTH = 250
# Credit categories that make a person a performer.
PERFORMER_CATEGORIES = ("actor", "actress")


def title_types(spark: SparkSession, base: str) -> DataFrame:
    """Distinct title types in ascending order, NULL first."""
    return distinct_values(read_table(spark, base, "titles"), "type")


TITLE_TYPES_SQL = "SELECT DISTINCT type FROM titles ORDER BY type NULLS FIRST"


def longest_titles_per_type(spark: SparkSession, base: str) -> DataFrame:
    """Every title whose runtime equals the longest of its (non-NULL) type, ties kept."""
    titles = read_table(spark, base, "titles").select("type", "primary_title", "runtime_minutes")
    return (group_max_with_ties(titles, "type", "runtime_minutes")
            .orderBy(F.col("type").asc(), F.col("primary_title").asc()))


LONGEST_TITLES_PER_TYPE_SQL = """
SELECT t.type, t.primary_title, t.runtime_minutes
FROM titles t
JOIN (SELECT type, max(runtime_minutes) AS longest FROM titles
      WHERE type IS NOT NULL GROUP BY type) m
  ON t.type = m.type AND t.runtime_minutes = m.longest
ORDER BY t.type, t.primary_title
"""


def longest_title_per_type_single(spark: SparkSession, base: str) -> DataFrame:
    """One longest title per type (NULL type and all-NULL runtimes kept), fixed tie-break."""
    titles = read_table(spark, base, "titles").select("title_id", "type", "primary_title",
                                                      "runtime_minutes")
    best = group_argmax(titles, "type", [F.col("runtime_minutes").desc_nulls_last(),
                                         F.col("primary_title").asc(), F.col("title_id").asc()])
    return (best.select("type", "primary_title", "runtime_minutes")
            .orderBy(F.col("type").asc_nulls_first()))


LONGEST_TITLE_PER_TYPE_SINGLE_SQL = """
SELECT type, primary_title, runtime_minutes FROM (
  SELECT type, primary_title, runtime_minutes,
         row_number() OVER (PARTITION BY type
                            ORDER BY runtime_minutes DESC NULLS LAST, primary_title, title_id) AS rn
  FROM titles) WHERE rn = 1
ORDER BY type NULLS FIRST
"""


def titles_per_type(spark: SparkSession, base: str) -> DataFrame:
    """Titles of each type (NULL is a type), fewest first."""
    return value_counts(read_table(spark, base, "titles"), "type", "title_count")


TITLES_PER_TYPE_SQL = """
SELECT type, count(*) AS title_count FROM titles GROUP BY type
ORDER BY title_count, type NULLS FIRST
"""


def id_counts_per_type(spark: SparkSession, base: str, column: str = "title_id") -> DataFrame:
    """Non-NULL values of ``column`` per type, fewest first."""
    return non_null_counts(read_table(spark, base, "titles"), "type", column, "title_count")


ID_COUNTS_PER_TYPE_SQL = """
SELECT type, count(title_id) AS title_count FROM titles GROUP BY type
ORDER BY title_count, type NULLS FIRST
"""


def titles_per_decade(spark: SparkSession, base: str, width: int = 10) -> DataFrame:
    """Titles per decade of premiere, labelled like 1990s, most first."""
    return bucket_counts(read_table(spark, base, "titles"), "premiered", width, "s",
                         "decade", "num_movies")


TITLES_PER_DECADE_SQL = """
SELECT CAST(CAST(floor(premiered / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
       count(*) AS num_movies
FROM titles WHERE premiered IS NOT NULL GROUP BY 1 ORDER BY num_movies DESC, decade
"""


def decade_share(spark: SparkSession, base: str, width: int = 10, digits: int = 4) -> DataFrame:
    """Each decade's titles as a percentage of all titles (NULL years in the denominator)."""
    return bucket_share(read_table(spark, base, "titles"), "premiered", width, "s", digits,
                        "decade", "percentage")


DECADE_SHARE_SQL = """
WITH total AS (SELECT count(*) AS n FROM titles)
SELECT CAST(CAST(floor(premiered / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
       CAST(round(CAST(CAST(count(*) AS DOUBLE) / max(total.n) * 100.0 AS DECIMAL(38, 10)), 4)
            AS DOUBLE) AS percentage
FROM titles, total WHERE premiered IS NOT NULL GROUP BY 1 ORDER BY percentage DESC, decade
"""


def most_translated_titles(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k ids with most alternate names; ids unknown to titles use up a place."""
    return top_referenced(read_table(spark, base, "akas"), read_table(spark, base, "titles"),
                          "title_id", "primary_title", k, "num_translations")


MOST_TRANSLATED_TITLES_SQL = """
WITH top AS (SELECT title_id, count(*) AS num_translations FROM akas GROUP BY title_id
             ORDER BY num_translations DESC, title_id LIMIT 10)
SELECT t.primary_title, top.num_translations FROM top JOIN titles t USING (title_id)
ORDER BY top.num_translations DESC, top.title_id
"""


def most_translated_titles_keep_orphans(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """As most_translated_titles, with unknown ids kept under a NULL primary title."""
    return top_referenced(read_table(spark, base, "akas"), read_table(spark, base, "titles"),
                          "title_id", "primary_title", k, "num_translations", keep_orphans=True)


MOST_TRANSLATED_TITLES_KEEP_ORPHANS_SQL = """
WITH top AS (SELECT title_id, count(*) AS num_translations FROM akas GROUP BY title_id
             ORDER BY num_translations DESC, title_id LIMIT 10)
SELECT t.primary_title, top.num_translations FROM top LEFT JOIN titles t USING (title_id)
ORDER BY top.num_translations DESC, top.title_id
"""


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "titles").select("title_id", "type", "primary_title")


def top_movies_weighted(spark: SparkSession, base: str, m: float = SMOOTHING_VOTES,
                        k: int = RANKING_LENGTH) -> DataFrame:
    """The k best movies by Bayesian weighted rating, prior over rated movies."""
    ranked = weighted_rank(_movies(spark, base), read_table(spark, base, "ratings"), "title_id",
                           F.col("type") == F.lit("movie"), m, k, labels=["primary_title"])
    return ranked.select("primary_title", "weighted_rating")


# SQL for the exact decimal sum of rating x votes, as in ``weighted_mean``.
PRIOR_NUMERATOR_SQL = "CAST(sum(CAST(rating AS DECIMAL(12, 6)) * CAST(votes AS DECIMAL(18, 0))) AS DOUBLE)"
# SQL for the Bayesian score with m = 25000, operations in the same order as ``bayes_score``.
BAYES_SCORE_SQL = ("CAST(votes AS DOUBLE) / (CAST(votes AS DOUBLE) + 25000.0::DOUBLE) * rating"
          " + 25000.0::DOUBLE / (CAST(votes AS DOUBLE) + 25000.0::DOUBLE) * prior")

TOP_MOVIES_WEIGHTED_SQL = f"""
WITH cand AS (SELECT t.title_id, t.primary_title, r.rating, r.votes
              FROM titles t JOIN ratings r USING (title_id) WHERE t.type = 'movie'),
     p AS (SELECT {PRIOR_NUMERATOR_SQL} / CAST(sum(votes) AS DOUBLE) AS prior FROM cand)
SELECT primary_title, {BAYES_SCORE_SQL} AS weighted_rating
FROM cand, p ORDER BY weighted_rating DESC, title_id LIMIT 250
"""


def top_titles_weighted_global(spark: SparkSession, base: str, m: float = SMOOTHING_VOTES,
                               k: int = RANKING_LENGTH) -> DataFrame:
    """The k best titles of any type; prior over all ratings; unrated titles last."""
    titles = read_table(spark, base, "titles").select("title_id", "primary_title")
    ranked = weighted_rank_global(titles, read_table(spark, base, "ratings"), "title_id", m, k)
    return ranked.select("primary_title", "weighted_rating")


TOP_TITLES_WEIGHTED_GLOBAL_SQL = f"""
WITH p AS (SELECT {PRIOR_NUMERATOR_SQL} / CAST(sum(votes) AS DOUBLE) AS prior FROM ratings)
SELECT t.primary_title, {BAYES_SCORE_SQL} AS weighted_rating
FROM titles t LEFT JOIN ratings r USING (title_id), p
ORDER BY weighted_rating DESC NULLS LAST, t.title_id LIMIT 250
"""


def movie_rating_prior(spark: SparkSession, base: str, scope: str = "movie") -> DataFrame:
    """The vote-weighted mean rating that the weighted rankings shrink towards.

    ``scope='movie'`` uses rated titles of type movie; ``'all'`` every ratings row.
    """
    ratings = read_table(spark, base, "ratings")
    if scope == "all":
        rated = ratings
    elif scope == "movie":
        rated = ratings.join(_movies(spark, base).where(F.col("type") == "movie").select("title_id"),
                             "title_id", "left_semi")
    else:
        raise ValueError(f"scope must be 'movie' or 'all', not {scope!r}")
    return prior_stats(rated)


MOVIE_RATING_PRIOR_SQL = f"""
SELECT {PRIOR_NUMERATOR_SQL} / CAST(nullif(sum(votes), 0) AS DOUBLE) AS prior,
       count(*) AS rated_titles, CAST(coalesce(sum(votes), 0) AS BIGINT) AS total_votes
FROM ratings WHERE title_id IN (SELECT title_id FROM titles WHERE type = 'movie')
"""


def co_cast_count(spark: SparkSession, base: str,
                  anchor: tuple[str, int] = FIRST_ANCHOR) -> DataFrame:
    """Distinct performers on any title of the anchor, all namesakes being anchors."""
    anchors = match_people(read_table(spark, base, "people"), *anchor)
    crew = read_table(spark, base, "crew")
    return co_member_count(crew, anchors, "title_id", "person_id",
                           F.col("category").isin(*PERFORMER_CATEGORIES))


def anchor_sql(anchor: tuple[str, int]) -> str:
    """SQL selecting the ids of every person matching an anchor exactly."""
    name = anchor[0].replace("'", "''")
    return f"SELECT person_id FROM people WHERE name = '{name}' AND born = {int(anchor[1])}"


CO_CAST_COUNT_SQL = f"""
SELECT count(DISTINCT person_id) AS num_people FROM crew
WHERE category IN ('actor', 'actress')
  AND title_id IN (SELECT title_id FROM crew WHERE person_id IN ({anchor_sql(FIRST_ANCHOR)}))
"""


def co_cast_count_single_anchor(spark: SparkSession, base: str,
                                anchor: tuple[str, int] = FIRST_ANCHOR) -> DataFrame:
    """As co_cast_count, the anchor being only the smallest matching person id."""
    anchors = smallest_id(match_people(read_table(spark, base, "people"), *anchor))
    crew = read_table(spark, base, "crew")
    return co_member_count(crew, anchors, "title_id", "person_id",
                           F.col("category").isin(*PERFORMER_CATEGORIES))


CO_CAST_COUNT_SINGLE_ANCHOR_SQL = f"""
SELECT count(DISTINCT person_id) AS num_people FROM crew
WHERE category IN ('actor', 'actress')
  AND title_id IN (SELECT title_id FROM crew
                   WHERE person_id = (SELECT min(person_id) FROM ({anchor_sql(FIRST_ANCHOR)})))
"""


def shared_movies_per_credit(spark: SparkSession, base: str,
                             first: tuple[str, int] = FIRST_ANCHOR,
                             second: tuple[str, int] = SECOND_ANCHOR) -> DataFrame:
    """Movies crediting both anchors, one row per credit of the second one."""
    people = read_table(spark, base, "people")
    return shared_items_per_credit(read_table(spark, base, "crew"), _movies(spark, base),
                                   match_people(people, *first), match_people(people, *second),
                                   "title_id", "person_id", "primary_title",
                                   F.col("type") == F.lit("movie"))


SHARED_MOVIES_PER_CREDIT_SQL = f"""
SELECT t.primary_title FROM crew c JOIN titles t ON t.title_id = c.title_id
WHERE t.type = 'movie'
  AND c.person_id IN ({anchor_sql(SECOND_ANCHOR)})
  AND c.title_id IN (SELECT title_id FROM crew WHERE person_id IN ({anchor_sql(FIRST_ANCHOR)}))
ORDER BY t.primary_title
"""


def shared_movies_distinct(spark: SparkSession, base: str,
                           first: tuple[str, int] = FIRST_ANCHOR,
                           second: tuple[str, int] = SECOND_ANCHOR) -> DataFrame:
    """Each movie crediting both anchors (smallest matching ids), once."""
    people = read_table(spark, base, "people")
    return shared_items_distinct(read_table(spark, base, "crew"), _movies(spark, base),
                                 smallest_id(match_people(people, *first)),
                                 smallest_id(match_people(people, *second)),
                                 "title_id", "person_id", "primary_title",
                                 F.col("type") == F.lit("movie"))


SHARED_MOVIES_DISTINCT_SQL = f"""
SELECT primary_title FROM titles
WHERE type = 'movie'
  AND title_id IN (SELECT title_id FROM crew WHERE person_id =
                   (SELECT min(person_id) FROM ({anchor_sql(FIRST_ANCHOR)})))
  AND title_id IN (SELECT title_id FROM crew WHERE person_id =
                   (SELECT min(person_id) FROM ({anchor_sql(SECOND_ANCHOR)})))
ORDER BY primary_title
"""


def genre_counts(spark: SparkSession, base: str, sep: str = ",",
                 marker: str = MISSING_MARKER) -> DataFrame:
    """Occurrences of each genre, skipping cells that are exactly the marker."""
    return token_counts(read_table(spark, base, "titles"), "genres", sep, marker, False,
                        "genre", "genre_count")


GENRE_COUNTS_SQL = r"""
SELECT genre, count(*) AS genre_count FROM (
  SELECT unnest(string_split(genres, ',')) AS genre FROM titles
  WHERE genres IS NOT NULL AND genres <> '\N')
WHERE genre <> '' GROUP BY genre ORDER BY genre_count DESC, genre
"""


def genre_counts_drop_marker(spark: SparkSession, base: str, sep: str = ",",
                             marker: str = MISSING_MARKER) -> DataFrame:
    """Occurrences of each genre, the marker dropped token by token."""
    return token_counts(read_table(spark, base, "titles"), "genres", sep, marker, True,
                        "genre", "genre_count")


GENRE_COUNTS_DROP_MARKER_SQL = r"""
SELECT genre, count(*) AS genre_count FROM (
  SELECT unnest(string_split(genres, ',')) AS genre FROM titles WHERE genres IS NOT NULL)
WHERE genre <> '' AND genre <> '\N' GROUP BY genre ORDER BY genre_count DESC, genre
"""


def genre_split_steps(spark: SparkSession, base: str, sep: str = ",") -> DataFrame:
    """Each token of every genres cell as a numbered step with the text left after it."""
    titles = read_table(spark, base, "titles").select("title_id", "genres")
    return split_steps(titles, "title_id", "genres", sep)


GENRE_SPLIT_STEPS_SQL = """
WITH p AS (SELECT title_id, genres, string_split(genres, ',') AS parts FROM titles),
     n AS (SELECT title_id, genres, parts,
                  CASE WHEN genres IS NULL OR genres = '' THEN 0
                       WHEN genres LIKE '%,' THEN len(parts) - 1 ELSE len(parts) END AS steps
           FROM p),
     s AS (SELECT title_id, genres, parts, unnest(range(0, steps + 1)) AS step FROM n)
SELECT title_id, CAST(step AS BIGINT) AS step,
       CASE WHEN step = 0 THEN '' ELSE parts[step] END AS word,
       CASE WHEN step = 0 THEN genres
            ELSE array_to_string(parts[step + 1:len(parts)], ',') END AS rest
FROM s
"""

