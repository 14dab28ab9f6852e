"""Data-quality profiles of the raw tables: orphans, repeats, NULLs and dirt.

Each profile is one pass of partial aggregates over a table; profiles of
several tables are unions of one small result per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import MISSING_MARKER, normalize_name, split_literal
from marquee.sources.catalogue import SCHEMAS, read_table

CATALOGUE_TABLES = ("titles", "akas", "ratings", "people", "crew", "user_votes")

# Referencing columns and the key each must point at: (table, column, parent, parent column).
REFERENCES = (
    ("akas", "title_id", "titles", "title_id"),
    ("ratings", "title_id", "titles", "title_id"),
    ("crew", "title_id", "titles", "title_id"),
    ("user_votes", "title_id", "titles", "title_id"),
    ("crew", "person_id", "people", "person_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Per referencing column: rows, rows whose id has no parent, and distinct such ids.

    Each child column is first reduced to one row per id with its row count
    (a partial aggregate, so a hot id costs one row per task), and only then
    joined with the parent keys.
    """
    parts = []
    for table, column, parent, parent_col in REFERENCES:
        counts = read_table(spark, base, table).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        known = (read_table(spark, base, parent).select(F.col(parent_col).alias(column))
                 .distinct().withColumn("_known", F.lit(True)))
        joined = counts.join(known, column, "left")
        orphan = F.col("_known").isNull()
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_ids"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "total_rows", "orphan_rows", "orphan_ids"))
    return _union(parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE p.{pc} IS NULL) AS orphan_rows,
       count(DISTINCT x.{c}) FILTER (WHERE p.{pc} IS NULL) AS orphan_ids
FROM {t} x LEFT JOIN (SELECT DISTINCT {pc} FROM {p}) p ON x.{c} = p.{pc}"""
    for t, c, p, pc in REFERENCES)


def exact_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per table: rows, distinct rows, surplus repeats, and rows occurring more than once.

    A group on every column with map-side counting; a row repeated a million
    times costs one partial row per task.
    """
    parts = []
    for table in CATALOGUE_TABLES:
        df = read_table(spark, base, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_groups"),
        ).select(F.lit(table).alias("table_name"), "total_rows", "distinct_rows",
                 (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                 "repeated_groups"))
    return _union(parts)


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       count(*) AS distinct_rows, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(f.name for f in SCHEMAS[t].fields)})"""
    for t in CATALOGUE_TABLES)


_BLANK = r"(?U)^\s*$"


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the six tables: rows, NULLs, blank text, markers and distinct values.

    Each column is read by itself and first reduced to one row per value, so a task holds the
    values of one column only.  Blanks and markers are NULL for columns that hold no text.
    """
    def figures(table: str, field: T.StructField) -> DataFrame:
        value, n = F.col("value"), F.col("n")
        no_text = F.lit(None).cast("bigint")
        is_text = isinstance(field.dataType, T.StringType)

        def rows(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("bigint")

        values = read_table(spark, base, table).groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            rows(F.lit(True)).alias("total_rows"), rows(value.isNull()).alias("null_count"),
            (rows(value.rlike(_BLANK)) if is_text else no_text).alias("blank_count"),
            (rows(value == F.lit(MISSING_MARKER)) if is_text else no_text).alias("marker_count"),
            F.count(value).alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")

    return _union([figures(table, field) for table in CATALOGUE_TABLES for field in SCHEMAS[table].fields])


def _profile_sql(table: str, field: T.StructField) -> str:
    c = field.name
    if isinstance(field.dataType, T.StringType):
        blank = rf"count(*) FILTER (WHERE regexp_full_match({c}, '\s*'))"
        marker = rf"count(*) FILTER (WHERE {c} = '\N')"
    else:
        blank = marker = "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
            f"count(*) - count({c}) AS null_count, {blank} AS blank_count, {marker} AS marker_count, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, f) for t in CATALOGUE_TABLES for f in SCHEMAS[t].fields)

# Kinds of dirt in a genres cell, in report order.
GENRE_DIRT_CLASSES = ("null", "marker", "empty", "marker_token", "empty_token", "padded_token",
                      "repeated_token", "lower_token", "clean")


def genre_marker_audit(spark: SparkSession, base: str, sep: str = ",",
                       marker: str = MISSING_MARKER) -> DataFrame:
    """Number of genres cells in each dirt class (a cell may be in several); all nine listed."""
    g = F.col("genres")
    parts = split_literal(g, sep)
    non_empty = F.filter(parts, lambda t: t != F.lit(""))
    flags = {
        "null": g.isNull(),
        "marker": g == F.lit(marker),
        "empty": g == F.lit(""),
        "marker_token": (g != F.lit(marker)) & F.array_contains(parts, marker),
        "empty_token": (g != F.lit("")) & F.array_contains(parts, ""),
        "padded_token": F.exists(parts, lambda t: t.rlike(r"(?U)^\s|\s$")),
        "repeated_token": F.size(non_empty) > F.size(F.array_distinct(non_empty)),
        "lower_token": F.exists(parts, lambda t: t.rlike(r"^\p{Ll}")),
    }
    dirty = reduce(lambda a, b: a | b, [F.coalesce(flags[k], F.lit(False)) for k in flags])
    flags["clean"] = g.isNotNull() & ~dirty
    counts = read_table(spark, base, "titles").agg(
        *[F.count_if(F.coalesce(flags[k], F.lit(False))).cast("bigint").alias(k)
          for k in GENRE_DIRT_CLASSES])
    return counts.unpivot([], list(GENRE_DIRT_CLASSES), "class", "cells")


GENRE_MARKER_AUDIT_SQL = r"""
WITH c AS (
  SELECT genres AS g, string_split(genres, ',') AS parts FROM titles),
f AS (
  SELECT g IS NULL AS "null",
         coalesce(g = '\N', false) AS marker,
         coalesce(g = '', false) AS empty,
         coalesce(g <> '\N' AND list_contains(parts, '\N'), false) AS marker_token,
         coalesce(g <> '' AND list_contains(parts, ''), false) AS empty_token,
         coalesce(len(list_filter(parts, lambda t: regexp_matches(t, '^\s|\s$'))) > 0, false) AS padded_token,
         coalesce(len(list_filter(parts, lambda t: t <> ''))
                  > len(list_distinct(list_filter(parts, lambda t: t <> ''))), false) AS repeated_token,
         coalesce(len(list_filter(parts, lambda t: regexp_matches(t, '^\p{Ll}'))) > 0, false) AS lower_token,
         g IS NOT NULL AS present
  FROM c)
SELECT 'null' AS class, count(*) FILTER (WHERE "null") AS cells FROM f
UNION ALL SELECT 'marker', count(*) FILTER (WHERE marker) FROM f
UNION ALL SELECT 'empty', count(*) FILTER (WHERE empty) FROM f
UNION ALL SELECT 'marker_token', count(*) FILTER (WHERE marker_token) FROM f
UNION ALL SELECT 'empty_token', count(*) FILTER (WHERE empty_token) FROM f
UNION ALL SELECT 'padded_token', count(*) FILTER (WHERE padded_token) FROM f
UNION ALL SELECT 'repeated_token', count(*) FILTER (WHERE repeated_token) FROM f
UNION ALL SELECT 'lower_token', count(*) FILTER (WHERE lower_token) FROM f
UNION ALL SELECT 'clean', count(*) FILTER (WHERE present AND NOT (marker OR empty OR marker_token
  OR empty_token OR padded_token OR repeated_token OR lower_token)) FROM f
"""


def title_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Primary titles held by at least two titles, with their types and first premiere."""
    titles = read_table(spark, base, "titles")
    return (titles.groupBy("primary_title").agg(
        F.count_distinct("title_id").cast("bigint").alias("titles"),
        F.sort_array(F.collect_set("type")).alias("types"),
        F.min("premiered").alias("first_premiered"))
        .where(F.col("titles") >= 2))


TITLE_NAME_COLLISIONS_SQL = """
SELECT primary_title, count(DISTINCT title_id) AS titles,
       coalesce(list_sort(list_distinct(list(type))), []) AS types,
       min(premiered) AS first_premiered
FROM titles GROUP BY primary_title HAVING count(DISTINCT title_id) >= 2
"""


def namesake_groups(spark: SparkSession, base: str) -> DataFrame:
    """People sharing a birth year whose names match after space and case normalisation."""
    people = read_table(spark, base, "people").where(F.col("born").isNotNull())
    return (people.groupBy(normalize_name("name").alias("norm_name"), "born").agg(
        F.count_distinct("person_id").cast("bigint").alias("people"),
        F.sort_array(F.collect_set("person_id")).alias("person_ids"))
        .where(F.col("people") >= 2))


NAMESAKE_GROUPS_SQL = r"""
SELECT lower(regexp_replace(trim(regexp_replace(name, '\s+', ' ', 'g')), '\s+', ' ', 'g')) AS norm_name,
       born, count(DISTINCT person_id) AS people, list_sort(list_distinct(list(person_id))) AS person_ids
FROM people WHERE born IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT person_id) >= 2
"""


def translations_per_region(spark: SparkSession, base: str) -> DataFrame:
    """Alternate names per region (NULL is a region): rows, titles, languages, originals."""
    akas = read_table(spark, base, "akas")
    return (akas.groupBy("region").agg(
        F.count(F.lit(1)).alias("names"),
        F.count_distinct("title_id").cast("bigint").alias("titles"),
        F.count_distinct("language").cast("bigint").alias("languages"),
        F.count_if(F.col("is_original_title") == 1).cast("bigint").alias("original_names"))
        .orderBy(F.col("names").desc(), F.col("region").asc_nulls_first()))


TRANSLATIONS_PER_REGION_SQL = """
SELECT region, count(*) AS names, count(DISTINCT title_id) AS titles,
       count(DISTINCT language) AS languages,
       count(*) FILTER (WHERE is_original_title = 1) AS original_names
FROM akas GROUP BY region ORDER BY names DESC, region NULLS FIRST
"""


def translation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alternate names of every title id found in titles or akas (0 when none)."""
    counts = read_table(spark, base, "akas").groupBy("title_id").agg(F.count(F.lit(1)).alias("_n"))
    titles = read_table(spark, base, "titles").select("title_id", "primary_title",
                                                      F.lit(True).alias("_known"))
    return titles.join(counts, "title_id", "full").select(
        "title_id", "primary_title",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_translations"),
        F.col("_known").isNotNull().alias("in_titles"))


TRANSLATION_COUNTS_SQL = """
WITH c AS (SELECT title_id, count(*) AS n FROM akas GROUP BY title_id)
SELECT coalesce(t.title_id, c.title_id) AS title_id, t.primary_title,
       coalesce(c.n, 0) AS num_translations, t.title_id IS NOT NULL AS in_titles
FROM titles t FULL JOIN c ON t.title_id = c.title_id
"""


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Ratings in whole-point buckets: rows, votes and zero-vote rows per bucket."""
    ratings = read_table(spark, base, "ratings")
    return (ratings.groupBy(F.floor("rating").cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("votes").cast("bigint").alias("total_votes"),
        F.count_if(F.col("votes") == 0).cast("bigint").alias("zero_vote_titles"))
        .orderBy("bucket"))


RATING_HISTOGRAM_SQL = """
SELECT CAST(floor(rating) AS BIGINT) AS bucket, count(*) AS titles,
       CAST(sum(votes) AS BIGINT) AS total_votes,
       count(*) FILTER (WHERE votes = 0) AS zero_vote_titles
FROM ratings GROUP BY 1 ORDER BY 1
"""
