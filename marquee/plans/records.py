"""One complete record per title, ready for a search index or a serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_tokens
from marquee.session import new_work_dir
from marquee.sources.catalogue import read_table


def records_of(titles: DataFrame, akas: DataFrame, ratings: DataFrame, people: DataFrame, crew: DataFrame) -> DataFrame:
    """Each title with its genres, names, rating and credits.

    Lists are free of repeats and sorted, and empty where a title has nothing to list.  Repeated
    names and credits are dropped while the lists are built, so a list is no longer than what
    it shows, and names and credits need no shuffle of their own to find repeats.
    """
    names = akas.groupBy("title_id").agg(F.sort_array(F.collect_set("title")).alias("names"))
    credited = (crew.select("title_id", "person_id", "category").join(people.select("person_id", "name"), "person_id", "left")
                .groupBy("title_id")
                .agg(F.sort_array(F.collect_set(F.struct("person_id", "category", "name"))).alias("credits")))
    # Sorted by person and category first; the record shows the name between them.
    credits = F.transform("credits", lambda c: F.struct(
        c["person_id"].alias("person_id"), c["name"].alias("name"), c["category"].alias("category")))
    return (titles.join(ratings, "title_id", "left").join(names, "title_id", "left")
            .join(credited, "title_id", "left")
            .select("title_id", "type", "primary_title", "premiered",
                    F.coalesce(F.sort_array(distinct_tokens("genres")), F.array().cast("array<string>")).alias("genres"),
                    F.coalesce("names", F.array().cast("array<string>")).alias("names"),
                    "rating", "votes",
                    F.coalesce(credits, F.array().cast("array<struct<person_id:string,name:string,category:string>>"))
                    .alias("credits")))


def catalogue_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each title's complete record to ``<out>/records``; return the records."""
    records = records_of(*[read_table(spark, base, name) for name in ("titles", "akas", "ratings", "people", "crew")])
    out = out_dir or new_work_dir(spark, "catalogue_records")
    records.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


CATALOGUE_RECORDS_SQL = r"""
WITH n AS (SELECT title_id, list_sort(list(DISTINCT title)) AS names FROM akas GROUP BY title_id),
     c AS (SELECT title_id, list(row(person_id, name, category) ORDER BY person_id, category) AS credits
           FROM (SELECT DISTINCT title_id, person_id, category FROM crew) LEFT JOIN people USING (person_id)
           GROUP BY title_id)
SELECT t.title_id, t.type, t.primary_title, t.premiered,
       coalesce(list_sort(list_distinct(list_filter(string_split(t.genres, ','), lambda g: g <> '' AND g <> '\N'))), []) AS genres,
       coalesce(n.names, []) AS names, r.rating, r.votes, coalesce(c.credits, []) AS credits
FROM titles t LEFT JOIN ratings r USING (title_id) LEFT JOIN n USING (title_id) LEFT JOIN c USING (title_id)
"""
