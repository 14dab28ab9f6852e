"""Collaboration graph queries: hop distances from an anchor and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cooccurrence import match_people
from marquee.operators.graph import connected_components, hop_distances, shortest_paths
from marquee.plans.questions import FIRST_ANCHOR
from marquee.sources.catalogue import read_table


def collaboration_distance(spark: SparkSession, base: str, anchor: tuple[str, int] = FIRST_ANCHOR,
                           max_hops: int | None = None) -> DataFrame:
    """Fewest shared-credit links from any namesake of the anchor to each reachable person."""
    sources = match_people(read_table(spark, base, "people"), *anchor)
    return hop_distances(read_table(spark, base, "crew"), sources, "person_id", "title_id", max_hops)


def credit_paths(spark: SparkSession, base: str, anchor: tuple[str, int] = FIRST_ANCHOR,
                 target: tuple[str, int] | None = None) -> DataFrame:
    """A shortest chain of people and shared titles from the anchor to everyone reachable, or to the ``target`` only."""
    people = read_table(spark, base, "people")
    targets = match_people(people, *target) if target else None
    found = shortest_paths(read_table(spark, base, "crew"), match_people(people, *anchor), "person_id", "title_id", targets)
    return found.withColumnsRenamed({"members": "people", "items": "titles"})


def collaboration_components(spark: SparkSession, base: str) -> DataFrame:
    """Every credited person with the smallest id of its collaboration group and the group's size."""
    return connected_components(read_table(spark, base, "crew"), "person_id", "title_id")
