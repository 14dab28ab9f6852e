"""Queries over the person-to-item credit graph, anchored on named persons.

Every query starts from the anchor's own credits and reaches the rest of the
graph through semi joins, so the full credit table is never joined with
itself.  Semi joins need no ``distinct`` on their build side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_people(people: DataFrame, name: str, born: int, id_col: str = "person_id",
                 name_col: str = "name", born_col: str = "born") -> DataFrame:
    """Ids of every person whose name and birth year equal the anchor exactly.

    Case, white space and accents count; a NULL birth year never matches.
    """
    return (people.where((F.col(name_col) == F.lit(name)) & (F.col(born_col) == F.lit(born)))
            .select(id_col))


def smallest_id(ids: DataFrame, id_col: str = "person_id") -> DataFrame:
    """The single smallest id (an empty input gives one NULL, which matches nothing)."""
    return ids.agg(F.min(id_col).alias(id_col))


def items_of(edges: DataFrame, members: DataFrame, item: str, member: str) -> DataFrame:
    """Item ids of the edges of ``members`` (repeats kept; use as a semi-join side)."""
    return edges.join(members, member, "left_semi").select(item)


def co_member_count(edges: DataFrame, anchors: DataFrame, item: str, member: str,
                    edge_filter: Column, count_name: str = "num_people") -> DataFrame:
    """Distinct members with an edge passing ``edge_filter`` on any anchor item.

    Anchor items are taken over all of the anchors' edges, unfiltered; the
    anchors themselves count when they pass the filter.
    """
    anchor_items = items_of(edges, anchors, item, member)
    return (edges.where(edge_filter).join(anchor_items, item, "left_semi")
            .agg(F.count_distinct(member).cast("bigint").alias(count_name)))


def shared_items_per_credit(edges: DataFrame, items: DataFrame, first: DataFrame,
                            second: DataFrame, item: str, member: str, label: str,
                            item_filter: Column) -> DataFrame:
    """One row per edge of a ``second`` member on an item that a ``first`` member shares.

    Items must pass ``item_filter``.  Sorted by label.
    """
    first_items = items_of(edges, first, item, member)
    second_edges = (edges.join(second, member, "left_semi")
                    .join(first_items, item, "left_semi").select(item))
    return (second_edges.join(items.where(item_filter).select(item, label), item, "inner")
            .select(label).orderBy(F.col(label).asc()))


def shared_items_distinct(edges: DataFrame, items: DataFrame, first: DataFrame,
                          second: DataFrame, item: str, member: str, label: str,
                          item_filter: Column) -> DataFrame:
    """Each item passing ``item_filter`` with edges of both members, once. Sorted by label."""
    return (items.where(item_filter)
            .join(items_of(edges, first, item, member), item, "left_semi")
            .join(items_of(edges, second, item, member), item, "left_semi")
            .select(label).orderBy(F.col(label).asc()))


def collaborators(edges: DataFrame, anchors: DataFrame, item: str, member: str,
                  count_name: str = "shared") -> DataFrame:
    """Every non-anchor member on an anchor item, with the number of such items."""
    anchor_items = items_of(edges, anchors, item, member)
    return (edges.join(anchor_items, item, "left_semi")
            .join(anchors, member, "left_anti")
            .groupBy(member).agg(F.count_distinct(item).cast("bigint").alias(count_name)))
