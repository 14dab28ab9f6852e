"""Walks over a bipartite member-item graph (people and the titles they share).

Two members are linked when both have an edge to the same item.  The walks
alternate member -> item -> member steps with semi joins and min-label
aggregates over the edge list, so the member-to-member pairs, whose number
grows with the square of an item's size, are never formed.  Each round's
state is checkpointed to the session's checkpoint folder, cutting lineage so
that a lost executor costs at most one round of recomputation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

#: So many ids may be sent to every task.
_FEW_IDS = 100_000


def _edges(edges: DataFrame, member: str, item: str) -> DataFrame:
    return edges.select(member, item).where(F.col(member).isNotNull() & F.col(item).isNotNull()).distinct()


def _sent_if_few(ids: DataFrame) -> DataFrame:
    """Have checkpointed ids sent to the links if they are few, so that the links are not shuffled to meet them.

    Spark does not know the size of checkpointed rows, so they are counted.
    """
    return F.broadcast(ids) if ids.count() <= _FEW_IDS else ids


def hop_distances(edges: DataFrame, sources: DataFrame, member: str, item: str,
                  max_hops: int | None = None, distance: str = "distance") -> DataFrame:
    """Fewest member-to-member links from any source to every reachable member.

    Sources are at distance 0.  The walk stops when a round reaches no new
    member, or after ``max_hops`` rounds.
    """
    checkpoint_root(edges.sparkSession)
    links = _edges(edges, member, item).persist()
    frontier = sources.select(member).where(F.col(member).isNotNull()).distinct().checkpoint()
    items = links.select(item).limit(0)
    hops = [frontier]
    while max_hops is None or len(hops) <= max_hops:
        # An item next to the frontier is new or led to it; a member of a new item is new or in
        # the frontier.  So each hop is compared with the one before it only.
        items = (links.join(frontier, member, "left_semi").select(item).distinct()
                 .join(items, item, "left_anti")).checkpoint()
        frontier = (links.join(items, item, "left_semi").select(member).distinct()
                    .join(frontier, member, "left_anti")).checkpoint()
        if frontier.isEmpty():
            break
        hops.append(frontier)
    links.unpersist()
    return reduce(DataFrame.unionByName, [
        hop.withColumn(distance, F.lit(n).cast("bigint")) for n, hop in enumerate(hops)])


def shortest_paths(edges: DataFrame, sources: DataFrame, member: str, item: str, targets: DataFrame | None = None) -> DataFrame:
    """A shortest chain of members and items from a source to every reachable member.

    Returns ``member``, ``distance``, ``members`` (source and member included) and ``items``.  The
    last step to a member takes the smallest item that it shares with somebody one link nearer,
    and of those the smallest; the chain before is that member's own.  With ``targets``, only
    chains that lead to one of them are put together.
    """
    checkpoint_root(edges.sparkSession)
    links = _edges(edges, member, item).persist()
    frontier = sources.select(member).where(F.col(member).isNotNull()).distinct().checkpoint()
    items, hops = links.select(item).limit(0), [frontier]
    while True:
        near = _sent_if_few(frontier.select(member))
        # The smallest member of the frontier leads on from each item that is new to the walk.
        reached = links.join(near, member, "left_semi").groupBy(item).agg(F.min(member).alias("_via"))
        items = _sent_if_few(reached.join(items.select(item), item, "left_anti").checkpoint())
        step = F.min(F.struct(F.col(item), F.col("_via"))).alias("_step")
        frontier = (links.join(items, item).join(near, member, "left_anti").groupBy(member).agg(step)
                    .select(member, f"_step.{item}", "_step._via")).checkpoint()
        if frontier.isEmpty():
            break
        hops.append(frontier)
    links.unpersist()
    if targets is not None:
        needed = targets.select(member).distinct()
        for n in range(len(hops) - 1, -1, -1):
            hops[n] = hops[n].join(needed, member, "left_semi").checkpoint()
            needed = needed.unionByName(hops[n].select(F.col("_via").alias(member))).distinct() if n else needed
    chains = [hops[0].select(member, F.array(member).alias("members"), F.array().cast("array<string>").alias("items"))]
    for hop in hops[1:]:
        before = chains[-1].select(F.col(member).alias("_via"), "members", "items")
        chains.append(hop.join(before, "_via").select(member, F.array_append("members", F.col(member)).alias("members"),
                                                      F.array_append("items", F.col(item)).alias("items")).checkpoint())
    found = reduce(DataFrame.unionByName, chains).withColumn("distance", F.size("items").cast("bigint"))
    if targets is not None:
        found = found.join(targets.select(member).distinct(), member, "left_semi")
    return found.select(member, "distance", "members", "items")


def connected_components(edges: DataFrame, member: str, item: str, component: str = "component",
                         size: str = "component_size") -> DataFrame:
    """Label every member with the smallest member id of its connected component.

    Min-label propagation over the bipartite graph: each item takes the
    smallest label of its members, each member the smallest label of its
    items, and then every member jumps to its label's own label
    (shortcutting), which shortens the number of rounds on long chains.
    Stops when no label changes.  Adds the size of each component.
    """
    checkpoint_root(edges.sparkSession)
    links = _edges(edges, member, item).persist()
    labels = links.select(member).distinct().withColumn("_label", F.col(member)).checkpoint()
    while True:
        item_label = links.join(labels, member).groupBy(item).agg(F.min("_label").alias("_label"))
        spread = links.join(item_label, item).groupBy(member).agg(F.min("_label").alias("_label"))
        jumped = (spread.alias("s").join(spread.select(F.col(member).alias("_via"),
                                                       F.col("_label").alias("_label2")),
                                         F.col("s._label") == F.col("_via"), "left")
                  .select(member, F.least(F.col("_label"), F.coalesce(F.col("_label2"), F.col("_label")))
                          .alias("_label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("_label", "_old"), member)
                   .where(F.col("_label") != F.col("_old")))
        labels = jumped
        if changed.isEmpty():
            break
    links.unpersist()
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, "_label").select(member, F.col("_label").alias(component), size)
