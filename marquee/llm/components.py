"""Connected components of a link table, by iterated joins that halve path lengths.

Each round links every node to the smallest node around it: first each node's larger
neighbours move to its smallest neighbour, then each node's smaller neighbours do.  The
table never holds more links than it began with, and every component ends as a star
around its smallest node.  A node with very many links is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every linked node; ``links`` has the integer columns ``a`` and ``b``.

    ``root`` is the smallest node of the component.  Nodes without a link to another node are
    absent, as are links with a null end.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    ordered = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    state = None
    while True:
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of each node move to its smallest neighbour.
        large = (ordered.select(F.col("b").alias("a"), F.col("a").alias("other")).join(low, "a")
                 .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct())
        # Then each node and its smaller neighbours move to the smallest of them.
        small = large.join(_nearest(large), "a")
        ordered = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(small.select("a", F.col("low").alias("b")))
                   .where("a <> b").distinct().checkpoint())
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
