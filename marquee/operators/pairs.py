"""Member pairs sharing at least ``t`` items, without a row for each pair and item.

Shared items are counted between blocks of members (see ``shared``), so what travels grows with the
links and not with the pairs, and a pair leaves its task only as a finished count.

The pairs within one item grow with the square of its size.  Two members sharing at least ``t``
items share one outside any ``t - 1`` items, so that many very large items are left out of the
counting.  What pairs share of them is added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import index_rows
from marquee.operators.shared import blocks_for, shared_counts
from marquee.session import stored


def pairs_sharing(edges: DataFrame, member: str, item: str, min_shared: int,
                  first: str = "member_a", second: str = "member_b",
                  shared: str = "shared", large: int = 50_000) -> DataFrame:
    """Unordered pairs (``first < second``) of members with at least ``min_shared`` common items.

    The ``min_shared - 1`` largest items are left out of the counting if they have more than ``large`` members.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    links = stored(edges.select(F.col(member).alias("member"), F.col(item).alias("item")).dropna().distinct(), "links")
    degrees = links.groupBy("item").agg(F.count("*").alias("degree")).where("degree > 1")
    sizes = links.groupBy("member").agg(F.count("*").alias("size")).where(F.col("size") >= min_shared)
    # Small numbers stand for the members, in their order.
    members = stored(index_rows(sizes.select("member"), [F.col("member")], "id"), "members").withColumn("id", F.col("id").cast("int"))
    numbered = links.join(members, "member").join(degrees, "item").select("id", "item", "degree")
    left_out = [row["item"] for row in degrees.where(F.col("degree") > large).orderBy(F.desc("degree"), "item").limit(min_shared - 1).collect()]
    counted = numbered.where(~F.col("item").isin(left_out)) if left_out else numbered
    pairs = shared_counts(counted, min_shared - len(left_out), blocks_for(links.count()))
    if left_out:
        held = numbered.where(F.col("item").isin(left_out)).groupBy("id").agg(F.collect_list("item").alias("held"))
        both = (pairs.join(held.withColumnsRenamed({"id": "a", "held": "a_held"}), "a", "left")
                .join(held.withColumnsRenamed({"id": "b", "held": "b_held"}), "b", "left"))
        # The size of a missing list is null or -1, by the session's settings.
        common = F.greatest(F.size(F.array_intersect("a_held", "b_held")), F.lit(0))
        pairs = both.select("a", "b", (F.col("shared") + common).alias("shared"))
        pairs = pairs.where(F.col("shared") >= min_shared)
    return (pairs.join(members.select(F.col("id").alias("a"), F.col("member").alias(first)), "a")
            .join(members.select(F.col("id").alias("b"), F.col("member").alias(second)), "b")
            .select(first, second, F.col("shared").cast("bigint").alias(shared)))
