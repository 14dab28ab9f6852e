"""Maxima per group, top-k overall and per group, and small-side lookups.

Per-group limits are written as a rank filter directly above a window, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle: each map
task keeps at most k rows per group, so even a group holding a third of the
data sends only k rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_max_with_ties(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group, ties kept.

    Rows with a NULL group or NULL value never appear, so a group whose values
    are all NULL gives no row.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def group_argmax(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Exactly one row per group (NULL is a group): the first in ``order``."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a per-task top-k, then one merge)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k)
            .withColumn(rank_name, F.col(rank_name).cast("bigint")))


def lookup(small: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join ``cols`` of a key-unique ``dim`` onto a small, bounded ``small``.

    ``dim`` is first cut to the keys of ``small`` by a semi join whose build
    side is ``small``'s keys, so the large table is scanned once and never
    shuffled in full; the remaining join is between two small inputs.
    Use it only when ``small`` is bounded (a top-k list, an anchor's rows).
    """
    keys = small.select(key).where(F.col(key).isNotNull()).distinct()
    cut = dim.select(key, *cols).join(F.broadcast(keys), key, "left_semi")
    return small.join(cut, key, "left")


def top_referenced(facts: DataFrame, dim: DataFrame, key: str, label: str, k: int = 10,
                   count_name: str = "count", keep_orphans: bool = False) -> DataFrame:
    """The ``k`` keys referenced by most ``facts`` rows, shown by ``dim``'s label.

    The cut on (count desc, key asc) comes before the join, so keys unknown
    to ``dim`` use up a place; they give no row, or with ``keep_orphans`` a
    row with a NULL label.  Sorted by count descending, then key.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = top_k(counts, [F.col(count_name).desc(), F.col(key).asc()], k)
    if keep_orphans:
        joined = lookup(top, dim, key, [label])
    else:
        joined = top.join(dim.select(key, label).join(F.broadcast(top.select(key)), key, "left_semi"),
                          key, "inner")
    return (joined.orderBy(F.col(count_name).desc(), F.col(key).asc())
            .select(label, count_name))
