"""Dense 1-based row positions in a total order, computed without one partition.

A global ``row_number()`` window would pull every row into a single task.
Instead the rows are range-partitioned and sorted, each row gets a
partition-local index from ``monotonically_increasing_id`` (partition index
in the upper bits, row index in the lower 33 bits), the sorted rows are
checkpointed so that the sampled range bounds cannot change on a retry, and
each partition's offset is the running sum of the sizes of the partitions
before it.  The offset table has one row per partition, so broadcasting it
is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

_LOW_BITS = 33


def index_rows(df: DataFrame, order: list[Column] | None, name: str = "position",
               checkpoint: bool = True) -> DataFrame:
    """Return ``df`` with a column ``name`` holding each row's 1-based position.

    ``order`` must be a total order (add a key as the last tie-break);
    otherwise positions of tied rows are arbitrary.  ``None`` numbers the
    rows in the order ``df`` already produces them, which for a result that
    ends in a sort or a top-k is that result's order.  With ``checkpoint``
    the numbered rows are written to the session's checkpoint folder first,
    so a retried task cannot see different range bounds or tie orders.
    """
    checkpoint_root(df.sparkSession)
    if order is None:
        # Materialise the rows first: an id computed above a sort-and-limit
        # would stop Spark from planning the two as one ordered operator.
        sorted_rows = df.checkpoint(eager=True).withColumn("_mid", F.monotonically_increasing_id())
    else:
        sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
        if checkpoint:
            sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out_cols = [F.col(f"`{c}`") for c in df.columns]
    if (order is None or checkpoint) and sorted_rows.rdd.getNumPartitions() == 1:
        # A materialised single partition (a top-k result): positions are local indexes.
        return sorted_rows.select((local + F.lit(1)).alias(name), *out_cols)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select((F.col("_offset") + local + F.lit(1)).alias(name), *out_cols)


def number_small(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Positions for a result already cut to a small, bounded size (a top-k list).

    Only for inputs whose row count is bounded by a limit; the window runs in
    one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
