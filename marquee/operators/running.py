"""Running totals per key that do not put all rows of a large key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def large_keys(rows: DataFrame, keys: list[str]) -> dict[str, list]:
    """For each key column, the keys with more than a quarter of the rows that a task gets in a shuffle on average.

    So there are at most four of them for each task.  All columns are counted in one pass.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupingSets([[key] for key in keys], *keys).agg(F.count(F.lit(1)).alias("_rows"))
    # Every row is counted once for each column.
    total = counts.agg(F.sum("_rows")).scalar()
    found = counts.where(F.col("_rows") * (4 * tasks * len(keys)) > total).collect()
    return {key: [row[key] for row in found if row[key] is not None] for key in keys}


def totals_before(rows: DataFrame, key: str, block: Column, order: list[str], totals: dict[str, str],
                  large: list | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add the sums of columns over all earlier rows of the same key; 0 for the first row.

    ``totals`` maps each new column to the integer column it sums.  ``block`` cuts a key's rows into
    parts that follow each other in ``order``, such as hours for an order by time.  Each part is
    summed on its own and then raised by the totals of the parts before it, so a key that holds a
    large share of all rows is spread over as many tasks as it has parts.  Rows without a key or a
    part are left out.

    Parts cost a second look at the rows and a join.  With ``large``, only these keys are cut.  If
    ``rows`` are costly to make, ``source`` gives a stored table with the same keys, parts and
    summed columns, from which the totals of the parts are read.
    """
    def cut(table: DataFrame) -> DataFrame:
        part = block if large is None else F.when(F.col(key).isin(large), block)
        return table.where(F.col(key).isNotNull() & block.isNotNull()).withColumn("_block", part)

    earlier_blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = cut(rows).withColumns({name: F.coalesce(F.sum(column).over(earlier_rows), F.lit(0)) for name, column in totals.items()})
    if large == []:
        return within.select(*rows.columns, *totals)
    blocks = (cut(rows if source is None else source).where(F.col("_block").isNotNull())
              .groupBy(key, "_block").agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
              .select(key, "_block", *[F.sum(f"_{name}").over(earlier_blocks).alias(f"_{name}") for name in totals]))
    return within.join(blocks, [key, "_block"], "left").select(
        *rows.columns, *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in totals])
