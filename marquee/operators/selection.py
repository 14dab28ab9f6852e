"""Exact percentiles of groups of any size, without sorting a group.

All percentiles are narrowed down together: each round counts, within the range that must
hold a percentile, how many values fall into each of a few thousand equal parts, and keeps
the part that the wanted position is in.  Counts are added up within each map task, so a
group with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_work_dir

_BITS = 12


def exact_percentiles(df: DataFrame, group: str, value: str, shares: dict[str, Fraction]) -> DataFrame:
    """Return ``group``, its number of values ``n``, its largest value ``longest``, and a column for each share.

    A share ``q`` gives the value at position ``ceil(q * n)`` of the group's sorted integer values.
    NULL is a group like others; NULL values do not count.
    """
    spark = df.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        folder = new_work_dir(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    rows = stored(df.select(F.col(group).alias("kind"), F.col(value).cast("bigint").alias("value")).where("value IS NOT NULL"), "values")
    totals = stored(rows.groupBy("kind").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("longest")), "value-totals")
    position = [F.struct(F.lit(name).alias("name"), F.expr(f"(n * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}").alias("position"))
                for name, q in shares.items()]
    sought = totals.select("kind", "low", F.inline(F.array(*position)))
    width = int(totals.agg(F.max(F.col("longest") - F.col("low"))).first()[0] or 0).bit_length()
    within = Window.partitionBy("kind", "name").orderBy("part")
    while width > 0:
        sought = stored(sought, "value-ranges").withColumnRenamed("kind", "_kind")
        rest = max(0, width - _BITS)
        inside = F.col("kind").eqNullSafe(F.col("_kind")) & (F.col("value") >= F.col("low")) & (F.shiftright(F.col("value") - F.col("low"), width) == 0)
        counts = (rows.join(sought, inside).groupBy("kind", "name", "low", "position", F.shiftright(F.col("value") - F.col("low"), rest).alias("part"))
                  .agg(F.count("*").alias("held")).withColumn("upto", F.sum("held").over(within)))
        sought = (counts.where("position <= upto AND position > upto - held")
                  .select("kind", (F.col("low") + F.shiftleft("part", rest)).alias("low"), "name", (F.col("position") - F.col("upto") + F.col("held")).alias("position")))
        width = rest
    found = sought.groupBy(F.col("kind").alias("_kind")).agg(*(F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in shares))
    return (totals.join(found, F.col("kind").eqNullSafe(F.col("_kind")))
            .select(F.col("kind").alias(group), "n", *shares, "longest"))
