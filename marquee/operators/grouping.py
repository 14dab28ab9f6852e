"""Distinct values, value counts and bucketed counts.

All of these are hash aggregates with map-side partial aggregation, so a hot
group (one value holding a large share of the rows) is reduced inside each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import bucket_label, percentage


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values of ``col``; NULL is one value and sorts first."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of ``col`` (NULL is one group), fewest first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).asc(), F.col(col).asc_nulls_first()))


def non_null_counts(df: DataFrame, group: str, col: str, count_name: str = "count") -> DataFrame:
    """Non-NULL values of ``col`` per group; an all-NULL group gives 0. Fewest first."""
    return (df.groupBy(group).agg(F.count(F.col(col)).alias(count_name))
            .orderBy(F.col(count_name).asc(), F.col(group).asc_nulls_first()))


def bucket_counts(df: DataFrame, col: str, width: int = 10, suffix: str = "s",
                  label_name: str = "bucket", count_name: str = "count") -> DataFrame:
    """Rows per bucket of an integer column, labelled like ``1990s``; most first.

    NULLs are left out and empty buckets are absent.
    """
    return (df.where(F.col(col).isNotNull())
            .groupBy(bucket_label(col, width, suffix).alias(label_name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(label_name).asc()))


def bucket_share(df: DataFrame, col: str, width: int = 10, suffix: str = "s", digits: int = 4,
                 label_name: str = "bucket", share_name: str = "percentage") -> DataFrame:
    """Each bucket's rows as a percentage of all rows of ``df``, NULLs included.

    The total is a scalar subquery evaluated once; the percentage is rounded
    half away from zero.  Sorted by percentage descending, then label.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(bucket_label(col, width, suffix).alias(label_name))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (counts.select(label_name,
                          percentage("_n", total, digits).alias(share_name))
            .orderBy(F.col(share_name).desc(), F.col(label_name).asc()))
