"""Counting and stepping through lists packed as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import MISSING_MARKER, split_literal, tokens


def token_counts(df: DataFrame, col: str, sep: str = ",", marker: str = MISSING_MARKER,
                 drop_marker_tokens: bool = False, token_name: str = "token",
                 count_name: str = "count") -> DataFrame:
    """Occurrences of each token of a packed list column, most first.

    Empty tokens are dropped; tokens are not trimmed and case counts; every
    occurrence counts, also repeats within one cell.  By default a cell that
    is exactly ``marker`` is skipped while a marker token inside a longer cell
    counts like any token; ``drop_marker_tokens`` drops the marker wherever it
    occurs.  ``explode`` is a narrow operation and the count is a partial
    aggregate, so only distinct tokens per task cross the shuffle.
    """
    if drop_marker_tokens:
        exploded = df.where(F.col(col).isNotNull()).select(
            F.explode(tokens(col, sep, marker)).alias(token_name))
    else:
        exploded = df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(marker))).select(
            F.explode(tokens(col, sep)).alias(token_name))
    return (exploded.groupBy(token_name).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(token_name).asc()))


def split_steps(df: DataFrame, key: str, col: str, sep: str = ",") -> DataFrame:
    """Every token of ``col`` as a numbered step with the text left after it.

    Step 0 has word ``''`` and the cell as stored.  Step i has the i-th token
    and the text after the i-th separator.  A final empty token gives no step;
    inner empty tokens do.  NULL or empty cells give step 0 only.
    """
    c = F.col(col)
    parts = split_literal(c, sep)
    n_all = F.size(parts)
    n_steps = (F.when(c.isNull() | (c == F.lit("")), F.lit(0))
               .when(c.endswith(F.lit(sep)), n_all - 1).otherwise(n_all))
    steps = df.select(key, col, F.explode(F.sequence(F.lit(0), n_steps)).alias("step"))
    s = F.col("step")
    parts = split_literal(F.col(col), sep)
    word = F.when(s == 0, F.lit("")).otherwise(F.element_at(parts, s))
    rest = F.when(s == 0, F.col(col)).otherwise(
        F.array_join(F.slice(parts, s + 1, F.size(parts) - s), sep))
    return steps.select(key, s.cast("bigint").alias("step"), word.alias("word"), rest.alias("rest"))
