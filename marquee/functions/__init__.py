"""Reusable column expressions, all built from Spark's own functions."""

from marquee.functions.columns import (
    bayes_score,
    bucket_label,
    distinct_tokens,
    normalize_client,
    normalize_name,
    normalize_space,
    percentage,
    split_literal,
    tokens,
    utc_day,
    valid_score,
    week_start,
)

__all__ = [
    "bayes_score", "bucket_label", "distinct_tokens", "normalize_client", "normalize_name",
    "normalize_space", "percentage", "split_literal", "tokens", "utc_day", "valid_score",
    "week_start",
]
