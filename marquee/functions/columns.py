"""Column expressions shared by the catalogue jobs.

Everything here is a composition of built-in ``pyspark.sql.functions``, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character missing-value marker used in packed list cells: backslash, N.
MISSING_MARKER = "\\N"

# White space in the Unicode sense (space, tab, carriage return, no-break space, ...).
_WS = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c: str | Column, sep: str = ",") -> Column:
    """Split text at every occurrence of the literal ``sep``, keeping empty tokens."""
    return F.split(_col(c), re.escape(sep), -1)


def tokens(c: str | Column, sep: str = ",", marker: str | None = None) -> Column:
    """Non-empty tokens of a packed list cell, repeats kept, no trimming.

    With ``marker`` set, tokens exactly equal to it are dropped as well.
    NULL cells give NULL (which ``explode`` turns into no rows).
    """
    parts = split_literal(c, sep)
    if marker is None:
        return F.filter(parts, lambda t: t != F.lit(""))
    return F.filter(parts, lambda t: (t != F.lit("")) & (t != F.lit(marker)))


def distinct_tokens(c: str | Column, sep: str = ",", marker: str | None = MISSING_MARKER) -> Column:
    """Distinct non-empty, non-marker tokens of a cell (each genre once per title)."""
    return F.array_distinct(tokens(c, sep, marker))


def bucket_label(c: str | Column, width: int = 10, suffix: str = "s") -> Column:
    """Label of the bucket holding an integer, e.g. 1994 -> '1990s' for width 10.

    Uses ``floor(x / width) * width``, computed exactly on integers.
    """
    x = _col(c).cast("bigint")
    start = x - F.pmod(x, F.lit(width))
    return F.concat(start.cast("string"), F.lit(suffix))


def percentage(part: str | Column, total: str | Column, digits: int = 4) -> Column:
    """``part`` of ``total`` in percent, halves rounded away from zero, in exact integer arithmetic."""
    scale = 10 ** digits
    doubled = F.lit(2) * _col(total).cast("decimal(20,0)")
    raised = _col(part).cast("decimal(20,0)") * F.lit(200 * scale).cast("decimal(12,0)") + _col(total).cast("decimal(20,0)")
    return F.call_function("div", raised, doubled).cast("double") / F.lit(float(scale))


def bayes_score(rating: str | Column, votes: str | Column, prior: Column, m: float) -> Column:
    """Bayesian weighted rating ``v/(v+m)*R + m/(v+m)*C`` in double precision."""
    v = _col(votes).cast("double")
    r = _col(rating).cast("double")
    mm = F.lit(float(m))
    return v / (v + mm) * r + mm / (v + mm) * prior


def normalize_space(c: str | Column) -> Column:
    """Every run of white space becomes one space; trailing white space is removed.

    A leading run stays as one space, so leading space still differs from none.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), _WS, " "), " $", "")


def normalize_name(c: str | Column) -> Column:
    """Trim both ends, collapse inner white space, lower-case (accents kept)."""
    return F.lower(F.regexp_replace(normalize_space(c), "^ ", ""))


def normalize_client(c: str | Column) -> Column:
    """Trim and lower-case a client name; empty after trimming becomes NULL."""
    trimmed = F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def valid_score(c: str | Column = "score", low: int = 1, high: int = 10) -> Column:
    """True for a score within ``low..high``; NULL scores are not valid."""
    s = _col(c)
    return F.coalesce(s.between(low, high), F.lit(False))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def week_start(day: str | Column) -> Column:
    """The Monday of the week holding a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
