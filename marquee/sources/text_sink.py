"""Headerless, pipe-separated text lines for exchanging results with other tools.

Each row becomes one line: its values in column order joined by ``|``, text
as stored (no quoting or escaping), integers in decimal, doubles as the
shortest decimal text that reads back to the same double without an
exponent, and NULL as empty text.  Lines are numbered in the result's order
by a distributed numbering, so no row passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.numbering import index_rows

_EXP = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _plain_double(c: Column) -> Column:
    """Double as decimal text with no exponent; ``7.0`` becomes ``7``."""
    s = c.cast("string")
    sign = F.regexp_extract(s, _EXP, 1)
    lead = F.regexp_extract(s, _EXP, 2)
    frac = F.regexp_extract(s, _EXP, 3)
    exp = F.regexp_extract(s, _EXP, 4).cast("int")
    digits = F.when(frac == "0", lead).otherwise(F.concat(lead, frac))
    n = F.length(digits)
    int_part = F.when(exp < 0, F.lit("0")).when(
        n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substr(digits, F.lit(1), exp + 1))
    frac_part = F.when(exp < 0, F.concat(F.repeat(F.lit("0"), -exp - 1), digits)).when(
        n <= exp + 1, F.lit("")).otherwise(F.substr(digits, exp + 2))
    expanded = F.concat(sign, int_part,
                        F.when(frac_part == "", F.lit("")).otherwise(F.concat(F.lit("."), frac_part)))
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(c.isNull(), F.lit(None)).when(s.rlike(_EXP), expanded).otherwise(plain)


def format_value(c: Column, data_type: T.DataType) -> Column:
    """Text form of one value in a delimited line (NULL stays NULL)."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _plain_double(c.cast("double"))
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def line_column(df: DataFrame, sep: str = "|") -> Column:
    """The delimited line of each row of ``df``."""
    parts = [F.coalesce(format_value(F.col(f"`{f.name}`"), f.dataType), F.lit(""))
             for f in df.schema.fields]
    return F.concat_ws(sep, *parts)


def delimited_lines(df: DataFrame, order: list[Column] | None = None, sep: str = "|") -> DataFrame:
    """``(line_no, line)`` for every row of ``df``, numbered in result order.

    ``order`` is the result's total order; ``None`` keeps the order ``df``
    already has (a result ending in a sort or a top-k).
    """
    numbered = index_rows(df, order, "line_no")
    data_cols = [c for c in numbered.columns if c != "line_no"]
    return numbered.select("line_no", line_column(numbered.select(*data_cols), sep).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` as one headerless text output, lines in order.

    The range-partitioned sort writes part files whose name order is line
    order, so concatenating the parts gives the lines in sequence.
    """
    (lines.orderBy("line_no").select("line")
     .write.mode("overwrite").text(path))
