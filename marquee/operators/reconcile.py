"""Comparing two results: bag differences, positional differences, previews.

The inputs are DataFrames of any size; nothing is collected.  Columns are
matched by position, so two results whose columns carry different names
still compare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import normalize_space
from marquee.operators.alignment import unpaired_rows
from marquee.operators.numbering import index_rows
from marquee.session import new_work_dir

# Rows generated per array when a difference count is expanded back into rows.
_REPLICATE_CHUNK = 4096


def normalize_whitespace(df: DataFrame, drop_blank: bool = True) -> DataFrame:
    """Collapse white-space runs and drop trailing space in every text column.

    With ``drop_blank``, rows whose values are all NULL or empty text after
    that are removed.  Leading space stays (as one space).
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(normalize_space(c).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    out = df.select(*cols)
    return out.where(~_is_blank(out)) if drop_blank and out.columns else out


def _is_blank(df: DataFrame) -> Column:
    """True for rows of white-space-normalised values that are all NULL or empty text."""
    blank = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        blank &= c.isNull() | (c == F.lit("")) if isinstance(f.dataType, T.StringType) else c.isNull()
    return blank


def replicate(df: DataFrame, count: str) -> DataFrame:
    """Repeat every row ``count`` times, in bounded chunks, and drop ``count``.

    Two nested explodes keep every generated array at most a few thousand
    entries long, whatever the count.
    """
    chunk = F.lit(_REPLICATE_CHUNK)
    n = F.col(count)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))))
    size = F.least(chunk, n - F.col("_chunk") * chunk)
    return (chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .drop("_chunk", "_copy", count))


def table_diff(expected: DataFrame, actual: DataFrame, side_name: str = "side") -> DataFrame:
    """Rows present more often on one side than the other, as a bag difference.

    A row seen ``a`` times in ``expected`` and ``b`` times in ``actual`` gives
    ``a - b`` rows tagged ``expected_only`` or ``b - a`` rows tagged
    ``actual_only``; NULL equals NULL.  One shuffle on all columns computes
    the net count of every distinct row (with map-side partial sums, so a row
    repeated millions of times is reduced before the shuffle).
    """
    names = expected.columns
    cols = [F.col(f"`{c}`") for c in names]
    tagged = (expected.select(*cols, F.lit(1).cast("bigint").alias("_delta"))
              .unionByName(actual.toDF(*names).select(*cols, F.lit(-1).cast("bigint").alias("_delta"))))
    net = tagged.groupBy(*cols).agg(F.sum("_delta").alias("_net")).where(F.col("_net") != 0)
    sided = net.select(F.when(F.col("_net") > 0, F.lit("expected_only"))
                       .otherwise(F.lit("actual_only")).alias(side_name),
                       *cols, F.abs(F.col("_net")).alias("_n"))
    return replicate(sided, "_n")


def differing_ranges(expected: DataFrame, actual: DataFrame, levels: tuple[int, ...] = (12, 24)) -> tuple[DataFrame, DataFrame]:
    """Both tables without the ranges of rows in which they agree; columns are matched by position.

    Rows are spread over a tree of ranges by their hash.  For each range the two sides' row counts
    and sums of a second hash are compared, first for ``2**12`` ranges, then within those that
    differ for finer ones.  Only one row per range and task is shuffled for that.
    """
    names = expected.columns
    columns = [F.col(f"`{c}`") for c in names]
    place, digest = F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns).cast("decimal(20,0)")
    sides = [expected, actual.toDF(*names)]
    for bits in levels:
        node = F.shiftrightunsigned(place, 64 - bits)
        signed = [side.select(node.alias("_range"), F.lit(sign).alias("_n"), (digest * sign).alias("_digest")) for side, sign in zip(sides, (1, -1))]
        unequal = (signed[0].unionByName(signed[1]).groupBy("_range").agg(F.sum("_n").alias("_n"), F.sum("_digest").alias("_digest"))
                   .where("_n <> 0 OR _digest <> 0").select("_range"))
        folder = new_work_dir(expected.sparkSession, "ranges")
        unequal.write.parquet(folder)
        found = expected.sparkSession.read.parquet(folder)
        sides = [side.withColumn("_range", node).join(found, "_range", "left_semi").select(*columns) for side in sides]
    return sides[0], sides[1]


def table_diff_by_ranges(expected: DataFrame, actual: DataFrame, side_name: str = "side") -> DataFrame:
    """The same rows as ``table_diff``, for large tables that hardly differ: equal ranges are not shuffled."""
    return table_diff(*differing_ranges(expected, actual), side_name)


def _numbered(df: DataFrame, order: list[Column] | None, prefix: str, position: str) -> DataFrame:
    numbered = index_rows(df, order, position)
    return numbered.toDF(position, *[f"{prefix}{i}" for i in range(len(df.columns))])


def ordered_diff(expected: DataFrame, actual: DataFrame, expected_order: list[Column] | None,
                 actual_order: list[Column] | None, expected_names: list[str],
                 actual_names: list[str], position: str = "position") -> DataFrame:
    """Positions at which two ordered results differ, or only one has a row.

    Each side is numbered in its own order (``None`` keeps the order the
    DataFrame already has) and the two are joined on position; a missing row
    shifts every later position.  NULL equals NULL.  Output columns are
    ``position`` then the two sides renamed to ``expected_names`` and
    ``actual_names``.
    """
    e = _numbered(expected, expected_order, "e", position).withColumn("_e", F.lit(True))
    a = _numbered(actual, actual_order, "a", position).withColumn("_a", F.lit(True))
    same = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    for i in range(max(len(expected.columns), len(actual.columns))):
        if i >= len(expected.columns) or i >= len(actual.columns):
            same = same & F.lit(False)
        else:
            same = same & F.col(f"e{i}").eqNullSafe(F.col(f"a{i}"))
    out = [F.col(position)]
    out += [F.col(f"e{i}").alias(n) for i, n in enumerate(expected_names)]
    out += [F.col(f"a{i}").alias(n) for i, n in enumerate(actual_names)]
    return e.join(a, position, "full").where(~same).select(*out)


def diff_preview(expected: DataFrame, actual: DataFrame, differences: DataFrame, n: int = 30,
                 expected_order: list[Column] | None = None,
                 actual_order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows of each side, produced only when ``differences`` has rows.

    Each side is cut to ``n`` rows in its order before numbering, so the
    numbering window only ever sees ``n`` rows.
    """
    names = expected.columns

    def side(df: DataFrame, order: list[Column] | None, label: str) -> DataFrame:
        head = df.toDF(*names)
        head = head.orderBy(*order).limit(n) if order else head.limit(n)
        numbered = index_rows(head, None, "position")
        return numbered.select(F.lit(label).alias("side"), "position",
                               *[F.col(f"`{c}`") for c in names])

    both = side(expected, expected_order, "expected").unionByName(side(actual, actual_order, "actual"))
    return both.where(differences.exists())


def number_sides(expected: DataFrame, actual: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both results normalised (white space, blank rows) and numbered in their own order.

    Columns become ``e0..`` and ``a0..`` so that sides compare by position.
    """
    return (_numbered(normalize_whitespace(expected), None, "e", "position"),
            _numbered(normalize_whitespace(actual), None, "a", "position"))


def _same_row(e: DataFrame, a: DataFrame) -> Column:
    e_types = {f.name: f.dataType for f in e.schema.fields}
    a_types = {f.name: f.dataType for f in a.schema.fields}
    width = max(len(e.columns), len(a.columns)) - 1
    same = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    for i in range(width):
        ec, ac = f"e{i}", f"a{i}"
        if ec not in e_types or ac not in a_types:
            same = same & F.lit(False)
        elif e_types[ec] == a_types[ac]:
            same = same & F.col(ec).eqNullSafe(F.col(ac))
        else:
            same = same & F.col(ec).cast("string").eqNullSafe(F.col(ac).cast("string"))
    return same


def _aligned(e: DataFrame, a: DataFrame) -> DataFrame:
    return e.withColumn("_e", F.lit(1)).join(a.withColumn("_a", F.lit(1)), "position", "full")


def numbered_verdict(e: DataFrame, a: DataFrame) -> DataFrame:
    """One verdict row for two sides from ``number_sides``."""
    joined = _aligned(e, a)
    first = F.min(F.when(~_same_row(e, a), F.col("position")))
    return joined.agg(first.alias("first_mismatch"),
                      F.count("_e").cast("bigint").alias("expected_rows"),
                      F.count("_a").cast("bigint").alias("actual_rows")).select(
        F.col("first_mismatch").isNull().alias("passed"), "expected_rows", "actual_rows",
        "first_mismatch")


def numbered_differences(e: DataFrame, a: DataFrame, expected_names: list[str],
                         actual_names: list[str], presence: tuple[str, str] | None = None) -> DataFrame:
    """Differing positions of two sides from ``number_sides``, columns renamed.

    With ``presence``, two boolean columns of those names tell whether each
    side has a row at the position.
    """
    out = [F.col("position")]
    out += [F.col(f"e{i}").alias(n) for i, n in enumerate(expected_names)]
    out += [F.col(f"a{i}").alias(n) for i, n in enumerate(actual_names)]
    if presence:
        out += [F.col("_e").isNotNull().alias(presence[0]), F.col("_a").isNotNull().alias(presence[1])]
    return _aligned(e, a).where(~_same_row(e, a)).select(*out)


def numbered_preview(e: DataFrame, a: DataFrame, names: list[str], n: int) -> DataFrame:
    """The first ``n`` positions of each side from ``number_sides``, tagged with the side.

    Columns whose types differ between the sides are shown as text.
    """
    width = min(len(e.columns), len(a.columns)) - 1
    e_cols, a_cols = [], []
    for i, c in enumerate(names[:width]):
        ec, ac = F.col(f"e{i}"), F.col(f"a{i}")
        if e.schema[f"e{i}"].dataType != a.schema[f"a{i}"].dataType:
            ec, ac = ec.cast("string"), ac.cast("string")
        e_cols.append(ec.alias(c))
        a_cols.append(ac.alias(c))
    head_e = e.where(F.col("position") <= n).select(F.lit("expected").alias("side"), "position", *e_cols)
    head_a = a.where(F.col("position") <= n).select(F.lit("actual").alias("side"), "position", *a_cols)
    return head_e.unionByName(head_a)


def _shown_side(df: DataFrame, prefix: str, line: Callable[[DataFrame], Column]) -> DataFrame:
    """The numbered rows that are not blank, normalised, with the text of their stored values in ``shown.line``."""
    plain = df.toDF(*[f"{prefix}{i}" for i in range(len(df.columns))])
    # The shown text travels in a struct, which normalisation leaves alone.
    shown = plain.select(*plain.columns, F.struct(line(plain).alias("line")).alias("shown"))
    normal = normalize_whitespace(shown, drop_blank=False)
    return index_rows(normal.where(~_is_blank(normal.drop("shown"))), None, "position")


def aligned_diff(expected: DataFrame, actual: DataFrame, line: Callable[[DataFrame], Column]) -> DataFrame:
    """Rows that a line diff of two ordered results reports, each with its position on its own side.

    Rows are compared as by ``numbered_verdict``, but a missing row is one difference and does not
    shift the later ones.  ``line`` gives the text shown for a row.  Returns ``side``, ``position``
    and ``line``.  Results may have any number of rows.
    """
    e, a = _shown_side(expected, "e", line), _shown_side(actual, "a", line)

    def digested(df: DataFrame, other: DataFrame) -> DataFrame:
        values = []
        for (name, kind), (_, facing) in zip(df.drop("position", "shown").dtypes, other.drop("position", "shown").dtypes):
            # Zero has two signs, which are equal.
            value = F.col(name) + F.lit(0.0).cast(kind) if kind in ("double", "float") else F.col(name)
            values.append((value if kind == facing else value.cast("string")).alias(name[1:]))
        width = F.lit(len(df.columns)).alias("width")
        return df.select("position", F.sha2(F.to_json(F.struct(*values, width)), 256).alias("digest"), "shown.line")

    e, a = digested(e, a), digested(a, e)
    lines = e.select(F.lit("expected_only").alias("side"), "position", "line").unionByName(
        a.select(F.lit("actual_only").alias("side"), "position", "line"))
    return unpaired_rows(e, a).join(lines, ["side", "position"]).select("side", "position", "line")


def numbered_report(expected: DataFrame, actual: DataFrame, line: Callable[[DataFrame], Column],
                    n: int) -> DataFrame:
    """The first ``n`` positions of two ordered results and every position where they differ.

    Rows are compared as by ``numbered_verdict``; ``line`` gives the text shown for a row, taken
    from its values as stored.  Returns ``position``, ``expected_line``, ``actual_line`` (NULL
    where that side has no row), ``in_preview`` and ``differs``.
    """
    e, a = _shown_side(expected, "e", line), _shown_side(actual, "a", line)
    same = _same_row(e.drop("shown"), a.drop("shown"))
    both = _aligned(e.withColumnRenamed("shown", "e_shown"), a.withColumnRenamed("shown", "a_shown"))
    return (both.select("position", F.col("e_shown.line").alias("expected_line"),
                        F.col("a_shown.line").alias("actual_line"),
                        (F.col("position") <= n).alias("in_preview"), (~same).alias("differs"))
            .where("in_preview OR differs"))


def reconcile_summary(verdicts: DataFrame, passed: str = "passed") -> DataFrame:
    """Totals of a comparison run: cases, passed and failed (a NULL verdict fails)."""
    return verdicts.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.coalesce(F.col(passed), F.lit(False))).alias("passed")).select(
        "total", "passed", (F.col("total") - F.col("passed")).alias("failed"))
