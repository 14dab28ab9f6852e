"""Semantics of the relational building blocks the catalogue jobs rest on.

Each test pins one behaviour that differs between SQL dialects, on small rows
made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from marquee.functions.columns import MISSING_MARKER, bucket_label, normalize_space, split_literal
from marquee.sources.catalogue import SCHEMAS, read_table
from marquee.sources.text_sink import delimited_lines, format_value


def one(df):
    return [tuple(r) for r in df.collect()]


def test_table_scan_uses_declared_schema(spark, data_dir):
    titles = read_table(spark, os.path.join(data_dir, "sf0.001"), "titles")
    assert titles.schema == SCHEMAS["titles"]
    assert titles.count() > 0


def test_literal_relation_is_one_row(spark):
    assert one(spark.range(1).select(F.lit("a").alias("x"), F.lit(1).alias("y"))) == [("a", 1)]


def test_integer_division_truncates_and_slash_does_not(spark):
    df = spark.createDataFrame([(1994, 10)], "y bigint, w bigint")
    assert one(df.select(F.expr("y div w"), F.col("y") / F.col("w"))) == [(199, 199.4)]
    assert one(df.select(bucket_label("y", 10))) == [("1990s",)]


def test_substring_counts_from_one(spark):
    df = spark.createDataFrame([("Drama",)], "s string")
    assert one(df.select(F.substr("s", F.lit(1), F.lit(3)), F.instr("s", "am"), F.length("s"))) == [
        ("Dra", 3, 5)]


def test_missing_marker_is_two_characters():
    assert MISSING_MARKER == "\\" + "N" and len(MISSING_MARKER) == 2


def test_concat_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    assert one(df.select(F.concat("x", "y"), F.concat_ws("|", "x", "y"))) == [(None, "a")]


def test_round_half_away_from_zero_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [1.01, 2.5, -2.5]
    assert [r[0] for r in df.select(F.round("x", 0)).collect()] == [1.0, 3.0, -3.0]


def test_division_by_zero_gives_null(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    assert one(df.select(F.try_divide("a", "b"))) == [(None,)]


def test_ascending_sort_puts_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "t string")
    assert [r[0] for r in df.orderBy(F.col("t").asc_nulls_first()).collect()] == [None, "a", "b"]


def test_case_when_and_boolean_filters(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "n bigint, s string")
    kept = df.where(((F.col("n") < 3) & (F.col("s") != "y")) | F.col("s").isNull())
    assert sorted(one(kept.select("n"))) == [(1,), (3,)]
    labels = df.select(F.when(F.length("s") > 0, F.lit("text")).otherwise(F.lit("none")))
    assert sorted(r[0] for r in labels.collect()) == ["none", "text", "text"]


def test_joins_semi_left_and_inner(spark):
    left = spark.createDataFrame([("t1", 1), ("t2", 2), ("t2", 3), ("t3", 4)], "k string, v bigint")
    right = spark.createDataFrame([("t2", "B"), ("t2", "B"), ("t4", "D")], "k string, l string")
    assert sorted(one(left.join(right, "k", "left_semi").select("v"))) == [(2,), (3,)]
    assert sorted(one(left.join(right.dropDuplicates(["k"]), "k", "left").select("v", "l"))) == [
        (1, None), (2, "B"), (3, "B"), (4, None)]
    assert left.join(right, "k").count() == 4


def test_count_forms_and_distinct(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), ("b", 1)], "g string, v bigint")
    got = one(df.groupBy("g").agg(F.count(F.lit(1)), F.count("v"), F.count_distinct("v"), F.max("v"))
              .orderBy("g"))
    assert got == [("a", 2, 1, 1, 1), ("b", 2, 2, 1, 1)]
    assert df.distinct().count() == 3


def test_weighted_mean_counts_weight_of_null_values(spark):
    from marquee.operators.weighted import weighted_mean
    df = spark.createDataFrame([(8.0, 10), (None, 10)], "r double, w bigint")
    assert one(df.agg(weighted_mean("r", "w"))) == [(4.0,)]


def test_union_all_keeps_repeats_and_matches_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "p bigint, q string")
    b = spark.createDataFrame([(1, "x")], "r bigint, s string")
    assert one(a.union(b)) == [(1, "x"), (1, "x")]


def test_recursive_series_and_range(spark):
    rec = spark.sql("WITH RECURSIVE s(v) AS (SELECT 1 UNION ALL SELECT v + 1 FROM s WHERE v < 10) "
                    "SELECT v FROM s")
    assert sorted(r[0] for r in rec.collect()) == list(range(1, 11))
    assert [r[0] for r in spark.range(1, 11).collect()] == list(range(1, 11))


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ("x.y",)], "s string")
    assert [r[0] for r in df.select(split_literal("s", ",")).collect()] == [
        ["a", "", "b", ""], [""], ["x.y"]]
    assert [r[0] for r in df.select(split_literal("s", ".")).collect()] == [["a,,b,"], [""], ["x", "y"]]


def test_white_space_normalisation_is_idempotent(spark):
    # Made-up text with tabs, a no-break space and trailing blanks.
    df = spark.createDataFrame([(" a \t b  c  ",)], "s string")
    once = df.select(normalize_space("s").alias("s"))
    assert one(once) == [(" a b c",)]
    assert one(once.select(normalize_space("s"))) == [(" a b c",)]


@pytest.mark.parametrize("value,text", [(7.0, "7"), (9.27408375213064, "9.27408375213064"),
                                        (1.0e7, "10000000"), (1.25e-4, "0.000125"),
                                        (-3.5e21, "-3500000000000000000000"), (0.1, "0.1")])
def test_doubles_print_without_exponent(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    from pyspark.sql import types as T
    assert df.select(format_value(F.col("x"), T.DoubleType())).first()[0] == text


def test_delimited_lines_keep_text_and_order(spark):
    # Made-up rows, one holding the separator inside a value.
    df = spark.createDataFrame([Row(a="x|y", b=None, c=2), Row(a="z", b=1.5, c=1)],
                               "a string, b double, c bigint").orderBy("c")
    assert one(delimited_lines(df)) == [(1, "z|1.5|1"), (2, "x|y||2")]
