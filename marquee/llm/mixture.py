"""Mixing sources to target weights by repeating whole documents.

Tokens are summed per source, each source gets a share of the mixture by its weight, and
its repetition rate is that share over its size.  A document is taken ``floor(rate)``
times, and once more with a probability equal to the rest, drawn from a hash of its id.
Of a fixed number of hash seeds each source uses the one whose draw comes closest to its
target, so that a few long documents do not carry a source off it.  Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

WEIGHTS = (5, 2, 1)
SEEDS = 32
_BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(id_column: str, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_column}`"), seed), 11) * F.lit(2.0 ** -53)


def _beside(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Rows with their source's plan, which is broadcast while it has few sources."""
    few = plan.count() <= _BROADCAST_SOURCES
    return rows.join(F.broadcast(plan) if few else plan, rows[source].eqNullSafe(plan["_source"])).drop("_source")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``_target`` to one row per source (``_source``, ``_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times
    all sizes.  No target exceeds ``most`` times its source's size; what is cut off goes to the
    others by weight.
    """
    order = Window.orderBy(F.col("_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    # Sources reach their limit in the order of limit per weight; the level is set by those that never do.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    levels = (sizes.withColumn("_weight", weight).withColumn("_limit", F.col("_size") * most).withColumn("_level", level)
              .withColumn("_open", F.when(F.col("_limit") > F.col("_level") * F.col("_weight"), F.col("_level"))))
    # Rounding may leave the last source a hair below its limit; without an open source all are at theirs.
    return (levels.withColumn("_final", F.max("_open").over(everything))
            .withColumn("_target", F.least("_limit", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_limit"))))
            .select("_source", "_size", "_target"))


def _plan(sized: DataFrame, id_column: str, source_column: str, **options) -> DataFrame:
    """Per source: size, target, whole copies, the rest's probability and the seed to draw it with."""
    sizes = sized.groupBy(F.col(f"`{source_column}`").alias("_source")).agg(F.sum("_words").alias("_size"))
    rate = F.when(F.col("_size") > 0, F.col("_target") / F.col("_size")).otherwise(0.0)
    targets = (source_targets(sizes, **options).withColumn("_copies", F.floor(rate).cast("int"))
               .withColumn("_rest", rate - F.floor(rate)).checkpoint())
    drawn = [F.sum(F.when(_draw(id_column, F.lit(seed)) < F.col("_rest"), F.col("_words")).otherwise(0)).alias(f"_{seed}")
             for seed in range(SEEDS)]
    tried = _beside(sized, targets.select("_source", "_rest"), source_column).groupBy(F.col(f"`{source_column}`").alias("_drawn")).agg(*drawn)
    misses = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{seed}") - F.col("_rest") * F.col("_size")).alias("miss"),
                                            F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    return (targets.join(tried, F.col("_source").eqNullSafe(F.col("_drawn")))
            .select("_source", "_size", "_target", "_copies", "_rest", misses["seed"].alias("_seed")).checkpoint())


def _copies(id_column: str) -> Column:
    return F.col("_copies") + F.when(_draw(id_column, F.col("_seed")) < F.col("_rest"), 1).otherwise(0)


def mixture_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source", **options) -> DataFrame:
    """Return each row's id, ``size`` in words, ``source_size``, its source's ``target`` and ``taken`` words.

    ``taken`` is the size times the number of copies in the mixture.  Null texts have size 0, a
    null source is a source of its own, and repeated rows are drawn alike.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").alias("source"),
                             word_count(F.col(f"`{text_column}`")).alias("_words")).checkpoint()
    return _beside(sized, _plan(sized, "id", "source", **options), "source").select(
        F.col("id").alias(id_column), F.col("_words").alias("size"), F.col("_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_words") * _copies("id")).alias("taken"))


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", **options) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with all its columns."""
    checkpoint_root(documents.sparkSession)
    # The row travels as one value, so that no column of it can clash with the plan's.
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").alias("source"),
                            F.struct("*").alias("row"))
    sized = rows.select("id", "source", word_count(F.col(f"row.`{text_column}`")).alias("_words")).checkpoint()
    return (_beside(rows, _plan(sized, "id", "source", **options), "source")
            .select("row", F.explode(F.array_repeat(F.lit(1), _copies("id")))).select("row.*"))
