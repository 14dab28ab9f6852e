"""Vote-weighted means and Bayesian weighted rankings.

The score of an item with mean rating ``R`` from ``v`` votes is
``v/(v+m)*R + m/(v+m)*C``: the rating shrunk towards the prior ``C`` (the
vote-weighted mean over all candidates) with a smoothing weight ``m``.  The
prior is a scalar subquery, evaluated once and handed to every task as a
value, so no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import bayes_score
from marquee.operators.topk import top_k, top_k_per_group


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """``sum(value*weight) / sum(weight)`` as an aggregate; NULL when the weights sum to 0.

    ``weight`` is an integer count.  The numerator is summed exactly in
    decimal (values carried to six decimals), so the result does not depend
    on the order in which partitions are summed: every run, and every
    engine that sums the same decimals, gets the same double.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    num = F.sum(v.cast("decimal(12,6)") * w.cast("decimal(18,0)"))
    return F.try_divide(num.cast("double"), F.sum(w).cast("double"))


def ratio_mean(total: str | Column, count: str | Column) -> Column:
    """``sum(total) / sum(count)`` for integer sums and counts; NULL when the counts sum to 0."""
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    return F.try_divide(F.sum(t).cast("double"), F.sum(c).cast("double"))


def prior_stats(rated: DataFrame, rating: str = "rating", votes: str = "votes") -> DataFrame:
    """One row: ``prior``, ``rated_titles`` (rows used) and ``total_votes``."""
    return rated.agg(weighted_mean(rating, votes).alias("prior"),
                     F.count(F.lit(1)).alias("rated_titles"),
                     F.coalesce(F.sum(votes), F.lit(0)).cast("bigint").alias("total_votes"))


def score_candidates(candidates: DataFrame, prior: Column, m: float, rating: str = "rating",
                     votes: str = "votes", score_name: str = "weighted_rating") -> DataFrame:
    """Add the Bayesian score of every candidate under one prior."""
    return candidates.withColumn(score_name, bayes_score(rating, votes, prior, m))


def weighted_rank(items: DataFrame, ratings: DataFrame, key: str, where: Column | None,
                  m: float = 25000.0, k: int = 250, rating: str = "rating",
                  votes: str = "votes", score_name: str = "weighted_rating",
                  labels: list[str] | None = None) -> DataFrame:
    """The best ``k`` rated items passing ``where`` by Bayesian score, ties by key.

    Candidates are the filtered items with a ratings row; the prior is taken
    over exactly those candidates.  The prior and the scores join the same
    key-only inputs, so Spark shuffles each input once and reuses it; the
    ``labels`` columns of ``items`` are looked up for the ``k`` winners only.
    """
    chosen = items.where(where) if where is not None else items
    cand = chosen.select(key).join(ratings.select(key, rating, votes), key, "inner")
    prior = cand.agg(weighted_mean(rating, votes)).scalar()
    scored = score_candidates(cand, prior, m, rating, votes, score_name)
    order = [F.col(score_name).desc(), F.col(key).asc()]
    top = top_k(scored, order, k)
    if not labels:
        return top
    # Every winner is a row of ``items``: stream ``items`` past the broadcast winners (at most k
    # rows), then restore the order with a second, single-partition top-k.
    named = chosen.select(key, *labels).join(F.broadcast(top), key, "inner")
    return top_k(named, order, k)


def weighted_rank_global(items: DataFrame, ratings: DataFrame, key: str, m: float = 25000.0,
                         k: int = 250, rating: str = "rating", votes: str = "votes",
                         score_name: str = "weighted_rating") -> DataFrame:
    """The best ``k`` items of any kind; the prior is over every ratings row.

    Items without a ratings row score NULL and sort last; ratings rows whose
    key is unknown to ``items`` still move the prior.
    """
    prior = ratings.agg(weighted_mean(rating, votes)).scalar()
    scored = score_candidates(items.join(ratings.select(key, rating, votes), key, "left"),
                              prior, m, rating, votes, score_name)
    return top_k(scored, [F.col(score_name).desc_nulls_last(), F.col(key).asc()], k)


def weighted_rank_per_group(candidates: DataFrame, group: str, key: str, m: float = 25000.0,
                            k: int = 10, rating: str = "rating", votes: str = "votes",
                            score_name: str = "weighted_rating") -> DataFrame:
    """Top ``k`` per group, each group scored against its own prior.

    Groups whose votes sum to 0 have no prior and give no rows.  The priors
    table has one row per group; adaptive execution broadcasts it when it is
    small and shuffles otherwise.
    """
    cand = candidates.where(F.col(group).isNotNull())
    priors = (cand.groupBy(group).agg(weighted_mean(rating, votes).alias("_prior"))
              .where(F.col("_prior").isNotNull()))
    scored = score_candidates(cand.join(priors, group, "inner"), F.col("_prior"), m, rating,
                              votes, score_name).drop("_prior")
    return top_k_per_group(scored, [group], [F.col(score_name).desc(), F.col(key).asc()], k)
