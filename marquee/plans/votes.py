"""Batch jobs over the vote log: cleaning, current votes, recomputed ratings, reports.

The log holds one row per vote event in arrival order.  Replays repeat a
whole row; a user may vote again on a title later, and the latest vote (by
event time, then vote id) counts.  Every job here is a function of its
inputs alone, so rerunning it, or restarting it after a stop, writes the same
result.  Hot keys (one title holding a tenth of all votes, very active users)
only meet combinable aggregates: max, count and sum are reduced inside each
map task before the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import bayes_score, normalize_client, percentage, utc_day, valid_score, week_start
from marquee.operators.numbering import number_small
from marquee.operators.reconcile import table_diff_by_ranges
from marquee.operators.selection import exact_percentiles
from marquee.operators.similar import most_similar
from marquee.operators.topk import lookup, top_k, top_k_per_group
from marquee.operators.weighted import ratio_mean
from marquee.session import new_work_dir
from marquee.sources.catalogue import read_table

VOTE_COLUMNS = ("vote_id", "user_id", "title_id", "score", "voted_at", "received_at", "client")
LATENESS_SECONDS = 3600
TRENDING_LENGTH = 10


def distinct_events(votes: DataFrame) -> DataFrame:
    """One row per vote id.  Rows sharing a vote id are replays of one event and equal."""
    return votes.dropDuplicates(["vote_id"])


def split_events(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: valid events with a normalised client, and invalid events.

    Both hold each vote id once.  An event is invalid when its score is NULL
    or outside 1 to 10.
    """
    # Copies are equal, so filtering first changes nothing and lets the scan skip rows.
    ok = valid_score("score")
    clean = distinct_events(votes.where(ok)).select(*[normalize_client("client").alias("client") if c == "client"
                                      else F.col(c) for c in VOTE_COLUMNS])
    return clean, distinct_events(votes.where(~ok)).select(*VOTE_COLUMNS)


def clean_events(votes: DataFrame) -> DataFrame:
    return split_events(votes)[0]


def vote_log_dedupe(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean vote log and the quarantine of invalid events; return the clean log.

    Outputs are replaced on every run, so a rerun writes the same rows.
    """
    out = out_dir or new_work_dir(spark, "vote_log_dedupe")
    clean, quarantine = split_events(read_table(spark, base, "user_votes"))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


_CLEAN_SQL = r"""
clean AS (SELECT DISTINCT vote_id, user_id, title_id, score, voted_at, received_at,
                 nullif(lower(regexp_replace(client, '^\s+|\s+$', '', 'g')), '') AS client
          FROM user_votes WHERE score BETWEEN 1 AND 10)"""

VOTE_LOG_DEDUPE_SQL = f"WITH {_CLEAN_SQL}\nSELECT * FROM clean"


def current_votes(clean: DataFrame) -> DataFrame:
    """Each user's current vote per title: the latest by event time, then vote id.

    Arrival time plays no part, so a late-arriving older vote never replaces a
    newer one.  ``n_votes`` counts the pair's distinct valid vote ids.
    """
    latest = F.max(F.struct("voted_at", "vote_id", "score")).alias("_w")
    return (clean.groupBy("user_id", "title_id").agg(latest, F.count(F.lit(1)).alias("n_votes"))
            .select("user_id", "title_id", F.col("_w.vote_id").alias("vote_id"),
                    F.col("_w.score").alias("score"), F.col("_w.voted_at").alias("voted_at"),
                    "n_votes"))


def latest_scores(votes: DataFrame) -> DataFrame:
    """The score of each user's current vote per title, straight from the raw log.

    Copies of an event cannot change a maximum, so the log is not deduplicated first.
    """
    latest = F.max(F.struct("voted_at", "vote_id", "score")).alias("_w")
    return (votes.where(valid_score("score")).groupBy("user_id", "title_id").agg(latest)
            .select("user_id", "title_id", F.col("_w.score").alias("score")))


def current_user_votes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-vote table keyed by (user_id, title_id) to ``<out>/current``; return it."""
    out = out_dir or new_work_dir(spark, "current_user_votes")
    current_votes(clean_events(read_table(spark, base, "user_votes"))).write.mode("overwrite").parquet(
        f"{out}/current")
    return spark.read.parquet(f"{out}/current")


_CURRENT_SQL = _CLEAN_SQL + """,
current AS (SELECT user_id, title_id, vote_id, score, voted_at, n_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, title_id ORDER BY voted_at DESC, vote_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, title_id) AS n_votes FROM clean) WHERE rn = 1)"""

CURRENT_USER_VOTES_SQL = f"WITH {_CURRENT_SQL}\nSELECT * FROM current"


def _mean_rating() -> Column:
    """``score_sum / votes`` to one decimal, halves away from zero, from the exact integers."""
    return F.expr("(20 * score_sum + votes) div (2 * votes)").cast("double") / F.lit(10.0)


def ratings_of(current: DataFrame) -> DataFrame:
    """Mean rating and vote count per title from current votes.

    ``rating`` is the mean rounded to one decimal, halves away from zero,
    computed exactly from the integer sum and count.
    """
    per_title = current.groupBy("title_id").agg(F.count(F.lit(1)).alias("votes"),
                                                 F.sum("score").cast("bigint").alias("score_sum"))
    return per_title.select("title_id", _mean_rating().alias("rating"), "votes", "score_sum",
                            (F.col("score_sum").cast("double") / F.col("votes")).alias("mean_score"))


def ratings_from_votes(spark: SparkSession, base: str) -> DataFrame:
    """Each title's rating and vote count recomputed from users' current votes."""
    return ratings_of(latest_scores(read_table(spark, base, "user_votes")))


_FROM_VOTES_SQL = _CURRENT_SQL + """,
from_votes AS (SELECT title_id, CAST((20 * sum(score) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS rating,
                      count(*) AS votes, CAST(sum(score) AS BIGINT) AS score_sum,
                      CAST(sum(score) AS DOUBLE) / count(*) AS mean_score
               FROM current GROUP BY title_id)"""

RATINGS_FROM_VOTES_SQL = f"WITH {_FROM_VOTES_SQL}\nSELECT * FROM from_votes"


def ratings_history(spark: SparkSession, base: str) -> DataFrame:
    """Each title's rating and vote count at the end of every month in which it was voted on.

    A user's latest vote up to then counts.  Every month holds only what its votes changed: a
    voter more, or the difference to the voter's earlier score.  Running totals of these
    changes give the state, so no month reads the votes of earlier ones again.
    """
    month = F.trunc(utc_day("voted_at"), "month").alias("month")
    monthly = (read_table(spark, base, "user_votes").where(valid_score("score"))
               .groupBy("title_id", "user_id", month)
               .agg(F.max(F.struct("voted_at", "vote_id", "score")).alias("latest")))
    before = F.lag("latest.score").over(Window.partitionBy("title_id", "user_id").orderBy("month"))
    changes = (monthly.select("title_id", "month", F.col("latest.score").alias("score"), before.alias("before"))
               .groupBy("title_id", "month")
               .agg(F.count_if(F.col("before").isNull()).alias("voters"),
                    F.sum(F.col("score") - F.coalesce("before", F.lit(0))).alias("change")))
    so_far = Window.partitionBy("title_id").orderBy("month")
    return (changes.select("title_id", "month", F.sum("voters").over(so_far).alias("votes"),
                           F.sum("change").over(so_far).alias("score_sum"))
            .select("title_id", "month", _mean_rating().alias("rating"), "votes", "score_sum"))


RATINGS_HISTORY_SQL = f"""WITH {_CLEAN_SQL},
dated AS (SELECT *, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE) AS month FROM clean),
months AS (SELECT DISTINCT title_id, month FROM dated),
state AS (SELECT m.title_id, m.month, d.score,
                 row_number() OVER (PARTITION BY m.title_id, m.month, d.user_id
                                    ORDER BY d.voted_at DESC, d.vote_id DESC) AS rn
          FROM months m JOIN dated d ON d.title_id = m.title_id AND d.month <= m.month)
SELECT title_id, month, CAST((20 * sum(score) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS rating,
       count(*) AS votes, CAST(sum(score) AS BIGINT) AS score_sum
FROM state WHERE rn = 1 GROUP BY title_id, month
"""


def merge_ratings(published: DataFrame, from_votes: DataFrame) -> DataFrame:
    """Published ratings with the current votes folded in, one row per title.

    With both sides the published votes and the new votes are added and the
    combined mean is rounded to one decimal, halves away from zero, in exact
    integer arithmetic (ratings carried to six decimals).
    """
    pub = published.select("title_id", F.col("rating").alias("_pr"), F.col("votes").alias("_pv"),
                           F.lit(True).alias("_p"))
    new = from_votes.select("title_id", F.col("rating").alias("_vr"), F.col("votes").alias("_vn"),
                            F.col("score_sum").alias("_vs"), F.lit(True).alias("_v"))
    joined = pub.join(new, "title_id", "full")
    combined = F.expr(
        "(20 * (CAST(CAST(_pr AS DECIMAL(12, 6)) * 1000000 AS BIGINT) * _pv + _vs * 1000000)"
        " + (_pv + _vn) * 1000000) div (2 * (_pv + _vn) * 1000000)").cast("double") / F.lit(10.0)
    both = F.col("_p").isNotNull() & F.col("_v").isNotNull()
    return joined.select(
        "title_id",
        F.when(both, combined).when(F.col("_p").isNotNull(), F.col("_pr")).otherwise(F.col("_vr"))
        .alias("rating"),
        F.when(both, F.col("_pv") + F.col("_vn")).when(F.col("_p").isNotNull(), F.col("_pv"))
        .otherwise(F.col("_vn")).cast("bigint").alias("votes"),
        F.when(both, F.lit("merged")).when(F.col("_p").isNotNull(), F.lit("published"))
        .otherwise(F.lit("votes")).alias("source"))


def ratings_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the refreshed ratings table to ``<out>/ratings`` and return it.

    The table holds the published ratings with the current votes folded in.

    The table is replaced on each run and depends on the two inputs alone, so
    a rerun or a restart after a stop gives the same table.
    """
    out = out_dir or new_work_dir(spark, "ratings_merge")
    merged = merge_ratings(read_table(spark, base, "ratings"),
                           ratings_from_votes(spark, base))
    merged.write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


RATINGS_MERGE_SQL = f"""WITH {_FROM_VOTES_SQL}
SELECT coalesce(p.title_id, v.title_id) AS title_id,
       CASE WHEN p.title_id IS NOT NULL AND v.title_id IS NOT NULL THEN
              CAST((20 * (CAST(CAST(p.rating AS DECIMAL(12, 6)) * 1000000 AS BIGINT) * p.votes
                          + v.score_sum * 1000000) + (p.votes + v.votes) * 1000000)
                   // (2 * (p.votes + v.votes) * 1000000) AS DOUBLE) / 10
            WHEN p.title_id IS NOT NULL THEN p.rating ELSE v.rating END AS rating,
       CAST(CASE WHEN p.title_id IS NOT NULL AND v.title_id IS NOT NULL THEN p.votes + v.votes
            WHEN p.title_id IS NOT NULL THEN p.votes ELSE v.votes END AS BIGINT) AS votes,
       CASE WHEN p.title_id IS NOT NULL AND v.title_id IS NOT NULL THEN 'merged'
            WHEN p.title_id IS NOT NULL THEN 'published' ELSE 'votes' END AS source
FROM ratings p FULL JOIN from_votes v ON p.title_id = v.title_id
"""


def reconcile_ratings(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Titles whose rating or votes differ between two ratings tables, or that one lacks."""
    e = expected.select("title_id", F.col("rating").alias("expected_rating"),
                        F.col("votes").alias("expected_votes"), F.lit(True).alias("_e"))
    a = actual.select("title_id", F.col("rating").alias("actual_rating"),
                      F.col("votes").alias("actual_votes"), F.lit(True).alias("_a"))
    j = e.join(a, "title_id", "full")
    both = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    side = (F.when(both, F.lit("both")).when(F.col("_e").isNotNull(), F.lit("expected_only"))
            .otherwise(F.lit("actual_only")))
    differs = ~both | ~F.col("expected_rating").eqNullSafe(F.col("actual_rating")) \
        | ~F.col("expected_votes").eqNullSafe(F.col("actual_votes"))
    return j.where(differs).select(
        "title_id", side.alias("side"), "expected_rating", "expected_votes", "actual_rating",
        "actual_votes",
        F.when(both, F.col("actual_rating") - F.col("expected_rating")).alias("rating_gap"))


def ratings_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Published ratings against ratings recomputed from votes, every disagreement listed."""
    return reconcile_ratings(read_table(spark, base, "ratings"), ratings_from_votes(spark, base))


RATINGS_RECONCILE_SQL = f"""WITH {_FROM_VOTES_SQL}
SELECT coalesce(p.title_id, v.title_id) AS title_id,
       CASE WHEN p.title_id IS NOT NULL AND v.title_id IS NOT NULL THEN 'both'
            WHEN p.title_id IS NOT NULL THEN 'expected_only' ELSE 'actual_only' END AS side,
       p.rating AS expected_rating, p.votes AS expected_votes,
       v.rating AS actual_rating, v.votes AS actual_votes,
       CASE WHEN p.title_id IS NOT NULL AND v.title_id IS NOT NULL THEN v.rating - p.rating END AS rating_gap
FROM ratings p FULL JOIN from_votes v ON p.title_id = v.title_id
WHERE p.title_id IS NULL OR v.title_id IS NULL OR p.rating <> v.rating OR p.votes <> v.votes
"""


def daily_vote_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of casting: valid events, distinct voters and titles, mean score."""
    clean = clean_events(read_table(spark, base, "user_votes"))
    return clean.groupBy(utc_day("voted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("user_id").cast("bigint").alias("voters"),
        F.count_distinct("title_id").cast("bigint").alias("titles"),
        F.avg("score").alias("mean_score"))


_DAY = "CAST(timezone('UTC', voted_at) AS DATE)"

DAILY_VOTE_TOTALS_SQL = f"""WITH {_CLEAN_SQL}
SELECT {_DAY} AS day, count(*) AS votes, count(DISTINCT user_id) AS voters,
       count(DISTINCT title_id) AS titles, avg(score) AS mean_score
FROM clean GROUP BY 1
"""


def late_vote_report(spark: SparkSession, base: str,
                     lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per UTC day of casting: events, events arriving late, and the longest delay."""
    events = distinct_events(read_table(spark, base, "user_votes"))
    delay = F.unix_micros("received_at") - F.unix_micros("voted_at")
    return events.groupBy(utc_day("voted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(lateness_seconds * 1_000_000)).cast("bigint").alias("late_events"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


LATE_VOTE_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM user_votes)
SELECT {_DAY} AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(voted_at) > 3600000000) AS late_events,
       CAST(floor(max(epoch_us(received_at) - epoch_us(voted_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
"""


def arrivals_for_closed_days(clean: DataFrame) -> DataFrame:
    """Per UTC day of arrival: events, those cast on earlier days, and what rewriting these days touches.

    ``closed_days`` counts the earlier days that got events and ``stored_events`` the events
    they already held.  The log is first reduced to counts per day of casting and arrival.
    """
    counts = clean.groupBy(utc_day("received_at").alias("batch_day"), utc_day("voted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("day").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    late = F.col("day") < F.col("batch_day")
    return (counts.withColumn("held", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .groupBy("batch_day").agg(
                F.sum("n").alias("events"),
                F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_events"),
                F.count_if(late).alias("closed_days"),
                F.sum(F.when(late, F.col("held")).otherwise(0)).alias("stored_events")))


ARRIVALS_FOR_CLOSED_DAYS_SQL = f"""WITH {_CLEAN_SQL},
e AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS batch_day, {_DAY} AS day FROM clean),
closed AS (SELECT DISTINCT batch_day, day FROM e WHERE day < batch_day),
held AS (SELECT c.batch_day, count(*) AS stored FROM closed c
         JOIN e ON e.day = c.day AND e.batch_day < c.batch_day GROUP BY 1)
SELECT e.batch_day, count(*) AS events, count(*) FILTER (WHERE e.day < e.batch_day) AS late_events,
       count(DISTINCT e.day) FILTER (WHERE e.day < e.batch_day) AS closed_days,
       coalesce(any_value(held.stored), 0) AS stored_events
FROM e LEFT JOIN held ON held.batch_day = e.batch_day GROUP BY e.batch_day
"""


def votes_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Events, valid events and mean valid score per normalised client."""
    events = distinct_events(read_table(spark, base, "user_votes"))
    ok = valid_score("score")
    return events.groupBy(normalize_client("client").alias("client")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(ok).cast("bigint").alias("valid_events"),
        F.avg(F.when(ok, F.col("score"))).alias("mean_score"))


VOTES_BY_CLIENT_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM user_votes)
SELECT nullif(lower(regexp_replace(client, '^\s+|\s+$', '', 'g')), '') AS client, count(*) AS events,
       count(*) FILTER (WHERE score BETWEEN 1 AND 10) AS valid_events,
       avg(score) FILTER (WHERE score BETWEEN 1 AND 10) AS mean_score
FROM e GROUP BY 1
"""


def vote_log_changes(spark: SparkSession, base: str) -> DataFrame:
    """What cleaning changes in the vote log: rows only in the raw log, replays included, and rows only in the clean one."""
    raw = read_table(spark, base, "user_votes").select(*VOTE_COLUMNS)
    return table_diff_by_ranges(raw, clean_events(raw))


VOTE_LOG_CHANGES_SQL = f"""
WITH raw AS (SELECT {", ".join(VOTE_COLUMNS)} FROM user_votes),
cleaned AS (SELECT {", ".join(VOTE_COLUMNS)} FROM ({VOTE_LOG_DEDUPE_SQL}))
SELECT 'expected_only' AS side, * FROM (SELECT * FROM raw EXCEPT ALL SELECT * FROM cleaned)
UNION ALL SELECT 'actual_only', * FROM (SELECT * FROM cleaned EXCEPT ALL SELECT * FROM raw)
"""


def vote_delay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per client, the exact delays in microseconds within which half, 90, 99 and 99.9 percent of its votes arrive."""
    delay = F.unix_micros("received_at") - F.unix_micros("voted_at")
    delays = distinct_events(read_table(spark, base, "user_votes")).select(normalize_client("client").alias("client"), delay.alias("delay"))
    shares = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100), "p999": Fraction(999, 1000)}
    return exact_percentiles(delays, "client", "delay", shares).withColumnRenamed("n", "events")


VOTE_DELAY_PERCENTILES_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM user_votes),
d AS (SELECT nullif(lower(regexp_replace(client, '^\s+|\s+$', '', 'g')), '') AS client,
             epoch_us(received_at) - epoch_us(voted_at) AS delay FROM e),
n AS (SELECT *, row_number() OVER (PARTITION BY client ORDER BY delay) AS r, count(*) OVER (PARTITION BY client) AS n FROM d)
SELECT client, n AS events, max(delay) FILTER (WHERE r = (n + 1) // 2) AS p50, max(delay) FILTER (WHERE r = (n * 9 + 9) // 10) AS p90,
       max(delay) FILTER (WHERE r = (n * 99 + 99) // 100) AS p99, max(delay) FILTER (WHERE r = (n * 999 + 999) // 1000) AS p999,
       max(delay) AS longest
FROM n GROUP BY client, n
"""


def trending_titles_weekly(spark: SparkSession, base: str, k: int = TRENDING_LENGTH) -> DataFrame:
    """The k most voted titles of each week (weeks start on Monday, UTC)."""
    clean = clean_events(read_table(spark, base, "user_votes"))
    weekly = clean.groupBy(week_start(utc_day("voted_at")).alias("week_start"), "title_id").agg(
        F.count(F.lit(1)).alias("votes"))
    top = top_k_per_group(weekly, ["week_start"], [F.col("votes").desc(), F.col("title_id").asc()], k)
    named = lookup(top, read_table(spark, base, "titles"), "title_id", ["primary_title"])
    return named.select("week_start", "rank", "title_id", "primary_title", "votes")


TRENDING_TITLES_WEEKLY_SQL = f"""WITH {_CLEAN_SQL},
w AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, title_id, count(*) AS votes
      FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY votes DESC, title_id) AS rn FROM w)
SELECT r.week_start, CAST(r.rn AS BIGINT) AS rank, r.title_id, t.primary_title, r.votes
FROM r LEFT JOIN titles t ON t.title_id = r.title_id WHERE r.rn <= 10
"""


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user: events, valid votes, titles voted, re-votes, first and last vote time."""
    events = distinct_events(read_table(spark, base, "user_votes"))
    ok = valid_score("score")
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(ok).cast("bigint").alias("valid_votes"),
        F.count_distinct(F.when(ok, F.col("title_id"))).cast("bigint").alias("titles"),
        F.min(F.when(ok, F.col("voted_at"))).alias("first_vote"),
        F.max(F.when(ok, F.col("voted_at"))).alias("last_vote"),
    ).select("user_id", "events", "valid_votes", "titles",
             (F.col("valid_votes") - F.col("titles")).alias("revotes"), "first_vote", "last_vote")


USER_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_votes)
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE score BETWEEN 1 AND 10) AS valid_votes,
       count(DISTINCT title_id) FILTER (WHERE score BETWEEN 1 AND 10) AS titles,
       count(*) FILTER (WHERE score BETWEEN 1 AND 10)
         - count(DISTINCT title_id) FILTER (WHERE score BETWEEN 1 AND 10) AS revotes,
       min(voted_at) FILTER (WHERE score BETWEEN 1 AND 10) AS first_vote,
       max(voted_at) FILTER (WHERE score BETWEEN 1 AND 10) AS last_vote
FROM e GROUP BY user_id
"""


def revote_changes(spark: SparkSession, base: str) -> DataFrame:
    """How users changed their score on titles they voted on more than once."""
    clean = clean_events(read_table(spark, base, "user_votes"))
    order = F.struct("voted_at", "vote_id", "score")
    return (clean.groupBy("user_id", "title_id").agg(
        F.count(F.lit(1)).alias("n_votes"), F.min(order).alias("_f"), F.max(order).alias("_l"))
        .where(F.col("n_votes") >= 2)
        .select("user_id", "title_id", "n_votes", F.col("_f.score").alias("first_score"),
                F.col("_l.score").alias("last_score"),
                (F.col("_l.score") - F.col("_f.score")).alias("change")))


REVOTE_CHANGES_SQL = f"""WITH {_CLEAN_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, title_id ORDER BY voted_at, vote_id) AS a,
             row_number() OVER (PARTITION BY user_id, title_id ORDER BY voted_at DESC, vote_id DESC) AS z,
             count(*) OVER (PARTITION BY user_id, title_id) AS n_votes FROM clean)
SELECT user_id, title_id, max(n_votes) AS n_votes, max(score) FILTER (WHERE a = 1) AS first_score,
       max(score) FILTER (WHERE z = 1) AS last_score,
       max(score) FILTER (WHERE z = 1) - max(score) FILTER (WHERE a = 1) AS change
FROM o WHERE n_votes >= 2 GROUP BY user_id, title_id
"""


def score_distribution_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Current scores per title type and their share of the type's current votes."""
    current = latest_scores(read_table(spark, base, "user_votes"))
    # Count per (title, score) before joining: at most ten rows per title reach the join, so a
    # title holding a large share of all votes no longer skews it.
    per_title = current.groupBy("title_id", "score").agg(F.count(F.lit(1)).alias("_n"))
    types = read_table(spark, base, "titles").select("title_id", "type")
    counts = (per_title.join(types, "title_id", "inner").groupBy("type", "score")
              .agg(F.sum("_n").cast("bigint").alias("votes")))
    type_total = F.sum("votes").over(Window.partitionBy("type"))
    return counts.withColumn("share", percentage("votes", type_total))


SCORE_DISTRIBUTION_BY_TYPE_SQL = f"""WITH {_CURRENT_SQL},
c AS (SELECT t.type, cur.score, count(*) AS votes FROM current cur JOIN titles t USING (title_id)
      GROUP BY t.type, cur.score)
SELECT type, score, votes,
       CAST(round(CAST(CAST(votes AS DOUBLE) / sum(votes) OVER (PARTITION BY type) * 100.0
                       AS DECIMAL(38, 10)), 4) AS DOUBLE) AS share
FROM c
"""


def weighted_rank_from_votes(spark: SparkSession, base: str, m: float = 25000.0,
                             k: int = 250) -> DataFrame:
    """The k best movies by Bayesian rating computed from users' current votes.

    The prior is ``sum(score_sum) / sum(votes)`` over the candidate movies,
    which equals the vote-weighted mean of their mean scores, in exact integers.
    The prior and the scores share one key-only join; titles are named for
    the ``k`` winners only, against a broadcast of at most ``k`` rows.
    """
    from_votes = ratings_from_votes(spark, base)
    movies = read_table(spark, base, "titles").where(F.col("type") == F.lit("movie"))
    cand = movies.select("title_id").join(
        from_votes.select("title_id", "votes", "score_sum", "mean_score"), "title_id")
    prior = cand.agg(ratio_mean("score_sum", "votes")).scalar()
    scored = cand.withColumn("weighted_rating", bayes_score("mean_score", "votes", prior, m))
    order = [F.col("weighted_rating").desc(), F.col("title_id").asc()]
    top = top_k(scored, order, k)
    named = movies.select("title_id", "primary_title").join(F.broadcast(top), "title_id", "inner")
    ranked = number_small(top_k(named, order, k), order, "rank")
    return ranked.select("rank", "title_id", "primary_title", "votes", "weighted_rating").orderBy("rank")


WEIGHTED_RANK_FROM_VOTES_SQL = f"""WITH {_FROM_VOTES_SQL},
cand AS (SELECT t.title_id, t.primary_title, v.votes, v.score_sum, v.mean_score
         FROM titles t JOIN from_votes v USING (title_id) WHERE t.type = 'movie'),
p AS (SELECT CAST(sum(score_sum) AS DOUBLE) / CAST(sum(votes) AS DOUBLE) AS prior FROM cand),
s AS (SELECT cand.*, CAST(votes AS DOUBLE) / (CAST(votes AS DOUBLE) + 25000.0::DOUBLE) * mean_score
               + 25000.0::DOUBLE / (CAST(votes AS DOUBLE) + 25000.0::DOUBLE) * prior AS weighted_rating
      FROM cand, p)
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, title_id) AS BIGINT) AS rank,
       title_id, primary_title, votes, weighted_rating
FROM s ORDER BY weighted_rating DESC, title_id LIMIT 250
"""


def similar_titles(spark: SparkSession, base: str, min_shared: int = 3, k: int = 10) -> DataFrame:
    """For each title the titles whose voters overlap most with its own, for "people also voted on"."""
    current = current_votes(clean_events(read_table(spark, base, "user_votes")))
    found = most_similar(current, "title_id", "user_id", min_shared, k)
    return found.select(F.col("member").alias("title_id"), "rank", F.col("similar").alias("similar_title_id"),
                        F.col("shared").alias("shared_voters"), "similarity")


SIMILAR_TITLES_SQL = f"""
WITH {_CURRENT_SQL},
sizes AS (SELECT title_id, count(*) AS n FROM current GROUP BY title_id),
pairs AS (SELECT x.title_id, y.title_id AS similar_title_id, count(*) AS shared_voters
          FROM current x JOIN current y ON x.user_id = y.user_id AND x.title_id <> y.title_id
          GROUP BY ALL HAVING count(*) >= 3)
SELECT p.title_id, row_number() OVER (PARTITION BY p.title_id
         ORDER BY shared_voters / (a.n + b.n - shared_voters) DESC, similar_title_id) AS rank,
       similar_title_id, shared_voters, shared_voters / (a.n + b.n - shared_voters) AS similarity
FROM pairs p JOIN sizes a ON a.title_id = p.title_id JOIN sizes b ON b.title_id = similar_title_id
QUALIFY rank <= 10
"""
