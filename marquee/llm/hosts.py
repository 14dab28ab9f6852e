"""URL filters: host and path rules, and a word model for the addresses that no rule covers.

Host names run words together.  A unigram model of the pages' own words splits each label
into its most probable words (Viterbi), and multinomial naive Bayes weighs the words of host
and path.  The model learns from the pages themselves: a page whose host names an unwanted
subject counts as an example to block, any other as one to allow, so words that come along
with the unwanted ones gain weight as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from marquee.session import checkpoint_root

#: Words that name subjects unwanted in a training corpus.
UNWANTED = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "cheap", "clickbait", "crack", "cracked", "dating",
    "escort", "escorts", "gambling", "hentai", "keygen", "lottery", "malware", "nude", "nudes", "phishing", "pills", "poker",
    "porn", "porno", "roulette", "sex", "sexy", "slots", "spam", "spyware", "tracker", "tracking", "viagra", "warez",
    "webcam", "xxx")
#: Other words that addresses often join to them.
_COMMON = ("best", "buy", "farm", "free", "game", "games", "hot", "live", "mail", "news", "online", "shop", "site", "store",
           "track", "web", "win", "world")
_LONGEST = 24
_SMOOTHING = 0.1
#: Evidence is added up in whole billionths, so that the order of rows cannot change a verdict.
_UNIT = 1_000_000_000
_TOKENS = re.compile(r"[^\W\d_]+|\d+")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) that covers a host, or its parent domain, and begins its path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def word_counts(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every ``word`` of the pages' texts and its ``count``."""
    text = F.regexp_replace(F.lower(F.col(f"`{html_column}`")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(2, _LONGEST))
    return words.groupBy("word").count()


def _names(text: str) -> list[str]:
    """The unbroken names in a host or path; numbers count as one word."""
    return ["0" if token.isdigit() else token for token in _TOKENS.findall(text.lower())]


class Segmenter:
    """Splits concatenated names into their most probable words.

    ``counts`` may hold a part of the words only; ``total`` and ``distinct`` then tell how many words
    there are in all, and how many different ones that are not in ``counts``.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None, distinct: int = 0):
        total = (sum(counts.values()) if total is None else total) + 1
        known = dict.fromkeys(UNWANTED + _COMMON, max(10, total // 10_000))
        for word, count in counts.items():
            known[word] = max(known.get(word, 0), count)
        self._base = log(total + 10_000 * (len(known) + distinct))
        self._cost = {word: self._base - log(count) for word, count in known.items()}
        # A stretch of unknown letters costs more than any word, and more the longer it is.
        self._unknown = self._base + 3

    def split(self, name: str, counts: Iterable[tuple[str, int]] = ()) -> tuple[str, ...]:
        """The most probable words of one name; ``counts`` has words in it that the segmenter does not hold."""
        return self._search(name, {word: self._base - log(count) for word, count in counts} | self._cost)

    def _search(self, name: str, cost: dict[str, float]) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = [(best[start][0] + cost.get(name[start:end], self._unknown + 2 * (end - start)), start)
                       for start in range(max(0, end - _LONGEST), end)]
            best.append(min(options))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> tuple[str, ...]:
        """The words of a host and a path; numbers count as one word."""
        return tuple(word for name in _names(host) + _names(path) for word in self.split(name))


@F.arrow_udf(ArrayType(StringType()))
def _names_in(texts: pa.Array) -> pa.Array:
    return pa.array([_names(text) for text in texts.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(ArrayType(StringType()))
def _parts_of(names: pa.Array) -> pa.Array:
    """All different stretches of 2 to 24 letters of each name."""
    return pa.array([list({name[start:end] for start in range(len(name)) for end in range(start + 2, min(start + _LONGEST, len(name)) + 1)})
                     for name in names.to_pylist()], pa.list_(pa.string()))


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into its most probable words, given the counts of all ``words``.

    Returns ``name``, its ``words`` and whether one of them is ``unwanted``.  The counts
    of all parts of a name are looked up by a join, so the number of words has no bound.
    """
    fixed = sorted(set(UNWANTED + _COMMON))
    held = {row["word"]: row["count"] for row in words.where(F.col("word").isin(fixed)).collect()}
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    segmenter, unwanted = Segmenter(held, total, distinct - len(held)), frozenset(UNWANTED)
    # Parts carry a short key in place of the name.  Two names with one key only see each other's words as well, which fit neither.
    names = names.withColumn("key", F.xxhash64("name"))
    known = (names.where("length(name) > 1").select("key", F.explode(_parts_of("name")).alias("word")).join(words.where(~F.col("word").isin(fixed)), "word")
             .groupBy("key").agg(F.collect_list(F.struct("word", "count")).alias("known")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segmenter.split(name, [(part["word"], part["count"]) for part in known or ()])
                     for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "name": batch.column("name"), "words": pa.array(found, pa.list_(pa.string())),
                "unwanted": pa.array([not unwanted.isdisjoint(name) for name in found], pa.bool_())})

    return names.join(known, "key", "left").select("name", "known").mapInArrow(rows, "name string, words array<string>, unwanted boolean")


def address_words(addresses: DataFrame, words: DataFrame) -> DataFrame:
    """Each distinct ``address``, how often it occurs (``n``), its ``words`` and whether it is an example to block.

    ``addresses`` has ``address``, a short key, beside ``host`` and ``path``.  Only the host's words decide
    what to block, so that words of paths are weighed by where they occur.
    """
    named = (addresses.groupBy("address").agg(F.count("*").alias("n"), F.first("host").alias("host"), F.first("path").alias("path"))
             .withColumn("in_host", _names_in("host")).withColumn("in_path", _names_in("path"))
             .select("address", "n", F.explode_outer(F.expr(
                 "concat(transform(in_host, name -> struct(name, true AS of_host)), transform(in_path, name -> struct(name, false AS of_host)))"))
                 .alias("part")).select("address", "n", "part.*").checkpoint())
    names = split_names(named.where("name is not null").select("name").distinct(), words)
    return (named.join(names, "name", "left").groupBy("address", "n")
            .agg(F.flatten(F.collect_list(names.words)).alias("words"), F.coalesce(F.max(F.col("unwanted") & F.col("of_host")), F.lit(False)).alias("blocked")))


def word_evidence(examples: DataFrame) -> tuple[DataFrame, float]:
    """How much each word speaks for blocking, and the evidence that any address starts with, as log odds.

    ``examples`` has the columns ``n``, ``words`` and ``blocked``.  Every word has counts of its own in
    the table returned (``word``, ``evidence``), so rare words never share the weight of others.
    """
    def counted(blocked: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("blocked") == blocked, F.col("n"))), F.lit(0))

    counts = (examples.select(F.explode("words").alias("word"), "blocked", "n").groupBy("word")
              .agg(counted(False).alias("allowed"), counted(True).alias("refused")).checkpoint())
    distinct, allowed, refused = counts.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("allowed", "refused")]).first()
    # Each class is smoothed towards all addresses: a rare word is no evidence just because one class is small.
    weight = _SMOOTHING * (distinct + 1)
    common = (F.col("allowed") + F.col("refused")) * F.lit(weight / max(1, allowed + refused))
    evidence = F.log((F.col("refused") + common) / F.lit(refused + weight)) - F.log((F.col("allowed") + common) / F.lit(allowed + weight))
    clean, unwanted = examples.agg(counted(False), counted(True)).first()
    return counts.select("word", evidence.alias("evidence")), log(unwanted + 1) - log(clean + 1)


def filter_urls(pages: DataFrame, block: list[str], allow: list[str], id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """Return each row's id, ``host``, ``path``, the ``rule`` that decides (or null), ``verdict`` and ``block_odds``.

    The longest fitting rule decides; without one the word model blocks addresses with odds above
    zero.  A null address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are judged alike.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col(f"`{url_column}`")
    addresses = pages.select(F.col(f"`{id_column}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    # A path begins with a slash or is empty, so host and path joined stand for one address only.
    addresses = addresses.withColumn("address", F.unhex(F.sha2(F.concat("host", "path"), 256)))
    examples = address_words(addresses.select("address", "host", "path"), word_counts(pages, html_column).checkpoint()).checkpoint()
    evidence, prior = word_evidence(examples)
    units = F.coalesce(F.sum(F.round(F.col("evidence") * _UNIT).cast("long")), F.lit(0))
    scored = (examples.select("address", F.explode_outer("words").alias("word")).join(evidence, "word", "left")
              .groupBy("address").agg((units / _UNIT + F.lit(prior)).alias("block_odds")))
    rule = matching_rule(F.col("host"), F.col("path"), block + allow)
    judged = addresses.join(scored, "address").withColumn("rule", rule)
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block)).otherwise((F.col("block_odds") > 0) & (F.col("host") != ""))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.when(blocked, "block").otherwise("allow").alias("verdict"), "block_odds")
