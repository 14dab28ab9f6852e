"""A text quality classifier trained without labels.

1. *Labellers.*  Simple heuristics each vote that a text is bad, good, or abstain.
2. *Their accuracies.*  Expectation maximisation over the vote patterns of all documents
   estimates how often each labeller gives each vote on good and on bad texts, and with
   that each pattern's probability of being good.  There are at most 3 to the power of
   the number of labellers patterns, so only their counts leave the cluster.
3. *Scorer.*  The posterior labels of a bounded sample train a logistic model on hashed
   word features, which judges what the heuristics do not see.  It scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Words, find_words, mix, repeats, text_blocks, window_hashes

FEATURES = 4096
#: Three features a word take more memory than the words themselves.
_BLOCK_BYTES = 2 << 20
_ABSTAIN, _GOOD, _BAD = 0, 1, 2
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]=_~^@\\", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?#*$%&|;:", np.uint8))

#: Each labeller's measure (a share), the value up to which it votes good and from which it votes bad.
LABELLERS: dict[str, tuple[float, float]] = {
    "symbols": (0.002, 0.02),
    "capitals": (0.15, 0.5),
    "marked_words": (0.02, 0.2),
    "repeated_pairs": (0.1, 0.4),
    "stutter": (0.02, 0.15),
    "lone_marks": (0.005, 0.1),
}


def _shares(words: Words) -> np.ndarray:
    """The measure of every labeller (columns) for every text (rows)."""
    def per_word(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        return total[words.ends] - total[words.starts]

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[words.first]
        return total[1:] - total[:-1]

    owner, sizes = words.texts(), words.ends - words.starts
    capitals, small = per_text(per_word(_CAPITAL)), per_text(per_word(_SMALL))
    count, characters = np.maximum(np.diff(words.first), 1), np.maximum(per_text(sizes), 1)
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    marked = _MARK[words.data[words.ends - 1]]
    return np.stack([per_text(per_word(_SYMBOL)) / characters, capitals / np.maximum(capitals + small, 1),
                     per_text(marked) / count, per_text(_seen_pairs(words, owner)) / count,
                     per_text(same) / count, per_text(marked & (sizes == 1)) / count], axis=1)


def _seen_pairs(words: Words, owner: np.ndarray) -> np.ndarray:
    """Whether each word and the next one stood together earlier in the text."""
    seen = np.zeros(len(owner), bool)
    if len(owner) > 1:
        again, first = repeats(mix(window_hashes(words.hashes, 2), owner[:-1].astype(np.uint64)))
        seen[:-1] = again & ~first & (owner[1:] == owner[:-1])
    return seen


def vote_patterns(words: Words) -> np.ndarray:
    """All labellers' votes on each text as one number in base 3."""
    shares = _shares(words)
    good, bad = np.array(list(LABELLERS.values())).T
    votes = np.where(shares >= bad, _BAD, np.where(shares <= good, _GOOD, _ABSTAIN))
    votes[np.diff(words.first) == 0] = _BAD
    return votes @ 3 ** np.arange(len(LABELLERS))


def estimate_posteriors(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, given how often each occurs.

    Starts from "bad if any labeller says so" and alternates between estimating the
    labellers' habits on good and bad texts and judging the patterns by them.
    """
    votes = np.arange(len(counts))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((votes == _BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            habits = np.stack([[weight[votes[:, k] == v].sum() for v in range(3)] for k in range(votes.shape[1])]) + 0.5
            habits /= habits.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.log(habits[np.arange(votes.shape[1]), votes]).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def _features(words: Words) -> np.ndarray:
    """Three hashed features for each word: its ending, its form, and whether it repeats its context."""
    owner, sizes = words.texts(), words.ends - words.starts
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(sizes > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    first = words.data[words.starts]
    kind = np.where(_CAPITAL[first], 1, np.where(_SMALL[first], 2, np.where(first >= 128, 3, 4)))
    same = np.zeros(len(owner), np.int64)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    context = 2 * _seen_pairs(words, owner) + same
    capital_end = _CAPITAL[words.data[words.ends - 1]] & (sizes > 1)
    form = (np.minimum(sizes, 15) * 8 + kind) * 2 + capital_end
    parts = [mix(last, before), mix(form.astype(np.uint64), np.full(len(owner), 1, np.uint64)),
             mix(context.astype(np.uint64), np.full(len(owner), 2, np.uint64))]
    return np.stack([part % np.uint64(FEATURES) for part in parts], axis=1).astype(np.int64)


def _fit(slots: np.ndarray, shares: np.ndarray, owner: np.ndarray, target: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Logistic regression on feature shares by gradient descent with momentum; the last weight is the constant.

    The text ``owner[i]`` has the share ``shares[i]`` of the feature ``slots[i]``.
    """
    used, column = np.unique(slots, return_inverse=True)
    table = np.zeros((len(target), len(used) + 1), np.float32)
    table[owner, column] = np.sqrt(shares, dtype=np.float32)
    table[:, -1] = 1
    target = target.astype(np.float32)
    fitted = np.zeros(table.shape[1], np.float32)
    speed = np.zeros_like(fitted)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(table @ fitted, -30, 30))) - target
        speed = np.float32(0.9) * speed - np.float32(2) * (error @ table / np.float32(max(len(table), 1)))
        fitted += speed
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[np.append(used, FEATURES).astype(np.int64)] = fitted
    return weights


@dataclass
class QualityModel:
    """Weights of the scorer, and the posterior of every vote pattern."""

    weights: np.ndarray
    posteriors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; texts without words score 0."""
        words = find_words(texts)
        count = np.diff(words.first)
        out = np.zeros(len(count))
        if len(words.starts):
            owner = np.repeat(words.texts(), 3)
            cells, times = np.unique(owner * FEATURES + _features(words).ravel(), return_counts=True)
            text = cells // FEATURES
            values = np.sqrt(times / (3 * count[text])) * self.weights[cells % FEATURES]
            out = np.bincount(text, values, minlength=len(count)) + self.weights[-1]
        return np.where(count > 0, 1 / (1 + np.exp(-np.clip(out, -30, 30))), 0.0)

    def score(self, text: Column) -> Column:
        """A column with the score of every text."""
        sent = self

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_pydict({"text": texts})
            return pa.array(np.concatenate([np.zeros(0)] + [sent.scores(b.column("text")) for b in text_blocks(batch, size=_BLOCK_BYTES)]))

        return quality(text)


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(3 ** len(LABELLERS), np.int64)
    for batch in batches:
        for block in text_blocks(batch, size=_BLOCK_BYTES):
            total += np.bincount(vote_patterns(find_words(block.column("text"))), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"pattern": pa.array(used, pa.int64()), "n": pa.array(total[used])})


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's vote pattern, the features that it has and their shares."""
    for batch in batches:
        for block in text_blocks(batch, size=_BLOCK_BYTES):
            words = find_words(block.column("text"))
            features, patterns = _features(words), vote_patterns(words)
            found = [np.unique(features[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_pydict({
                "pattern": pa.array(patterns),
                "slots": pa.array([slots.astype(np.uint16).tobytes() for slots, _ in found], pa.binary()),
                "shares": pa.array([(times / max(1, times.sum())).astype(np.float16).tobytes() for _, times in found], pa.binary())})


def hash_bound(sample: int, total: int) -> int:
    """The 64-bit hash up to which ``sample`` of ``total`` evenly spread hashes are expected."""
    return min(1 << 64, (sample << 64) // max(1, total)) - (1 << 63) - 1


def training_texts(texts: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` different values of ``text``, chosen by their hash; copies count once."""
    code = F.xxhash64("text")
    total = texts.where("text is not null").agg(F.approx_count_distinct(code)).first()[0]
    return texts.where("text is not null").where(code <= F.lit(hash_bound(sample, total)).cast("long")).distinct()


def train(documents: DataFrame, text_column: str = "text", sample: int = 4000) -> QualityModel:
    """Estimate the labellers' accuracies on all documents and fit the scorer.

    The scorer sees about ``sample`` different texts, chosen by their hash; this bound keeps
    the fit within the memory of the job's driver.  An empty table gives a model that scores
    every text with words 0.5.
    """
    texts = documents.select(F.col(f"`{text_column}`").alias("text"))
    counts = np.zeros(3 ** len(LABELLERS), np.int64)
    for pattern, n in texts.mapInArrow(_count_patterns, "pattern long, n long").groupBy("pattern").sum("n").collect():
        counts[pattern] = n
    posteriors = estimate_posteriors(counts)
    rows = training_texts(texts, sample).mapInArrow(_training_rows, "pattern long, slots binary, shares binary").limit(2 * sample).toArrow()
    slots, shares = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("slots", np.uint16), ("shares", np.float16)))
    owner = np.repeat(np.arange(len(rows)), np.asarray(pc.binary_length(rows["slots"])) // 2)
    return QualityModel(_fit(slots, shares, owner, posteriors[np.asarray(rows["pattern"], np.int64)]), posteriors)


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """Return each row's id, its ``quality`` from 0 to 1 and whether it is ``kept``.

    Null, empty and blank texts score 0.  Repeated rows get equal scores; null ids are kept.
    """
    model = train(documents, text_column)
    return (documents.select(F.col(f"`{id_column}`"), model.score(F.col(f"`{text_column}`")).alias("quality"))
            .withColumn("kept", F.col("quality") >= threshold))


def drop_low_quality(documents: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """Keep the documents that the classifier accepts, with all their columns."""
    model = train(documents, text_column)
    return documents.where(model.score(F.col(f"`{text_column}`")) >= threshold)
