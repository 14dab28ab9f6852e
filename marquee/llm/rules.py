"""Quality rules with a ledger: measure once, judge under any policy.

Every document's measurements are taken in one pass and each rule that it breaks sets
one bit.  A policy is a set of rules with a version name; whether it keeps a document is
one bitwise test on the ledger, so policies can be added, compared and ablated without
reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import find_lines, find_words, hash_spans, mix, repeats, text_blocks, window_hashes

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_small",
            "n_stutters")

#: Each rule's bit is its place in this list; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "n_capitals > n_small",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "stutter": "5 * n_stutters > n_words",
}

#: Policies by version: the rules that a document must not break.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds]
    return total[1:] - total[:-1]


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = find_words(texts)
    count, owner = len(texts), words.texts()
    data, bounds = words.data, words.bounds
    line_starts, line_ends, line_owner = find_lines(data, bounds)
    held = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[held], line_ends[held], line_owner[held]
    again = np.zeros(0, bool)
    if len(line_starts):
        found, first = repeats(mix(hash_spans(data, line_starts, line_ends), line_owner.astype(np.uint64)))
        again = found & ~first
    covered = np.zeros(len(owner), np.int64)
    if len(owner) >= _WINDOW:
        start = np.flatnonzero(owner[:len(owner) - _WINDOW + 1] == owner[_WINDOW - 1:])
        found, _ = repeats(mix(window_hashes(words.hashes, _WINDOW)[start], owner[start].astype(np.uint64)))
        change = np.zeros(len(owner) + 1, np.int64)
        change[start[found]] += 1
        change[start[found] + _WINDOW] -= 1
        covered = np.cumsum(change[:-1]) > 0
    stutter = np.zeros(len(owner), bool)
    stutter[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    characters = (np.cumsum(in_word[:-1]) > 0) & (data & 0xC0 != 0x80)
    return {"n_words": np.diff(words.first), "word_chars": _sums(characters, bounds), "n_symbols": _sums(_SYMBOLS[data], bounds),
            "n_dup_lines": np.bincount(line_owner[again], minlength=count),
            "n_repeat_words": _sums(covered, words.first), "n_lines": np.bincount(line_owner, minlength=count),
            "n_capitals": _sums(_CAPITALS[data], bounds), "n_small": _sums(_SMALL[data], bounds),
            "n_stutters": _sums(stutter, words.first)}


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            found = _measure(block.column("text"))
            yield pa.RecordBatch.from_pydict({"id": block.column("id")} | {m: pa.array(found[m], pa.int64()) for m in MEASURES})


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return each row's id, its measurements and ``failed_rules``, one bit per rule of ``RULES``.

    A null text measures zero throughout.  Repeated rows are measured each; null ids are kept.
    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text,
    ``n_repeat_words`` the words in windows of eight that the text holds at least twice.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(_measured, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
            for place, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed).withColumnRenamed("id", id_column)


def policy_mask(policy: str) -> int:
    return sum(1 << place for place, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a ledger row keeps all rules of a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that break it, and those that would pass without it.

    The ledger is first counted by its bit patterns, of which there are few.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << place).cast("long").alias("bit"))
                               for place, name in enumerate(RULES) if name in POLICIES[policy]]))
    broken = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (patterns.select("bits", "count", rule.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(broken, F.col("count"))), F.lit(0)).alias("broken_by"),
                 F.coalesce(F.sum(F.when(F.col("r.bit") == F.col("bits"), F.col("count"))), F.lit(0)).alias("only_rule_for")))
