from __future__ import annotations

import random
import re
from collections import Counter

from marquee.llm import rules


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_python(documents):
    rng = random.Random(2)
    rows = [(1, None), (2, ""), (3, "\n\n \n"), (4, "a\na\n a\na"), (5, "é# <b>\r\né# <b>\r\n"), (6, "x " * 50), (7, "\n")]
    for i in range(200):
        rows.append((100 + i, "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "一"]) for _ in range(rng.randint(0, 160)))))
    found = {r.doc_id: r for r in rules.rule_ledger(documents(rows)).collect()}
    for i, text in rows:
        assert tuple(found[i])[1:6] == measure(text), repr(text)


def test_policies_and_ablations_read_the_ledger_only(spark):
    bits = {name: 1 << place for place, name in enumerate(rules.RULES)}
    rows = [(0,), (bits["few_words"],), (bits["few_words"] | bits["symbols"],), (bits["symbols"],), (bits["symbols"],)]
    ledger = spark.createDataFrame(rows, "failed_rules long")
    assert ledger.where(rules.passes("base")).count() == 3
    assert ledger.where(rules.passes("v1")).count() == 1
    found = {r.rule: (r.broken_by, r.only_rule_for) for r in rules.ablations(ledger, "v1").collect()}
    assert found["symbols"] == (3, 2) and found["few_words"] == (2, 1) and found["capitals"] == (0, 0)


def test_empty_table(documents):
    assert rules.rule_ledger(documents([])).count() == 0
