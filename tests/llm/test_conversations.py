from __future__ import annotations

import heapq
import random
import re

import pytest

from marquee.llm.conversations import repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Try all edits in order of cost and letters; ``rows`` are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [tuple(turn) for turn in turns]
        state = (at, roles[-1:])
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*turns, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            extra = 3 * (fault == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, turns))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + new[0], (*turns, (new, text))))


def plain_report(turns):
    """The same by plain loops, for the (turn, role, text) rows of one conversation."""
    rows, seen, count = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row))
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            count[fault] += 1
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *count.values(), illegal, *cheapest(rows))


@pytest.mark.parametrize("segment", [3, 4096])
def test_agrees_with_trying_all_edits(spark, segment):
    # The turns are made up for the test.
    rng, rows = random.Random(segment), []
    for conv in [None, *range(60)]:
        for at in range(rng.randint(1, 14) if conv != 7 else 90):
            turn = rng.choice([at, at, at, at + 1, None])
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rng.random() < 0.4 else ("user", "assistant")[at % 2]
            rows.append((conv, turn, role, rng.choice(["Yes.", "No", " \n", None, f"Answer {at}.", f"Answer {at}! ", f"Part {at}", "é. "])))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5), segment=segment).collect()}
    assert len(found) == 61
    for conv, got in found.items():
        want = plain_report([row[1:] for row in rows if row[0] == conv])
        assert (*got[1:8], [tuple(turn) for turn in got.repaired]) == want


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 5)], TURNS + ", cost int")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 3, "KI", [("user", "Hi."), ("assistant", "")])
    assert found[2] == found[None] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(turns.limit(0)).count() == 0
