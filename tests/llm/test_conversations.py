"""Conversation repair against a search over all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from metroframe.llm.conversations import Repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and result for (role, text, must go, cut off) turns: the cheapest first, then the least edits."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        steps = [(5, "I", at, x, (NAMES[x], "")) for x in AFTER[last] if x != "s"]
        if at < len(turns):
            role, text, gone, cut = turns[at]
            steps.append((2, "D", at + 1, last, None))
            if not gone:
                steps += [(1 + 5 * cut, "R", at + 1, x, (NAMES[x], text)) for x in AFTER[last] if x != "s"]
                if role[:1] and role[:1] in AFTER[last]:
                    steps.append((5 * cut, "K", at + 1, role[0], (role, text)))
        for extra, edit, place, state, turn in steps:
            heapq.heappush(heap, (cost + extra, edits + edit, place, state, out + ((turn,) if turn else ())))


def by_hand(rows):
    spaced = lambda x: " " if x is None else x
    rows = sorted(((t, spaced(r), spaced(x)) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    numbers = [x[0] for x in rows if x[0] is not None]
    counts, seen, turns = dict.fromkeys(["blank", "duplicate", "truncated"], 0), set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, out = cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_random_conversations(spark):
    # Made-up turns: every mixture of roles, faults, lost and repeated numbers.
    draw = random.Random(5)
    talks = {}
    for key in [None, *range(300)]:
        pick = lambda: (draw.choice([None, *range(8)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice(["Yes.", "No!", "Is it?", "cut", "", None, " \n", "Why", "Ends. \t"]))
        talks[key] = [pick() for _ in range(draw.randrange(1, 9))]
    rows = [(key, *x, "own column") for key, turns in talks.items() for x in turns]
    got = Repair(spark.createDataFrame(rows, SCHEMA).repartition(4)).report().collect()
    assert len(got) == len(talks)
    for row in got:
        assert tuple(row)[1:] == by_hand(talks[row["conv_id"]])


def test_repaired_turns_of_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", "x" * (i == 7) * 100_000 + f"Turn {i}.", "") for i in range(3001)]
    result = Repair(spark.createDataFrame(rows, SCHEMA)).repaired().orderBy("step").collect()
    assert "".join(r["edit"] for r in result) == "D" + "K" * 3000
    assert [r["role"] for r in result[1:]] == ["user", "assistant"] * 1500 and len(result[7]["text"]) > 100_000


def test_conversations_without_turns(spark):
    none, expected = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    got = Repair(none, expected).report().collect()
    assert {r["conv_id"] for r in got} == {4, None}
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for r in got)
    assert Repair(none).report().count() == 0
