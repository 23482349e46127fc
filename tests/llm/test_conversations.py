"""Conversation repair against an exhaustive search over small, made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from lastmile.llm.conversations import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        rest = text.strip(SPACE)
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns, faults):
    """Cost, edits and lines of the best repair: shortest paths over (turns used, last role), ties by the edits so far."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        due = [role for role in ("user", "assistant") if role[0] in FOLLOWERS[last]]
        for role in due:
            heapq.heappush(heap, (cost + 5, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                if role and role[0] in FOLLOWERS[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for new in due:
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))


def expected_report(rows):
    turns = sorted(
        ((turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]),
    )
    known = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    faults = faults_of(turns)
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = cheapest_repair(turns, faults)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def reports(spark, rows):
    found = report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len({row["id"] for row in found})
    return {row["id"]: tuple(row)[1:] for row in found}


def made_up_chats(conversations, longest, seed):
    """Random turns, made up for the test, with every fault and odd value."""
    draw = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Go on", "Then", "", " \n", None, "Ünd so."]
    return [
        (key, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts) or draw.choice(["", None, str(draw.random()) + "."]))
        for key in range(conversations)
        for _ in range(draw.randint(1, longest))
    ]


def by_conversation(rows):
    found = {}
    for row in rows:
        found.setdefault(row[0], []).append(row)
    return found


def test_repairs_equal_exhaustive_search(spark):
    rows = made_up_chats(150, 9, 1)
    assert reports(spark, rows) == {key: expected_report(turns) for key, turns in by_conversation(rows).items()}


def test_a_long_conversation_is_repaired_across_partitions(spark):
    draw = random.Random(2)
    rows = [
        (7, turn, draw.choice(["user", "user", "assistant"]), draw.choice(["Yes.", f"Made up {turn}.", f"Cut {turn}"]))
        for turn in range(0, 1200, 2)
    ] + made_up_chats(5, 4, 3)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
        assert edits.where("id = 7 AND split").select("block").distinct().count() > 4
        found = {row["id"]: tuple(row)[1:] for row in report_repairs(edits).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {key: expected_report(turns) for key, turns in by_conversation(rows).items()}


@pytest.mark.parametrize("copies", [2, 500])
def test_equal_rows_count_once_and_their_repeats_go(spark, copies):
    rows = [(1, 1, "user", "Hi there.")] * copies + [(1, 2, "assistant", "Hello.")]
    gaps, blank, duplicate, truncated, illegal, cost, audit, _ = reports(spark, rows)[1]
    assert (gaps, blank, duplicate, truncated, illegal) == (0, 0, copies - 1, 0, copies - 1)
    assert (cost, audit) == (2 * (copies - 1), "K" + "D" * (copies - 1) + "K")


def test_repaired_turns_carry_their_text(spark):
    rows = [(1, 1, "assistant", "Good day."), (1, 3, "assistant", "How are you?")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row["edit"], row["role"], row["text"]) for row in found] == [
        ("R", "user", "Good day."), ("K", "assistant", "How are you?"),
    ]


def test_very_long_texts_and_clashing_columns(spark):
    text = "word " * 300_000
    rows = [(1, 1, "user", text + "."), (1, 2, "assistant", text)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS block", "'x' AS fault", "3 AS copies")
    (row,) = report_repairs(repair_conversations(turns)).collect()
    assert (row["truncated"], row["cost"], row["audit"]) == (1, 4, "DD")


def test_empty_table(spark):
    assert reports(spark, []) == {}
