"""Conversation repair against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import SparkSession

from spokewise.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, place string, key int"


def least_audit(turns: bytes) -> tuple[int, str]:
    """Tries every sequence of edits that costs no more than the best one so far."""
    best = (2 * len(turns), "D" * len(turns))
    roles = [" sua"[turn // 3] for turn in turns]

    def go(i: int, left: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and (not left or left in "s" * (left[0] == "s") + "ua" * len(left) and left[-1] == "a"):
            best = min(best, (cost, audit))
        after = "a" if left.endswith("u") else "u"
        go(i, left + after, cost + 5, audit + "I")
        if i == len(turns):
            return
        go(i + 1, left, cost + 2, audit + "D")
        if turns[i] % 3 < 2:
            extra = 5 * (turns[i] % 3)
            if roles[i] == after or (roles[i] == "s" and not left):
                go(i + 1, left + roles[i], cost + extra, audit + "K")
            go(i + 1, left + after, cost + extra + 1, audit + "R")

    go(0, "", 0, "")
    return best


def test_audits_equal_trying_all_edits() -> None:
    drawn = random.Random(0)
    for _ in range(1500):
        turns = bytes(drawn.choice((0, 3, 4, 6, 6, 7, 8, 9, 9, 10, 11)) for _ in range(drawn.randint(0, 6)))
        assert dialogues.find_audit(turns) == least_audit(turns)


def test_blocks_give_the_audit_of_the_whole(monkeypatch: pytest.MonkeyPatch) -> None:
    drawn = random.Random(1)
    for size in range(1, 60):
        turns = bytes(drawn.randrange(12) for _ in range(size))
        monkeypatch.setattr(dialogues, "BLOCK_TURNS", 4096)
        whole = dialogues.find_audit(turns)
        monkeypatch.setattr(dialogues, "BLOCK_TURNS", drawn.randint(1, 9))
        assert dialogues.find_audit(turns) == whole


def test_faults_and_repairs(spark: SparkSession) -> None:
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
        (2, 3, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 5, "user", " \t"), (2, 8, "tool", "No end"), (2, 9, "user", "Sure."),
        (3, None, None, None), (3, None, "user", "Why?"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in dialogues.repair_conversations(turns, ids).collect()}
    assert sorted(got, key=str) == [1, 2, 3, 4, None]

    def values(conv_id: int | None) -> tuple:
        return tuple(got[conv_id])[1:-1]

    assert values(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert values(2) == (3, 1, 1, 1, 4, 7, "KDDDR")
    assert values(3) == (0, 1, 0, 0, 1, 4, "DD")
    assert values(4) == (0, 0, 0, 0, 0, 0, "") and values(None) == (0, 0, 0, 0, 0, 0, "KK")
    texts = {1: "system:Be kind.\nuser:Hi!\nassistant:Hello.\n", 2: "user:Hi!\nassistant:Sure.", 3: "", 4: ""}
    for conv_id, text in texts.items():
        assert got[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    repaired = dialogues.apply_repairs(turns, dialogues.plan_repairs(turns)).where("conv_id = 2").collect()
    assert [(r.turn, r.edit, r.role, r.text) for r in repaired] == [(0, "K", "user", "Hi!"), (1, "R", "assistant", "Sure.")]


def test_one_long_conversation_and_an_empty_table(spark: SparkSession) -> None:
    many = spark.range(30_000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('t', id, '.') as text"
    )
    found = dialogues.repair_conversations(many, many).first()
    lines = (f"{('user', 'assistant')[i % 2]}:t{i}." for i in range(30_000))
    assert (found.cost, found.audit) == (0, "K" * 30_000)
    assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert dialogues.repair_conversations(many.limit(0), many.limit(0)).count() == 0
