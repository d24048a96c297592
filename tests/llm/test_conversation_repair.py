"""Conversation repair against a search over single edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from admitlake.llm import conversation_repair
from admitlake.llm.conversation_repair import conversation_digests, repair

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def well_formed(roles):
    body = roles[1:] if roles[:1] == ["s"] else roles
    return not roles or len(body) > 0 and len(body) % 2 == 0 and all(r == "ua"[i % 2] for i, r in enumerate(body))


def may_grow(roles):
    """Whether more turns can complete these."""
    return any(well_formed(roles + rest) for rest in ([], ["a"], ["u", "a"]))


def repaired_by_search(rows):
    """Report and repaired lines of one conversation, trying edits in order of cost and then of their letters."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, [])], set()
    while True:
        cost, audit, at, turns = heapq.heappop(queue)
        roles = [r[:1] for r, _ in turns]
        if at == len(rows) and well_formed(roles):
            break
        if (at, tuple(roles[-1:]), len(roles) % 2, bool(roles)) in done:
            continue
        done.add((at, tuple(roles[-1:]), len(roles) % 2, bool(roles)))
        options = [(5, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            options.append((2, "D", at + 1, None))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                options += [(extra, "K", at + 1, (role, text))] + [(extra + 1, "R", at + 1, (new, text)) for new in ("user", "assistant")]
        for more, letter, then, turn in options:
            longer = turns + [turn] if turn else turns
            if may_grow([r[:1] for r, _ in longer]):
                heapq.heappush(queue, (cost + more, audit + letter, then, longer))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{r}:{x}" for r, x in turns)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.fixture()
def conversations():
    """Chat turns made up for the test: missing, repeated, blank and broken-off ones, odd roles and nulls."""
    draw = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in range(draw.choice([1, 2, 4, 7, 12])):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            if draw.random() < 0.6:
                role = "user" if turn % 2 == 0 else "assistant"
            text = draw.choice(["Yes.", "No!", "Why? \n", "I think", "", " \t", None, f"Fact {turn}.", f"Fact {turn}.", f"Fact {conv}é {turn}."])
            rows.append((conv, None if draw.random() < 0.05 else turn + (turn > 5), role, text))
            rows += [rows[-1]] * (draw.random() < 0.1)
    rows += [(None, 1, "user", "Hi."), (None, 2, "user", "Hi."), (None, 2, "assistant", "Hello.")]
    return rows


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_repairs_cost_least(spark, conversations, block_turns, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    repaired, report = repair(spark.createDataFrame(conversations, SCHEMA))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = {r[0]: (*r[1:], digests.get(r[0], empty)) for r in report.collect()}
    of_conv = {}
    for row in conversations:
        of_conv.setdefault(row[0], []).append(row)
    assert found == {conv: repaired_by_search(rows) for conv, rows in of_conv.items()}


def test_long_conversation_over_many_blocks(spark):
    """A conversation made up for the test, longer than several blocks, with one turn lost."""
    rows = spark.range(5000).where("id <> 2001").select(
        F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
        F.lit(1).alias("position"))
    repaired, report = repair(rows)
    row = report.first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 2)
    assert row["audit"] == "K" * 2000 + "D" + "K" * 2998
    turns = sorted(repaired.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in turns] == list(range(4998))
    assert all(r["role"] == ("user", "assistant")[i % 2] for i, r in enumerate(turns))


def test_empty_table(spark):
    repaired, report = repair(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == conversation_digests(repaired).count() == 0
