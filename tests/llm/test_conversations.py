"""Conversation repair against a search over all edits, one turn after another."""

import hashlib
import random

import pytest

from dockflow.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, note string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, audit and lines of the cheapest repair. States are the last role kept."""
    seen, best = set(), {"": (0, "", ())}

    def offer(table, state, cost, audit, lines):
        if state not in table or (cost, audit) < table[state][:2]:
            table[state] = cost, audit, lines

    def with_inserts(table):
        for _ in range(3):
            for state, (cost, audit, lines) in list(table.items()):
                for role in {"u": "user", "a": "assistant"}.items():
                    if role[0] in NEXT[state]:
                        offer(table, role[0], cost + 5, audit + "I", (*lines, f"{role[1]}:"))
        return table

    best = with_inserts(best)
    for role, text in turns:
        left, after = text.rstrip(" \t\n\x0b\x0c\r"), {}
        gone = not left or (role, text) in seen
        seen.add((role, text))
        price = 0 if gone or left[-1] in ".!?" else 5
        for state, (cost, audit, lines) in best.items():
            offer(after, state, cost + 2, audit + "D", lines)
            if gone:
                continue
            if role[:1] and role[0] in NEXT[state]:
                offer(after, role[0], cost + price, audit + "K", (*lines, f"{role}:{text}"))
            for new in ("user", "assistant"):
                if new[0] in NEXT[state]:
                    offer(after, new[0], cost + price + 1, audit + "R", (*lines, f"{new}:{text}"))
        best = with_inserts(after)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("segment", [256, 3])
def test_cheapest_repair(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    maker, rows = random.Random(segment), []
    for conversation in range(60):  # made-up turns, many of them faulty
        for turn in range(maker.choice([1, 2, 5, 9, 30])):
            rows.append((conversation, maker.choice([turn, turn, turn + 1, None]),
                         maker.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                         maker.choice(["Yes.", "No", " \n", "", None, f"Turn {turn}!", f"Turn {turn}. "]), "extra"))
    rows += rows[:5]
    found, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in found.collect()}
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    assert found.keys() == set(range(60))
    for conversation, row in found.items():
        own = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x)
                     for c, t, r, x, _ in rows if c == conversation)
        cost, audit, lines = cheapest([x[2:] for x in own])
        assert (row.cost, row.audit) == (cost, audit)
        assert hashes.get(conversation) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        numbers = {x[1] for x in own if x[0]}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_sound_conversation_stays(spark):
    rows = [(None, 0, "system", "Be kind.", ""), (None, 1, "user", "Hello!", ""), (None, 2, "assistant", "Hello.", "")]
    found, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    row = found.first()
    assert (row.conv_id, row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == (
        None, 0, 0, 0, 0, 0, 0, "KKK")
    assert [(r.role, r.text) for r in repaired.orderBy("position").collect()] == [r[2:4] for r in rows]


def test_no_conversations(spark):
    found, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == repaired.count() == conversations.digests(repaired).count() == 0
