"""Conversation repair against a plain search over whole conversations. The turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from emporion.llm.repair import repair_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"


def conversations(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rnd.choice([1, 2, 5, 9, 40])):
            role = rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rnd.choice(["Yes.", "No!", f"Is it {turn}?", f"It is {turn}.\n", f"unfinished {turn}", "", " \t", None])
            rows.append((conv, rnd.choice([turn, turn, turn + 1, None]), role, text, "x", "y"))
    # Nothing but unfinished turns, which never tell what follows them.
    rows += [(100, turn, "user" if turn % 2 else "assistant", f"unfinished {turn}", None, None) for turn in range(50)]
    return [*rows, (None, 0, "user", "Hello.", None, None), (None, 1, "assistant", "Hello.", None, None)]


def plain_repair(turns: list[tuple]) -> tuple:
    """Tries every edit, turn by turn."""
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    after = {"s": "u", "u": "a", "a": "u", "": "u"}
    best, seen = {"": (0, "", ())}, set()
    count = {"blank": 0, "duplicate": 0, "truncated": 0}

    def improve(found, state, cost, audit, lines):
        if state not in found or (cost, audit) < found[state][:2]:
            found[state] = (cost, audit, lines)

    def inserted(found):
        for _ in range(3):
            for state, (cost, audit, lines) in list(found.items()):
                to = after[state]
                improve(found, to, cost + 5, audit + "I", (*lines, {"u": "user", "a": "assistant"}[to] + ":"))
        return found

    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.rstrip(" \t\n\r\v\f")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            count[fault] += 1
        found = {}
        for state, (cost, audit, lines) in inserted(best).items():
            improve(found, state, cost + 2, audit + "D", lines)
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            if role[:1] == after[state] or (state == "" and role[:1] == "s"):
                improve(found, role[:1], cost + extra, audit + "K", (*lines, f"{role}:{text}"))
            new = {"u": "user", "a": "assistant"}[after[state]]
            improve(found, new[0], cost + extra + 1, audit + "R", (*lines, f"{new}:{text}"))
        best = found
    cost, audit, lines = min(x for state, x in inserted(best).items() if state in ("", "a"))
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [(r or "")[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *count.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("rows_per_chunk", [4, 10_000])
def test_edits_match_plain_search(spark, rows_per_chunk):
    rows = conversations(rows_per_chunk)
    want = {conv: plain_repair([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_per_chunk)
    try:
        report = repair_report(repair_edits(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.conv_id: tuple(r)[1:] for r in report} == want and len(report) == len(want)


def test_edits_show_what_they_do(spark):
    rows = [(1, 0, "assistant", "First."), (1, 1, "assistant", "Second."), (1, 2, "user", "Cut off"), (1, 3, "user", "")]
    found = repair_edits(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect()
    assert [(r.edit, r.text, r.fault, r.new_role) for r in found] == [
        ("R", "First.", None, "user"), ("K", "Second.", None, "assistant"), ("D", "Cut off", "truncated", None), ("D", "", "blank", None)]
    assert repair_report(repair_edits(spark.createDataFrame([], SCHEMA))).count() == 0
