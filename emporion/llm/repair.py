"""Repairs the order of speakers in conversations with the cheapest edits.

A repaired conversation is empty, or a system turn at most and then pairs of user
and assistant turns. The cheapest edits come from a Viterbi search from the last
turn to the first: for each state of the repaired conversation it holds what the
rest costs.

Long conversations are cut into chunks that are searched in parallel. What follows
a chunk is not known at first, so it starts from a speculative cost vector for each
state. After a few turns these mostly differ by a constant only (their rank has
converged), and one of them stands for all. Stitching the chunks together gives
each its true costs, with which it is run once more, and along which the edits are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.llm.tables import written

#: Costs of the edits, and of a turn that stays although its end is missing.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
SPACE = "\t\n\x0b\x0c\r "

#: States of a repaired conversation: empty, after the system, a user and an assistant turn.
_STATES = range(4)
_NEXT_ROLE, _NEXT_STATE = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
_UNKNOWN = 1 << 30
_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated", "-": None}
_END = (0, 2 * INSERT, INSERT, 0)
_ENDING = ("", "II", "I", "")

Costs = tuple[int, ...]


def _level(costs: list[int]) -> tuple[Costs, int]:
    """Costs less their minimum, and the minimum."""
    least = min(costs)
    return tuple(x - least for x in costs), least


def _ways(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: edit, cost and the state that follows."""
    speaker, fault = turn
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = CUT_OFF if fault == "t" else 0
    if speaker == "s" and state == 0:
        yield "K", KEEP + extra, 1
    same = speaker == _NEXT_ROLE[state][0]
    yield ("K", KEEP + extra, _NEXT_STATE[state]) if same else ("R", REROLE + extra, _NEXT_STATE[state])


@lru_cache(maxsize=1 << 16)
def _before(turn: str, after: Costs) -> tuple[Costs, int]:
    """Costs of the rest from each state before a turn, from those after it."""
    costs = [min(cost + after[to] for _, cost, to in _ways(turn, state)) for state in _STATES]
    for _ in _STATES:
        costs = [min(costs[state], INSERT + costs[_NEXT_STATE[state]]) for state in _STATES]
    return _level(costs)


@lru_cache(maxsize=1 << 16)
def _edits(turn: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, first in the alphabet among equals, and the state that follows."""
    costs, least = _before(turn, after)
    edits = ""
    while True:
        ways = {edit: to for edit, cost, to in _ways(turn, state) if cost + after[to] == costs[state] + least}
        if INSERT + costs[_NEXT_STATE[state]] == costs[state]:
            ways["I"] = _NEXT_STATE[state]
        edit = min(ways)
        edits, state = edits + edit, ways[edit]
        if edit != "I":
            return edits, state


def _turns(steps: str) -> list[str]:
    return [steps[i : i + 2] for i in range(0, len(steps), 2)]


def _speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before each chunk, from a speculative vector for every state behind it."""
    for batch in batches:
        out = []
        for steps in batch["steps"].to_pylist():
            runs = [(tuple(0 if i == state else _UNKNOWN for i in _STATES), 0) for state in _STATES]
            turns = _turns(steps)
            while turns and len({costs for costs, _ in runs}) > 1:
                turn = turns.pop()
                runs = [(found[0], found[1] + total) for found, total in ((_before(turn, costs), total) for costs, total in runs)]
            if turns:
                # They differ by constants only, so one run serves all.
                costs, rest = runs[0][0], 0
                for turn in reversed(turns):
                    costs, more = _before(turn, costs)
                    rest += more
                runs = [(costs, total + rest) for _, total in runs]
            out.append([x + total for costs, total in runs for x in costs])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(out, pa.list_(pa.int64()))], ["conv_id", "chunk", "costs"])


def _stitch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true costs behind each chunk. Chunks come conversation by conversation, last one first."""
    own: object = batches  # no conversation yet
    for batch in batches:
        out = []
        for conv, speculative in zip(batch["conv_id"].to_pylist(), batch["costs"].to_pylist()):
            if conv != own:
                own, costs, last = conv, _END, True
            out.append((list(costs), last))
            costs, last = _level([min(costs[to] + speculative[4 * to + state] for to in _STATES) for state in _STATES])[0], False
        behind, last_ones = zip(*out) if out else ([], [])
        yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(behind, pa.list_(pa.int64())), pa.array(last_ones, pa.bool_())], ["chunk", "behind", "last"])


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk and the state after it, for every state before it."""
    for batch in batches:
        audits, exits = [], []
        for steps, costs, last in zip(batch["steps"].to_pylist(), batch["behind"].to_pylist(), batch["last"].to_pylist()):
            turns, after = _turns(steps), [tuple(costs)]
            for turn in reversed(turns):
                after.append(_before(turn, after[-1])[0])
            after = after[-2::-1]
            own, ends = [], []
            for state in _STATES:
                edits = []
                for turn, costs in zip(turns, after):
                    found, state = _edits(turn, costs, state)
                    edits.append(found)
                own.append("".join(edits) + (_ENDING[state] if last else ""))
                ends.append(state)
            audits.append(own)
            exits.append(ends)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["chunk"], pa.array(audits, pa.list_(pa.string())), pa.array(exits, pa.list_(pa.int32()))],
            ["conv_id", "chunk", "audits", "exits"])


def _stitch_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each chunk and its edits. Chunks come conversation by conversation, first one first."""
    own: object = batches
    for batch in batches:
        states, audits = [], []
        for conv, choice, exits in zip(batch["conv_id"].to_pylist(), batch["audits"].to_pylist(), batch["exits"].to_pylist()):
            if conv != own:
                own, state = conv, 0
            states.append(state)
            audits.append(choice[state])
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(states, pa.int32()), pa.array(audits, pa.string())], ["chunk", "state", "audit"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of sorted turns: what one batch holds of a conversation."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        runs = pc.run_end_encode(batch["conv_id"])
        rows = pa.StructArray.from_arrays([batch[x] for x in ("turn", "role", "text")], ["turn", "role", "text"])
        lists = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends]), rows)
        yield pa.RecordBatch.from_arrays([runs.values, pa.array(np.arange(len(lists)) + number), lists], ["conv_id", "chunk", "rows"])
        number += len(lists)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit."""
    names = ["conv_id", "chunk", "place", "edit", "turn", "role", "text", "fault", "new_role"]
    for batch in batches:
        for i in range(len(batch)):
            rows, audit, steps, state = batch["rows"][i].values, batch["audit"][i].as_py(), batch["steps"][i].as_py(), batch["state"][i].as_py()
            speakers = rows.field("role").to_pylist()
            source, roles, at = [], [], 0
            for edit in audit:
                source.append(None if edit == "I" else at)
                if edit == "D":
                    roles.append(None)
                elif edit == "K":
                    roles.append(speakers[at])
                    state = 1 if state == 0 and steps[2 * at] == "s" else _NEXT_STATE[state]
                else:
                    roles.append(_NEXT_ROLE[state])
                    state = _NEXT_STATE[state]
                at += edit != "I"
            taken = rows.take(pa.array(source, pa.int64()))
            fault = [None if x is None else _FAULTS[steps[2 * x + 1]] for x in source]
            columns = [pa.array([batch[x][i].as_py()] * len(source), pa.int64()) for x in ("conv_id", "chunk")]
            columns += [pa.array(np.arange(len(source), dtype=np.int32)), pa.array([*audit], pa.string())]
            columns += [*taken.flatten(), pa.array(fault, pa.string()), pa.array(roles, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation's speakers in order, one row each.

    Takes conv_id, turn, role and text; turns stand in order of turn (NULL first), then
    role and text. Returns conv_id, chunk and place (which order the edits), edit, the
    turn, role, text and fault it deals with, and new_role. Edits are K (keep), R (give it
    the role user or assistant), D (delete) and I (insert an empty turn, which has no
    turn, role or text of its own). Of equally cheap edits those first in the alphabet count.

    A turn's fault is ``blank`` (no text), ``duplicate`` (role and text stand earlier in
    the conversation) or ``truncated`` (does not end in a full stop, question or
    exclamation mark). The first two are always deleted. A NULL role or text is like an
    empty one. Rows without conv_id form a conversation of their own.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(*order)
    chunks = written(sorted_rows.mapInArrow(_cut, "conv_id bigint, chunk bigint, rows array<struct<turn bigint, role string, text string>>"))

    end, speaker = F.rtrim("row.text", F.lit(SPACE)), F.left("row.role", F.lit(1))
    marks = chunks.select("conv_id", "chunk", F.posexplode("rows").alias("at", "row")).select(
        "conv_id", F.struct("chunk", "at").alias("spot"), F.when(speaker.isin("s", "u", "a"), speaker).otherwise("-").alias("speaker"),
        F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
        F.sha2(F.to_json(F.struct("conv_id", "row.role", "row.text")), 256).alias("content"))
    firsts = marks.groupBy("content").agg(F.min("spot").alias("first"))
    fault = F.when((F.col("fault") != "b") & (F.col("spot") > F.col("first")), "d").otherwise(F.col("fault"))
    coded = F.struct("spot.at", F.concat("speaker", fault).alias("step"))
    steps = written(
        marks.join(firsts, "content").groupBy("conv_id", "spot.chunk").agg(F.array_sort(F.collect_list(coded)).alias("steps"))
        .select("conv_id", "chunk", F.array_join("steps.step", "").alias("steps")))

    def by_conversation(df: DataFrame, *then: object) -> DataFrame:
        return df.repartition("conv_id").sortWithinPartitions("conv_id", *then)

    costs = steps.mapInArrow(_speculate, "conv_id bigint, chunk bigint, costs array<bigint>")
    behind = by_conversation(costs, F.desc("chunk")).mapInArrow(_stitch_costs, "chunk bigint, behind array<bigint>, last boolean")
    traces = steps.join(behind, "chunk").mapInArrow(_trace, "conv_id bigint, chunk bigint, audits array<string>, exits array<int>")
    plan = by_conversation(traces, "chunk").mapInArrow(_stitch_edits, "chunk bigint, state int, audit string")
    return chunks.join(steps.drop("conv_id").join(plan, "chunk"), "chunk").select("conv_id", "chunk", "rows", "steps", "state", "audit").mapInArrow(
        _apply, "conv_id bigint, chunk bigint, place int, edit string, turn bigint, role string, text string, fault string, new_role string")


class _Summary:
    """What the edits of one conversation add up to."""

    def __init__(self, conv: int | None):
        self.conv, self.audit, self.digest, self.cost = conv, [], hashlib.sha256(), 0
        self.turns: list[int] = []
        self.distinct, self.illegal, self.speaker, self.kept = 0, 0, None, False
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, edit: str, turn: int | None, role: str | None, text: str | None, fault: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and (not self.turns or turn != self.turns[1]):
                self.turns = [self.turns[0] if self.turns else turn, turn]
                self.distinct += 1
            self.illegal += self.speaker is not None and self.speaker + role[:1] not in ("su", "ua", "au")
            self.speaker = role[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += CUT_OFF if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text or ''}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits come conversation by conversation, in order."""
    names = [x.split()[0] for x in _REPORT.split(", ")]
    kinds = [pa.string() if x.endswith("string") else pa.int64() for x in _REPORT.split(", ")]
    own, out = None, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    for batch in batches:
        columns = (batch[x].to_pylist() for x in ("conv_id", "edit", "turn", "role", "text", "fault", "new_role"))
        for conv, *edit in zip(*columns):
            if own is None or conv != own.conv:
                if own:
                    out.append(own.row())
                own = _Summary(conv)
            own.add(*edit)
        if out:
            yield rows()
            out = []
    if own:
        out = [own.row()]
        yield rows()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair_edits``.

    gaps: missing numbers between its first and last turn; blank, duplicate, truncated:
    turns with that fault; illegal: neighbours whose roles may not follow each other;
    cost and audit: the edits' cost and their letters; repaired_sha256: digest of the
    repaired lines ``role:text``. Turns pass one by one, so a conversation may be of any length.
    """
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place").mapInArrow(_summarise, _REPORT)
