"""Chat turns brought into a legal order at the lowest cost, then rendered.

A legal conversation may begin with a system turn, then user and assistant take
turns, and the assistant speaks last. Dynamic programming over that automaton
decides for each given turn whether it opens a turn (under its own role or
another), or is merged into the turn before it, and where an empty turn is
inserted. Equal costs are decided by fixed weights that depend on the turn and its text
alone, so the result doesn't depend on how rows are dealt out.

Rows are range-partitioned by conversation and turn, and one conversation may
span many partitions. For those, each partition first reports its costs between all
pairs of states; chaining these small tables gives the states at which the parts join.

Each row of the result renders one given turn. The rows of a conversation, in
their order and joined, are its prompt text; no conversation is ever gathered in one place.

Nulls: a missing text is empty, a missing or unknown role may take any role, turns
without a number come first, and turns without a conversation id form one
conversation. Repeated turns are turns of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwledger.session import ship_package, work_dir

START, SYSTEM, USER, ASSISTANT = "start", "system", "user", "assistant"
STATES = (START, SYSTEM, USER, ASSISTANT)
ALIASES = {"human": USER, "bot": ASSISTANT, "model": ASSISTANT, "developer": SYSTEM}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1

# Empty turns that must come between two states, if the second can follow at all.
BETWEEN = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, USER): (ASSISTANT,), (USER, ASSISTANT): (),
    (ASSISTANT, USER): (), (ASSISTANT, ASSISTANT): (USER,),
}
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _choices() -> dict[str, list[tuple[str, str, int, tuple[str, ...] | None]]]:
    """For each given role: (state before, state after, cost, turns inserted or None for a merge)."""
    found = {}
    for role in (SYSTEM, USER, ASSISTANT, None):
        relabel = lambda new: 0 if new == role else RELABEL if role else NAME_UNKNOWN
        opened = [(a, b, INSERT * len(empty) + relabel(b), empty) for (a, b), empty in BETWEEN.items()]
        merged = [(s, s, MERGE + relabel(s), None) for s in STATES[1:]]
        found[role] = opened + merged
    return found


CHOICES = _choices()
Cost = tuple[int, int]


def _role(name: str | None) -> str | None:
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return name if name in STATES[1:] else None


def _advance(costs: dict[str, Cost], turn: int | None, role: str | None, text_hash: int) -> tuple[dict[str, Cost], dict[str, tuple]]:
    """Lowest cost of each state after one more turn, and the choice that led there."""
    weight = zlib.crc32(f"{turn} {role} {text_hash}".encode())
    after, via = {}, {}
    for number, choice in enumerate(CHOICES[role], 1):
        before, state, cost, _ = choice
        if before in costs:
            paid, tie = costs[before]
            new = paid + cost, tie + (weight * number & 0xFFFFF if cost else 0)
            if state not in after or new < after[state]:
                after[state], via[state] = new, choice
    return after, via


def _closed(costs: dict[str, Cost]) -> dict[str, Cost]:
    return {s: (c + INSERT * len(CLOSING[s]), tie) for s, (c, tie) in costs.items()}


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of a sorted partition with its rows."""
    from itertools import groupby

    rows = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns)))
    return groupby(rows, lambda row: row[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs between all states for the first and the last conversation of a partition."""
    ends = []
    for conversation, rows in _runs(batches):
        costs = {s: {s: (0, 0)} for s in STATES}
        for _, turn, role, text_hash, part in rows:
            known = _role(role)
            costs = {s: _advance(c, turn, known, text_hash)[0] for s, c in costs.items()}
        flat = [(a, b, *costs[a][b]) for a in costs for b in costs[a]]
        ends[1:] = [(part, conversation, flat)]
    for part, conversation, flat in ends:
        start, end, cost, tie = map(list, zip(*flat))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part] * len(flat), pa.int32()), "conv_id": pa.array([conversation] * len(flat), pa.int64()),
            "start": start, "end": end, "cost": pa.array(cost, pa.int64()), "tie": pa.array(map(str, tie), pa.string()),
        })


def _joints(summaries: list) -> dict[tuple[int, int | None], tuple[str, str, bool]]:
    """State before and after each part of a conversation that spans partitions, and whether it ends there."""
    parts: dict = {}
    for r in summaries:
        parts.setdefault(r["conv_id"], {}).setdefault(r["part"], {})[r["start"], r["end"]] = (r["cost"], int(r["tie"]))
    found = {}
    for conversation, tables in parts.items():
        if len(tables) < 2:
            continue
        costs, back = {START: (0, 0)}, []
        for part in sorted(tables):
            after, via = {}, {}
            for (a, b), (cost, tie) in tables[part].items():
                if a in costs:
                    new = costs[a][0] + cost, costs[a][1] + tie
                    if b not in after or new < after[b]:
                        after[b], via[b] = new, a
            costs = after
            back.append((part, via))
        last = _closed(costs)
        state, ends = min(last, key=last.get), True
        for part, via in reversed(back):
            found[part, conversation] = via[state], state, ends
            state, ends = via[state], False
    return found


def _render(batches: Iterator[pa.RecordBatch], joints: dict, header: str, footer: str) -> Iterator[pa.RecordBatch]:
    empty = lambda role: header.format(role=role) + footer
    made: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), _RESULT_TYPES)], _RESULT_NAMES)

    for conversation, rows in _runs(batches):
        rows = list(rows)
        start, end, ends = joints.get((rows[0][5], conversation), (START, None, True))
        costs, choices = {start: (0, 0)}, []
        for _, turn, role, text_hash, _, _ in rows:
            costs, via = _advance(costs, turn, _role(role), text_hash)
            choices.append(via)
        if end is None:
            last = _closed(costs)
            end = min(last, key=last.get)
        path, state = [], end
        for via in reversed(choices):
            path.append(via[state])
            state = via[state][0]
        for i, ((_, turn, role, _, text, _), (before, state, cost, inserted)) in enumerate(zip(rows, reversed(path))):
            if inserted is None:
                opening = "\n\n"
            else:
                opening = (footer if before != START else "") + "".join(map(empty, inserted)) + header.format(role=state)
            closing = footer + "".join(map(empty, CLOSING[state])) if ends and i == len(rows) - 1 else ""
            n_inserted = len(inserted or ()) + (len(CLOSING[state]) if closing else 0)
            cost += INSERT * len(CLOSING[state]) if closing else 0
            made.append((conversation, turn, role, state, inserted is None, n_inserted, cost, opening + (text or "") + closing))
        if len(made) >= 1000:
            yield batch()
            made.clear()
    if made:
        yield batch()


_RESULT_NAMES = ["conv_id", "turn", "given_role", "role", "merged", "n_inserted", "cost", "rendered"]
_RESULT_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.int32(), pa.string()]


def repair_roles(turns: DataFrame, header: str = "<|{role}|>\n", footer: str = "<|end|>\n") -> DataFrame:
    """Repair and render conversations given as conv_id, turn, role and text.

    Returns a row for each given turn: its role in the repaired sequence, whether it
    was merged into the turn before, how many empty turns its rendering adds, the cost, and the rendering.
    """
    ship_package(turns.sparkSession)
    work_dir(turns.sparkSession)
    # Turns that repeat conversation, turn and role go by their texts' hash, then by the text. Dealing and sorting
    # share this order, so the number of partitions changes nothing.
    order = ["conv_id", "turn", "role", "text_hash"]
    types = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    dealt = (
        turns.select(*(F.col(c).cast(t) for c, t in types.items()))
        .select("conv_id", "turn", "role", F.xxhash64("text").alias("text_hash"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # Two conversations of each partition at most, with 16 costs each.
    summaries = dealt.select("conv_id", "turn", "role", "text_hash", "part").mapInArrow(
        _summaries, "part int, conv_id long, start string, end string, cost long, tie string"
    )
    joints = _joints(summaries.collect())
    return dealt.mapInArrow(
        lambda batches: _render(batches, joints, header, footer),
        "conv_id long, turn long, given_role string, role string, merged boolean, n_inserted int, cost int, rendered string",
    )
