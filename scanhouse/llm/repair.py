"""Repair the turn structure of conversations with the cheapest edits.

A conversation should be an optional system turn and then user and assistant turns by
turns, ending with the assistant. Turns can be kept, given the role that is due, deleted,
or inserted. What the rest of a conversation costs depends on the role that is due, so
each place has a vector with one cost per state. Vectors less their minimum are few, so a
table holds what every block of four turns makes of every vector, and conversations are
costed from their end one block at a time. Going forward again, blocks are expanded into
turns, and of equally cheap edits the first by letter is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\r\x0b\x0c"
ENDINGS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Kinds of turns: one that must go, then by role's initial (any other last), then the same truncated.
INITIALS, KINDS = "sua", 9
BLOCK = 4
#: What came last: nothing, system, user or assistant. By it, the role due next, and the states that s, u and a lead to.
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (2, 2, 3, 2)
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})

Vector = tuple[int, ...]


def with_inserts(costs: list[int]) -> Vector:
    """Costs by state, where inserting turns first may be cheaper."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[AFTER_DUE[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


#: Costs at the end of a conversation, which the assistant must close unless nothing is left.
END = with_inserts([0, 99, 99, 0])


def choices(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of every edit of a turn, in the order of their letters."""
    yield "D", DELETE, state
    if kind:
        extra, initial = TRUNCATED * (kind > 4), (kind - 1) % 4
        if initial in KEPT[state]:
            yield "K", extra, KEPT[state][initial]
        yield "R", REROLE + extra, AFTER_DUE[state]


@cache
def step(after: Vector, kind: int) -> tuple[Vector, int]:
    """Costs before a turn from those after it, less their minimum, and that minimum."""
    costs = with_inserts([min(cost + after[to] for _, cost, to in choices(kind, q)) for q in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def block_table() -> tuple[list[Vector], dict[Vector, int], np.ndarray, np.ndarray]:
    """All vectors, their numbers, and for each vector and block the vector before the block and what it adds."""
    vectors, numbers = [END], {END: 0}
    for vector in vectors:
        for kind in range(KINDS):
            before, _ = step(vector, kind)
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
    to = np.array([[numbers[step(v, k)[0]] for k in range(KINDS)] for v in vectors])
    adds = np.array([[step(v, k)[1] for k in range(KINDS)] for v in vectors])
    block_to, block_adds = to, adds
    for _ in range(BLOCK - 1):  # one more turn in front
        block_adds = (block_adds[:, None, :] + adds[block_to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, numbers, block_to, block_adds


def cheapest_edits(kinds: list[int]) -> tuple[int, str]:
    """Lowest cost of repairing turns of these kinds, and the edits: Keep, Rerole, Delete and Insert by initial."""
    vectors, numbers, block_to, block_adds = block_table()
    short = len(kinds) % BLOCK
    blocks = [kinds[:short]] * (short > 0) + [kinds[i:i + BLOCK] for i in range(short, len(kinds), BLOCK)]
    after, at, cost = [], 0, 0
    for block in reversed(blocks):
        after.append(vectors[at])
        if len(block) == BLOCK:
            code = sum(kind * KINDS**i for i, kind in enumerate(reversed(block)))
            at, more = int(block_to[at, code]), int(block_adds[at, code])
        else:
            before, more = expanded(block, vectors[at])
            at, more = numbers[before[-1]], sum(more)
        cost += more
    cost += vectors[at][0]

    edits, state = [], 0
    for block in blocks:
        costs, adds = expanded(block, after.pop())
        for kind in block:
            now, left = costs.pop(), adds.pop()
            letter = "I"
            while letter == "I":
                best = [(letter, to) for letter, c, to in choices(kind, state) if c + costs[-1][to] == now[state] + left]
                if now[state] == INSERT + now[AFTER_DUE[state]]:
                    best.append(("I", AFTER_DUE[state]))
                letter, state = min(best)
                edits.append(letter)
    while END[state]:
        edits.append("I")
        state = AFTER_DUE[state]
    return cost, "".join(edits)


def expanded(block: list[int], after: Vector) -> tuple[list[Vector], list[int]]:
    """The vectors between the turns of a block, from its end to its start, and what each turn adds."""
    costs, adds = [after], []
    for kind in reversed(block):
        before, more = step(costs[-1], kind)
        costs.append(before)
        adds.append(more)
    return costs, adds


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ENDINGS else "")
        seen.add(turn)
    return found


def kind_of(role: str, fault: str) -> int:
    """The kind of a turn: 0 if it must go, else by its role's initial and whether it is truncated."""
    if fault in ("blank", "duplicate"):
        return 0
    return 1 + INITIALS.find(role[:1] or "-") % 4 + 4 * (fault == "truncated")


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after these edits."""
    out, state, rest = [], 0, iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter != "D":
            state, role = (KEPT[state][INITIALS.index(role[0])], role) if letter == "K" else (AFTER_DUE[state], DUE[state])
            out.append((role, text))
    return out


def repair(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``df`` (id, turn, role, text) with its faults and its repaired turns.

    Returns (id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns):
    missing turn numbers, turns by their first fault, neighbours whose roles can't follow
    each other, and the cheapest edits. Turns are read in the order of their numbers, NULL
    first, then of role and text. A NULL role or text is an empty one, a NULL id one
    conversation. All turns of a conversation form one row, so they must fit into a task.
    Other columns are not read; an empty table gives no rows.
    """
    numbered = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    conversations = df.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(numbered, F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for listed in batch.column(2).to_pylist():
                turns = [(t["role"], t["text"]) for t in listed]
                found = faults(turns)
                cost, edits = cheapest_edits([kind_of(role, fault) for (role, _), fault in zip(turns, found)])
                pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
                rows.append({
                    **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": edits,
                    "turns": [{"role": r, "text": t} for r, t in repaired(turns, edits)]})
            made = pa.RecordBatch.from_pylist(rows, pa.schema(fields))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made.columns], ["id", "gaps", *made.schema.names])

    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    fields = [*((c, pa.int64()) for c in counts), ("audit", pa.string()),
              ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    kind = df.schema[id_col].dataType.simpleString()
    return conversations.mapInArrow(mended, f"id {kind}, gaps bigint, " + ", ".join(f"{c} bigint" for c in counts)
                                    + ", audit string, turns array<struct<role string, text string>>")
