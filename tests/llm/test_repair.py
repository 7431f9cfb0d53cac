"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random

from scanhouse.llm.repair import block_table, cheapest_edits, faults, kind_of, repair, repaired

SCHEMA = "conv_id long, turn long, role string, text string, Audit string"


def searched(turns, found):
    """Cheapest cost and first edits, by trying edits in the order of their cost and letters."""
    waiting = [(0, "", 0, "")]
    seen = set()
    while waiting:
        cost, edits, i, last = heapq.heappop(waiting)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, edits + "I", i, due))
        if i < len(turns):
            initial, must_go, extra = turns[i][0][:1], found[i] in ("blank", "duplicate"), 5 * (found[i] == "truncated")
            heapq.heappush(waiting, (cost + 2, edits + "D", i + 1, last))
            if not must_go:
                heapq.heappush(waiting, (cost + 1 + extra, edits + "R", i + 1, due))
                if initial and initial in ("su" if not last else due):
                    heapq.heappush(waiting, (cost + extra, edits + "K", i + 1, initial))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No", " ", "What?", "Then", "So be it!"]
    short = [[(r, t) for r, t in c] for n in range(4) for c in itertools.product(itertools.product(roles[:4], texts[:3]), repeat=n)]
    long = [[(rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < .4 else f"{rng.random()}.") for _ in range(rng.randrange(4, 23))] for _ in range(800)]
    for turns in short + long:
        found = faults(turns)
        cost, edits = cheapest_edits([kind_of(r, f) for (r, _), f in zip(turns, found)])
        assert (cost, edits) == searched(turns, found)
        initials = "".join(r[0] for r, _ in repaired(turns, edits)).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2) and (initials or not repaired(turns, edits))


def test_vectors_are_few():
    assert len(block_table()[0]) < 200


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", None), (1, 1, "assistant", "Hello!", None),
        (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 3, "assistant", "Cut of", "x"),
        (3, None, None, None, None), (3, 5, "tool", "Result.", None), (3, 9, "assistant", "Done.", None),
        (None, 1, "assistant", "Alone.", None),
        *((4, i, ("user", "assistant")[i % 2], f"{i} " + "word " * 2000 + ".", None) for i in range(600)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r for r in repair(df).collect()}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert [tuple(t) for t in found[1].turns] == [("user", "Hi."), ("assistant", "Hello!")]
    assert found[2][1:8] == (2, 0, 1, 1, 1, 6, "DDD")
    assert found[3][1:8] == (3, 1, 0, 0, 2, 3, "DRK")
    assert [t.role for t in found[3].turns] == ["user", "assistant"]
    assert found[None].audit == "D" and found[None].turns == []
    assert found[4].audit == "K" * 600
    assert repair(df.limit(0)).count() == 0
