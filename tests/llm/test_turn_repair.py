"""Conversation repair against a search for the cheapest edits. All turns are made up, with deliberate damage."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from lakeshore.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string"
WHOLE, SO_FAR = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def faults_of(rows: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        said = text.rstrip(turn_repair.WHITE_SPACE)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], faults: list[str | None]) -> tuple[int, str, tuple]:
    """The least (cost, letters) with its lines, taking partial repairs in that order."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, initials, lines = heapq.heappop(queue)
        if at == len(rows) and WHOLE.match(initials):
            return cost, letters, lines
        if (at, initials[-2:]) in done:
            continue
        done.add((at, initials[-2:]))
        steps = [(2, "I", 0, role[0], (f"{role}:",)) for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((3, "D", 1, "", ()))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                steps += [(extra, "K", 1, role[:1], (f"{role}:{text}",))] if role[:1] in tuple("sua") else []
                steps += [(2 + extra, "R", 1, to[0], (f"{to}:{text}",)) for to in ("user", "assistant")]
        for more, letter, move, initial, line in steps:
            if SO_FAR.match(initials + initial):
                heapq.heappush(queue, (cost + more, letters + letter, at + move, initials + initial, lines + line))


def audit(rows: list[tuple]) -> tuple:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    faults, turns = faults_of(rows), [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, letters, lines = cheapest(rows, faults)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_up_turns(seed: int) -> dict[int, list[tuple]]:
    draw = random.Random(seed)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "no", "What?", "", "  \n", None, "Fine! ", "a.b"]

    def turn() -> tuple:
        text = draw.choice(texts)
        return draw.choice([None, 0, 1, 2, 3, 4, 5, 9]), draw.choice(roles), text if draw.random() < 0.3 else f"{text} {draw.randint(0, 9)}."

    found = {k: [turn() for _ in range(draw.randint(0, 9))] for k in range(100)}
    found[100] = [(k, draw.choice(roles[:5]), f"Line {draw.randint(0, 400)}{draw.choice(['.', '', '!'])}") for k in range(400)]
    return found


@pytest.mark.parametrize("blocks", [3, 60])
def test_equals_search(spark, blocks):
    conversations = made_up_turns(blocks)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)  # with many blocks, long conversations reach over several
    try:
        turns = spark.createDataFrame([(k, *row) for k, rows in conversations.items() for row in rows], TURNS)
        every = spark.createDataFrame([(k,) for k in [*conversations, 5]], "conv_id long")
        found = {r[0]: tuple(r[1:]) for r in turn_repair.audit_repairs(turns, every).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {k: audit(rows) for k, rows in conversations.items()}


def test_worked_example(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "user", "Anyone"), (None, 0, "user", "Hi.")]
    found = turn_repair.repair_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect()
    # The repeated greeting goes; "Anyone" becomes the answer, which costs as much as nothing better.
    assert [(r["conv_id"], r["fault"], r["edits"], r["made"]) for r in found] == [
        (None, None, "KI", "ua"), (1, None, "K", "s"), (1, None, "K", "u"), (1, "duplicate", "D", ""), (1, "truncated", "R", "a"),
    ]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert turn_repair.audit_repairs(nothing, nothing).count() == 0
    one = turn_repair.audit_repairs(nothing, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(one) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
