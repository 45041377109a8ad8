"""Cheapest repair of damaged conversations to an optional system turn and pairs of user and assistant.

Every turn is kept (``K``), given another role (``R``) or deleted (``D``), and empty
turns may be inserted (``I``).  A row and a state, which says what may come next, are a
node; edits are the arcs between nodes.  A dynamic program finds the cost from every
node to the end, which leaves the arcs that some cheapest repair takes.

Of equally cheap repairs, the one whose letters come first in ASCII order is taken.
Nodes are ranked by their next letter, then by their next two, four, eight and so on:
twice the letters are the rank of a node together with the rank of the node that its
pointer reaches, and then every pointer is doubled.  The ranks settle where to start,
with a system turn or without, and the doubled pointers lead along the whole path at once.

Turns are sorted over the cluster and cut into blocks of equal size, so a
conversation of any length takes as many tasks as it needs.  Only the first
and the last conversation of a block can reach into others.  Their parts are
summarised first, by the costs between states and then by where each state leads;
this is all that is brought together, at most two rows for a block.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
#: What may come next: a system turn; a user or the end; an assistant; a user after the system turn.
LEAD, OPEN, ASKED, LED = range(4)
_ROOTS = (LEAD, OPEN)
_NEXT = {OPEN: ASKED, LED: ASKED, ASKED: OPEN}
_INITIAL = {LED: "s", ASKED: "u", OPEN: "a"}
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
_FAR = 1 << 40
_BLOCK_BITS = 33  # monotonically_increasing_id numbers the rows of a partition below this bit

# Kinds of rows: the role's place in "sua" (or 3), plus 4 if truncated or 8 if it has to go.


def _row_arcs(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a row in a state: letter, next state and cost."""
    role, trouble = "sua "[kind % 4], kind // 4
    yield "D", state, COSTS["D"]
    if trouble < 2:
        fits = LED if state == LEAD else _NEXT[state]
        if _INITIAL[fits] == role:
            yield "K", fits, COSTS["K"] + trouble * TRUNCATED_COST
        if state != LEAD:
            yield "R", fits, COSTS["R"] + trouble * TRUNCATED_COST


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, COSTS["I"] + costs[_NEXT[s]]) if s in _NEXT else cost for s, cost in enumerate(costs)]
    return tuple(min(cost, _FAR) for cost in costs)


#: Cost from each state to the end of a conversation, behind its last row.
AT_END = _with_inserts([_FAR, 0, _FAR, _FAR])


@lru_cache(maxsize=1 << 16)
def _before(kind: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Least cost over all states before a row, and how much more each state costs, given that behind the row."""
    costs = _with_inserts([min(cost + after[target] for _, target, cost in _row_arcs(kind, s)) for s in range(4)])
    least = min(costs)
    return least, tuple(min(c - least, _FAR) for c in costs)


def _costs(kinds: list[int], after: tuple[int, ...]) -> tuple[int, list[tuple[int, ...]]]:
    """The cost DP over the rows of one part: least cost at its start, and the relative costs at every border."""
    total, borders = 0, [after]
    for kind in reversed(kinds):
        least, after = _before(kind, after)
        total += least
        borders.append(after)
    return total, borders[::-1]


@lru_cache(maxsize=1 << 16)
def _least_arcs(kind: int | None, here: tuple[int, ...], after: tuple[int, ...] | None) -> list[tuple[int, int, int]]:
    """For each state the least letter on a cheapest way: its code, rows to move on and next state.

    Behind the last row there is no ``kind``.  Code 0 stays where it is.
    """
    found = []
    for state in range(4):
        arcs = [("I", 0, _NEXT[state])] if state in _NEXT and here[state] == COSTS["I"] + here[_NEXT[state]] else []
        if kind is not None:
            ways = [(letter, target, cost + after[target]) for letter, target, cost in _row_arcs(kind, state)]
            shift = _before(kind, after)[0]
            arcs += [(letter, 1, target) for letter, target, cost in ways if cost == here[state] + shift]
        letter, move, target = min(arcs) if arcs and here[state] < _FAR else ("", 0, state)
        found.append(("DIKR".find(letter) + 1 if letter else 0, move, target))
    return found


class _Paths:
    """Ranked nodes of several parts of conversations, each a list of row kinds with the costs behind it."""

    def __init__(self, parts: list[tuple[list[int], tuple[int, ...], bool]]):
        arcs, self.first, self.costs = [], [], []
        for kinds, after, is_last in parts:
            self.first.append(len(arcs))
            total, borders = _costs(kinds, after)
            self.costs.append([total + c for c in borders[0]])
            arcs += [_least_arcs(kind, borders[k], borders[k + 1]) for k, kind in enumerate(kinds)]
            arcs.append(_least_arcs(None, after, None) if is_last else [(0, 0, s) for s in range(4)])
        table = np.array(arcs, np.int64).reshape(-1, 4, 3)
        self.letter = table[:, :, 0].ravel()
        self.target = ((np.arange(len(table))[:, None] + table[:, :, 1]) * 4 + table[:, :, 2]).ravel()
        self.rank, self.jumps = self.letter, [self.target]
        while (self.letter[self.jumps[-1]] != 0).any():
            pointer = self.jumps[-1]
            twice = self.rank * (int(self.rank.max()) + 1) + self.rank[pointer]
            self.rank = np.unique(twice, return_inverse=True)[1]
            self.jumps.append(pointer[pointer])

    def ends(self, part: int) -> list[tuple[int, int]]:
        """Rank of each state at the start of a part, and the state that its path ends in."""
        nodes = self.first[part] * 4 + np.arange(4)
        return list(zip(self.rank[nodes].tolist(), (self.jumps[-1][nodes] % 4).tolist(), strict=True))

    def root(self, part: int) -> int:
        """The state that the cheapest repair starts in, by rank where costs are equal."""
        return min(_ROOTS, key=lambda s: (self.costs[part][s], self.ends(part)[s][0]))

    def edits(self, roots: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Layer, letter code and next state of every edit on the paths from ``roots``, in order."""
        node = np.array(self.first) * 4 + roots
        step = np.zeros(len(node), np.int64)
        node, step = node[self.letter[node] != 0], step[self.letter[node] != 0]
        for k in range(len(self.jumps) - 1, -1, -1):
            ahead = self.jumps[k][node]
            going = self.letter[ahead] != 0
            node, step = np.append(node, ahead[going]), np.append(step, step[going] + (1 << k))
        order = np.lexsort((step, node // 4))
        node = node[order]
        return node // 4, self.letter[node], self.target[node] % 4


def _mark(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns in order over the whole cluster, each with its ``fault``, ``kind`` and ``place``."""
    rows = turns.select(
        F.col(conversation).alias("conversation"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumns({"id": F.monotonically_increasing_id(), "digest": F.sha2(F.col("text").cast("binary"), 256)})
    rows = stored(rows, "turns")
    first = rows.groupBy(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn", "id"))["id"].alias("first_id")
    )
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(said == "", "blank").when(F.col("id") != F.col("first_id"), "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))  # 0 if it isn't there, and an empty role is found at 1
    kind = F.when((role > 0) & (F.col("role") != ""), role - 1).otherwise(3)
    kind = kind + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    order = ["conversation", "turn", "role", "digest", "id"]
    blocks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = rows.join(first, same).withColumn("fault", fault).withColumn("kind", kind).repartitionByRange(blocks, *order)
    marked = marked.sortWithinPartitions(*order).select("conversation", "turn", "role", "text", "fault", "kind")
    return stored(marked.withColumn("place", F.monotonically_increasing_id()), "marked-turns")


def _parts(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows of a block in order, and where each conversation begins (and the last one ends)."""
    rows = rows.sort_by("place")
    code = rows.column("conversation").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return rows, np.append(np.flatnonzero(np.diff(code, prepend=-1)), len(code))


def _crossing(marked: DataFrame) -> dict[tuple[int, object], tuple[tuple[int, ...], bool, int]]:
    """Parts of conversations that reach over several blocks.

    By block and conversation: the costs behind the part, whether it is the last
    one, and the state that the least path enters it in.
    """
    rows = marked.select(F.shiftright("place", _BLOCK_BITS).alias("block"), "conversation", "place", "kind")
    kind_of_id = rows.schema["conversation"].dataType.simpleString()

    def outer(table: pa.Table, work) -> pa.Table:
        table, starts = _parts(table)
        kinds, found = table.column("kind").to_pylist(), []
        for part in sorted({0, len(starts) - 2}):
            low, high = starts[part], starts[part + 1]
            found.append((table["block"][0].as_py(), table["conversation"][int(low)].as_py(), work(table, int(low), kinds[low:high])))
        block, conversation, values = zip(*found, strict=True)
        return pa.table([pa.array(block, pa.int64()), pa.array(conversation, table["conversation"].type), pa.array(values, pa.list_(pa.int64()))], ["block", "conversation", "values"])

    def between(table: pa.Table, low: int, kinds: list[int]) -> list[int]:
        """Cost from every state at the start to every state at the end."""
        found = []
        for end in range(4):
            total, borders = _costs(kinds, tuple(0 if s == end else _FAR for s in range(4)))
            found += [total + c if c < _FAR else _FAR for c in borders[0]]
        return found

    schema = f"block long, conversation {kind_of_id}, values array<long>"
    parts = defaultdict(list)
    for block, conversation, values in sorted(rows.groupBy("block").applyInArrow(lambda t: outer(t, between), schema).collect(), key=lambda r: r[0]):
        parts[conversation].append((block, np.array(values).reshape(4, 4)))
    behind = {}
    for conversation, chain in parts.items():
        after, is_last = np.array(AT_END), True
        for block, ways in reversed(chain if len(chain) > 1 else []):
            behind[block, conversation] = (tuple(np.minimum(after - after.min(), _FAR).tolist()), is_last)
            after, is_last = np.minimum((ways + after[:, None]).min(axis=0), _FAR), False

    def leading(table: pa.Table, low: int, kinds: list[int]) -> list[int]:
        """Rank, end and cost of every state at the start."""
        key = table["block"][0].as_py(), table["conversation"][low].as_py()
        if key not in behind:
            return []
        paths = _Paths([(kinds, *behind[key])])
        return [v for (rank, end), cost in zip(paths.ends(0), paths.costs[0], strict=True) for v in (rank, end, cost)]

    steps = defaultdict(dict)
    if behind:
        for block, conversation, values in rows.groupBy("block").applyInArrow(lambda t: outer(t, leading), schema).collect():
            if values:
                steps[conversation][block] = np.array(values).reshape(4, 3).tolist()
    found = {}
    for conversation, by_block in steps.items():
        chain = sorted(by_block.items())
        costs = [chain[0][1][root][2] for root in _ROOTS]
        states = [list(_ROOTS)]
        for _, ends in chain:
            states.append([ends[s][1] for s in states[-1]])
        ranks = [[ends[at[way]][0] for (_, ends), at in zip(chain, states, strict=False)] for way in (0, 1)]
        way = min((0, 1), key=lambda w: (costs[w], ranks[w]))
        for (block, _), at in zip(chain, states, strict=False):
            found[block, conversation] = (*behind[block, conversation], at[way])
    return found


def repair_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every turn with its fault and the edits that repair its conversation most cheaply.

    ``turns`` has the columns ``conversation``, ``turn``, ``role`` and ``text``; a null role
    or text counts as one space.  Turns are taken in order of ``turn``, nulls
    first, then by role and text.  A turn is ``blank`` (white space only), else a ``duplicate``
    (the conversation has an earlier turn with its role and text), else ``truncated`` (no
    ``.``, ``!`` or ``?`` at its end).  Blank and duplicate turns are deleted.

    Returns ``conversation, turn, role, text, fault, place, edits, made``: ``place`` gives the
    order; ``edits`` are the letters at this row, inserts before it included and, at the last
    row, those behind it; ``made`` are the initials of the roles of the turns that they give.
    """
    marked = _mark(turns, conversation)
    crossing = _crossing(marked)

    def edit(table: pa.Table) -> pa.Table:
        table, starts = _parts(table)
        kinds, block = table.column("kind").to_pylist(), table["block"][0].as_py()
        own = [crossing.get((block, table["conversation"][int(low)].as_py())) if low in (0, starts[-2]) else None for low in starts[:-1]]
        paths = _Paths([(kinds[low:high], *(known[:2] if known else (AT_END, True))) for low, high, known in zip(starts, starts[1:], own, strict=False)])
        layer, letter, target = paths.edits([known[2] if known else paths.root(k) for k, known in enumerate(own)])
        # Each part has one layer more than rows; edits there belong to its last row.
        part = np.searchsorted(paths.first, layer, "right") - 1
        row = np.minimum(layer - part, starts[part + 1] - 1)
        edits, made = [""] * len(kinds), [""] * len(kinds)
        for at, code, state in zip(row.tolist(), letter.tolist(), target.tolist(), strict=True):
            edits[at] += "DIKR"[code - 1]
            made[at] += _INITIAL[state] if code > 1 else ""
        return pa.table({"place": table["place"], "edits": edits, "made": made})

    rows = marked.select(F.shiftright("place", _BLOCK_BITS).alias("block"), "conversation", "place", "kind")
    edits = rows.groupBy("block").applyInArrow(edit, "place long, edits string, made string")
    return marked.drop("kind").join(edits, "place").withColumnRenamed("conversation", conversation)


def repaired_lines(role: Column, text: Column, edits: Column, made: Column) -> Column:
    """The repaired turns that a row stands for, each as ``role:text``."""
    letters = F.filter(F.split(edits, ""), lambda letter: ~letter.isin("D", ""))
    names = F.create_map(*(F.lit(v) for pair in _ROLES.items() for v in pair))

    def line(letter: Column, at: Column) -> Column:
        name = F.when(letter == "K", role).otherwise(names[F.substring(made, at + 1, F.lit(1))])
        return F.concat(name, F.lit(":"), F.when(letter == "I", "").otherwise(text))

    return F.transform(letters, line)


def audit_repairs(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``conversations``: its faults, the cost and letters of its repair, and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` the neighbouring roles that don't belong together.  ``repaired_sha256`` is the
    digest of all repaired turns as lines ``role:text``.  A conversation without turns has
    zeros, no edits and the digest of nothing.

    A digest can only be taken in order, so the lines of one conversation pass through one
    task; they are streamed and never held.
    """
    repaired = repair_turns(turns, conversation)
    lines = F.array_join(repaired_lines(F.col("role"), F.col("text"), F.col("edits"), F.col("made")), "\n")
    rows = repaired.select(
        F.col(conversation).alias("id"), "place", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "edits", "made", lines.alias("lines")
    )
    kind = rows.schema["id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, schema = None, None
        for batch in batches:
            schema = pa.schema([("id", batch.schema.field("id").type), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for row in zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)), strict=True):
                if open_one is None or open_one.id != row[0]:
                    done += [open_one.result()] if open_one else []
                    open_one = _Audit(row[0])
                open_one.add(*row[2:])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
        if open_one:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(open_one.result(), schema, strict=True)], schema=schema)

    sorted_rows = rows.repartition("id").sortWithinPartitions("id", "place")
    audits = sorted_rows.mapInArrow(run, f"id {kind}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
    every = conversations.select(F.col(conversation).alias("conversation")).distinct()
    nothing = hashlib.sha256().hexdigest()
    return every.join(audits, F.col("conversation").eqNullSafe(F.col("id")), "left").select(
        F.col("conversation").alias(conversation), *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )


class _Audit:
    """Running totals of one conversation, whose rows come in order."""

    def __init__(self, conversation: object):
        self.id = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.initial = None
        self.distinct = self.illegal = self.cost = self.repaired = 0
        self.letters, self.digest = [], hashlib.sha256()

    def add(self, turn: int | None, initial: str, fault: str | None, edits: str, made: str, lines: str) -> None:
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.turn
            self.turn = turn
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.cost += sum(COSTS[letter] for letter in edits) + (TRUNCATED_COST if fault == "truncated" and "D" not in edits else 0)
        self.letters.append(edits)
        if made:
            self.digest.update(("\n" if self.repaired else "").encode() + lines.encode())
            self.repaired += 1

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())
