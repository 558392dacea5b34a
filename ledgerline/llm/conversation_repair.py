"""Repair the turns of damaged conversations with the fewest edits, by an auction for shortest paths.

A repaired conversation may start with a system turn, and then user and assistant take turns,
user first and assistant last. The edits that lead there form a path through a lattice: one step
along it keeps, changes or deletes the next turn, or inserts an empty one.

The auction finds the cheapest path with a price for every node, a lower bound of what it costs
to get from there to the end. A path grows from its start. Its last node looks for the step with
the lowest cost and price together. If that exceeds the node's own price, the price is raised to
it and the path contracts by that node; otherwise the path is extended by the step. Once it
meets a node whose price has converged, the prices all along it have converged too. Long
conversations are priced from the end in short stretches, so that no path gets long.

A step is tight if its cost is just the difference of two converged prices. The cheapest repairs
are exactly the paths of tight steps, and the least in alphabetical order is traced from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; keeping a turn is free. A turn cut off in mid-sentence costs extra unless it is deleted.
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
#: What a repaired conversation may hold so far: nothing, or turns up to one of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that can be added in each case.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Where keeping a turn of this initial leads from each case.
_KEEP = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns priced at a time, from the end.
_STRETCH = 8
_SPACE = " \t\n\v\f\r"

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


class Lattice:
    """Node prices for turns given as pairs of a role's initial and a fault.

    The fault is ``-`` for a sound turn, ``t`` for one cut off, and ``d`` for one that must go.
    A node is (turns dealt with, case).
    """

    def __init__(self, turns: str):
        self.turns, self.length = turns, len(turns) // 2
        self.prices: dict[tuple[int, int], int] = {}
        self.converged = {(self.length, NOTHING), (self.length, ASSISTANT)}
        #: The lowest price at the start of each stretch, from which the prices before it begin.
        self.lowest: dict[int, int] = {}

    def steps(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """(edit, cost, next node), in alphabetical order of the edits."""
        at, case = node
        if at < self.length:
            yield "D", DELETE, (at + 1, case)
        yield "I", INSERT, (at, _NEXT[case])
        if at < self.length and (fault := self.turns[2 * at + 1]) != "d":
            more = CUT_OFF if fault == "t" else 0
            kept = _KEEP.get(self.turns[2 * at], {}).get(case)
            if kept is not None:
                yield "K", more, (at + 1, kept)
            yield "R", REROLE + more, (at + 1, _NEXT[case])

    def bound(self, node: tuple[int, int]) -> int:
        """The price of a node so far."""
        price = self.prices.get(node)
        return self.lowest.get(node[0] // _STRETCH + 1, 0) if price is None else price

    def price(self, start: tuple[int, int]) -> int:
        """What the cheapest path from ``start`` to the end costs."""
        path = [start]
        while path[-1] not in self.converged:
            node = path[-1]
            least, best = min((cost + self.bound(to), to) for _, cost, to in self.steps(node))
            if self.bound(node) < least:
                self.prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        self.converged.update(path)
        for node in path:
            self.prices[node] = self.bound(node)
        return self.prices[start]

    def cheapest_edits(self) -> tuple[int, str]:
        """The least cost and the initials of the edits, the least in alphabetical order among equals."""
        for stretch in range(self.length // _STRETCH, 0, -1):
            self.lowest[stretch] = min(self.price((stretch * _STRETCH, case)) for case in range(4))
        node, edits = (0, NOTHING), []
        total = price = self.price(node)
        while node[0] < self.length or node[1] not in (NOTHING, ASSISTANT):
            edit, cost, node = next(step for step in self.steps(node) if step[1] + self.price(step[2]) == price)
            price -= cost
            edits.append(edit)
        return total, "".join(edits)


@lru_cache(100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return Lattice(turns).cheapest_edits()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """``Lattice.cheapest_edits``, remembered for short conversations, which are often alike."""
    return _short_repair(turns) if len(turns) <= 64 else Lattice(turns).cheapest_edits()


def apply_edits(audit: str, rows: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The repaired turns that the edits make of (role, text) rows."""
    left, case, out = iter(rows), NOTHING, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        case = _KEEP[role[0]][case] if edit == "K" else _NEXT[case]
        out.append({"role": role if edit == "K" else _ROLES[case], "text": text})
    return out


def repair(turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """The faults and the repair of one conversation, given its turn numbers and (role, text) rows in order."""
    seen, faults = set(), []
    for row in rows:
        content = row[1].strip(_SPACE)
        faults.append("blank" if not content else "duplicate" if row in seen else "" if content[-1] in ".!?" else "truncated")
        seen.add(row)
    marks = {"": "-", "truncated": "t", "blank": "d", "duplicate": "d"}
    initials = [role[:1] or " " for role, _ in rows]
    cost, audit = cheapest_edits("".join(initial + marks[fault] for initial, fault in zip(initials, faults)))
    numbers = {turn for turn in turns if turn is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": apply_edits(audit, rows),
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the faults of every conversation and repair its turns at the least cost.

    ``conversations`` needs conv_id, turn, role and text, a row per turn. Turns are taken by
    number, missing numbers first, then by role and text. A missing role or text is one space. A
    turn is blank (no text), a duplicate (same role and text as an earlier turn), truncated (its
    text doesn't end in ``. ! ?``) or sound. Blank and duplicate turns must go.

    Returns a row per conv_id: gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbouring roles that may not follow each other), cost, audit (the initials of the edits:
    Keep, Rerole, Insert, Delete) and repaired, the turns after the edits. An empty table gives
    an empty result. A repaired conversation is one value, so the turns of one conversation meet
    in one task; a task holds one conversation at a time.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, held = None, [], 0
        now, turns, texts = None, [], []
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), *_fields()])
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if texts and conv_id != now:
                    done.append({"conv_id": now, **repair(turns, texts)})
                    held += len(texts)
                    turns, texts = [], []
                    if held >= 5000:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
                now = conv_id
                turns.append(turn)
                texts.append((role, text))
        if texts:
            done.append({"conv_id": now, **repair(turns, texts)})
            yield pa.RecordBatch.from_pylist(done, schema)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return in_order.mapInArrow(read, f"conv_id {kind}, {RESULT}")


def _fields() -> list[pa.Field]:
    numbers = [pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return [*numbers, pa.field("audit", pa.string()), pa.field("repaired", pa.list_(turn))]
