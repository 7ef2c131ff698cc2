"""Conversation repair: the cheapest edits that turn damaged turns into a well-formed conversation.

A well-formed conversation has an optional system turn, then user and
assistant in turn, and ends with an assistant; it may also be empty. Each turn
is kept, given another role or deleted, and empty turns may be inserted. These
edits are the steps of a lattice whose nodes are (turns done, role due). The
search runs from both ends at once: two heaps settle nodes in order of cost
until no cheaper or equal way can be open, and of all equally cheap ways
through a node that both have settled, the one with the least audit is taken.

A long conversation is searched in segments, each between the roles due at
its ends; joined from the last one forwards they give the same edits as one
search, since of two equally cheap audits of the same turns neither begins
with the other. Many conversations have the same roles and faults, and each
such segment is searched once in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm.tokens import TableMemo

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
FAULTS = [BLANK, DUPLICATE, TRUNCATED]

#: What may follow: (what has been read, initial of the next role) to what has been read then.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
ENDS = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

SEGMENT_TURNS = 32

#: Searched segments that a task remembers.
KNOWN_SEGMENTS = 1 << 16

Turns = tuple[tuple[str, str], ...]
Node = tuple[int, int]
Way = tuple[int, str]

_known = TableMemo()


def _steps(turns: Turns, done: int) -> list[tuple[int, int, int, str, int]]:
    """``(before, after, turns read, edit, cost)`` of every edit possible after ``done`` turns."""
    steps = [(a, b, 0, INSERT, COST[INSERT]) for (a, role), b in FOLLOWS.items() if role in ROLES]
    if done == len(turns):
        return steps
    initial, fault = turns[done]
    steps += [(state, state, 1, DELETE, COST[DELETE]) for state in range(4)]
    if fault in (BLANK, DUPLICATE):
        return steps
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for (a, role), b in FOLLOWS.items():
        if role == initial:
            steps.append((a, b, 1, KEEP, COST[KEEP] + extra))
        if role in ROLES:
            steps.append((a, b, 1, REROLE, COST[REROLE] + extra))
    return steps


class _Front:
    """One direction of the search: settled nodes with the cheapest, then least, audit to each.

    Nodes leave the heap by cost, then by turns read. Only keeping a turn is
    free, and it reads one, so all equally cheap ways to a node are known when
    it leaves.
    """

    def __init__(self, node: Node, edges: dict[Node, list], forward: bool) -> None:
        self.heap = [(0, 0, "", node)]
        self.edges, self.forward = edges, forward
        self.settled: dict[Node, Way] = {}

    def longer(self, audit: str, more: str) -> str:
        return audit + more if self.forward else more + audit

    def settle(self, opposite: _Front) -> Iterator[Way]:
        """Settle the next node, and return the ways that now cross over to ``opposite``."""
        cost, read, audit, node = heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = cost, audit
        for other, turns, edit, price in self.edges.get(node, ()):
            longer = self.longer(audit, edit)
            if other in opposite.settled:
                rest, remaining = opposite.settled[other]
                yield cost + price + rest, self.longer(longer, remaining)
            if other not in self.settled:
                heappush(self.heap, (cost + price, read + turns, longer, other))


def segment_edits(turns: Turns, first: int, last: int) -> Way | None:
    """The cost and audit of the best edits that lead from state ``first`` to ``last``, or None."""
    onward: dict[Node, list] = {}
    back: dict[Node, list] = {}
    for done in range(len(turns) + 1):
        for a, b, read, edit, price in _steps(turns, done):
            onward.setdefault((done, a), []).append(((done + read, b), read, edit, price))
            back.setdefault((done + read, b), []).append(((done, a), read, edit, price))
    one, other = _Front((0, first), onward, True), _Front((len(turns), last), back, False)
    ways = [(0, "")] if not turns and first == last else []
    ways += [*one.settle(other), *other.settle(one)]
    # A way that has not crossed yet costs at least as much as both heads together.
    while one.heap and other.heap and (not ways or one.heap[0][0] + other.heap[0][0] <= min(ways)[0]):
        ways += one.settle(other) if one.heap[0][:2] <= other.heap[0][:2] else other.settle(one)
        ways = [min(ways)] if ways else []
    return min(ways, default=None)


def _known_segment_edits(turns: Turns, first: int, last: int) -> Way | None:
    key = turns, first, last
    if key not in _known:
        if len(_known) >= KNOWN_SEGMENTS:
            _known.clear()
        _known[key] = segment_edits(*key)
    return _known[key]


def cheapest_edits(turns: Turns) -> Way:
    """The least cost that makes the turns well-formed, and the initials of the edits; of equally cheap ones the least text.

    ``turns`` has the initial of each role and the turn's fault.
    """
    # The best way to end, by the state that it starts from.
    rest: dict[int, Way] = {state: (0, "") for state in ENDS}
    for begin in range((max(len(turns), 1) - 1) // SEGMENT_TURNS * SEGMENT_TURNS, -1, -SEGMENT_TURNS):
        part = turns[begin : begin + SEGMENT_TURNS]
        joined = {}
        for first in range(4) if begin else (NOTHING,):
            ways = [(_known_segment_edits(part, first, last), way) for last, way in rest.items()]
            ways = [(head[0] + tail[0], head[1] + tail[1]) for head, tail in ways if head]
            if ways:
                joined[first] = min(ways)
        rest = joined
    return rest[NOTHING]


def apply_edits(roles: list[str], texts: list[str], audit: str) -> tuple[list[str], list[str]]:
    """The roles and texts of the repaired conversation."""
    new_roles: list[str] = []
    new_texts: list[str] = []
    turn = 0
    for edit in audit:
        if edit != DELETE:
            due = "assistant" if new_roles and new_roles[-1].startswith("u") else "user"
            new_roles.append(roles[turn] if edit == KEEP else due)
            new_texts.append("" if edit == INSERT else texts[turn])
        turn += edit != INSERT
    return new_roles, new_texts


def _faults(roles: list[str], texts: list[str], ends: list[str]) -> list[str]:
    """The first fault of each turn; ``ends`` has the last character that is not white space."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for role, text, end in zip(roles, texts, ends, strict=True):
        repeated = (role, text) in seen
        seen.add((role, text))
        faults.append(BLANK if not end else DUPLICATE if repeated else SOUND if end in ".!?" else TRUNCATED)
    return faults


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_RESULT = ", ".join(["conv_id long", *(f"{name} long" for name in _COUNTS), "audit string", "repaired array<struct<role: string, text: string>>"])


def _repair(turns: list[int | None], roles: list[str], texts: list[str], ends: list[str]) -> tuple[list[int], str, list[str], list[str]]:
    """The counts in the order of ``_COUNTS``, the audit, and the repaired roles and texts."""
    faults = _faults(roles, texts, ends)
    initials = [role[:1] for role in roles]
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(tuple(zip(initials, faults, strict=True)))
    return [gaps, *map(faults.count, FAULTS), illegal, cost], audit, *apply_edits(roles, texts, audit)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list]]]:
    """Each conversation with its columns, from sorted rows whose conversations may go on in the next batch."""
    current, columns = None, [[], [], [], []]
    for batch in batches:
        ids, *values = (column.to_pylist() for column in batch.columns)
        starts = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
        for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
            if ids[a] != current:
                if columns[0]:
                    yield current, columns
                current, columns = ids[a], [[], [], [], []]
            for column, new in zip(columns, values, strict=True):
                column += new[a:b]
    if columns[0]:
        yield current, columns


def _repaired(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired", pa.list_(_TURN))])
    ids, counts, audits, bounds, roles, texts = [], [], [], [0], [], []

    def batch() -> pa.RecordBatch:
        turns = pa.StructArray.from_arrays([pa.array(roles, pa.string()), pa.array(texts, pa.string())], fields=list(_TURN))
        numbers = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *numbers, pa.array(audits), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), turns)], schema=schema)

    for conv_id, columns in _conversations(batches):
        numbers, audit, new_roles, new_texts = _repair(*columns)
        ids.append(conv_id)
        counts.append(numbers)
        audits.append(audit)
        roles += new_roles
        texts += new_texts
        bounds.append(len(roles))
        if len(ids) == size or len(roles) > 10 * size:
            yield batch()
            ids, counts, audits, bounds, roles, texts = [], [], [], [0], [], []
    if ids:
        yield batch()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    ``blank`` turns have no character but white space, ``duplicate`` ones an
    earlier turn's role and text, and ``truncated`` ones do not end in ``.``,
    ``!`` or ``?``; each turn counts with its first fault. ``gaps`` counts turn
    numbers that are missing between the first and the last, ``illegal``
    neighbours whose roles may not follow each other. ``cost``, ``audit`` (the
    initials of keep, rerole, delete and insert) and the ``repaired`` turns
    tell the repair.

    Turns are taken by number, missing numbers first, and under one number by
    role and text. A null role or text counts as one space. Rows without a
    ``conv_id`` belong to no conversation and are left out. The rows are sorted by
    Spark, and a task holds one conversation at a time.
    """
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    turns = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    turns = turns.repartition("conv_id").sortWithinPartitions(*order)
    return turns.select("*", end.alias("end")).mapInArrow(_repaired, _RESULT)
