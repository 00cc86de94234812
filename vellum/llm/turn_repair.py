"""Repair of conversations whose turns were lost, doubled, blanked or given the wrong role.

A repaired conversation is empty or alternates between user and assistant, perhaps
after a system turn. The cheapest edits are found by dynamic programming over
four states, the role written last or none. Equal turns in a row are one run:
a run changes the costs by a power of one matrix, where sums and minima take
the place of products and sums, and powers of two are kept. The edits of a
run are then read off by halving it.

A conversation may be spread over many tasks. The first and last conversation of
each task are summed up by what they do to the costs, which ties the parts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.text import SPACES
from vellum.operators.skew import splittable
from vellum.session import cut_lineage

DELETE, INSERT, REROLE, LATE = 3, 2, 2, 1

#: States: nothing written yet, or the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {"su", "ua", "au"}
NEVER = 1 << 60

#: Costs still to come when no turn is left: a conversation may end with an assistant turn or be empty.
ENDED = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]

#: A turn as the costs see it: the first letter of its role and whether its text breaks off. None must be deleted.
Symbol = tuple[str, bool] | None


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _kept(state: int, symbol: Symbol) -> int | None:
    """The state after a turn that stays as it is, if it may."""
    if symbol and (symbol[0] == INITIALS[_next(state)] or (state == START and symbol[0] == "s")):
        return next(s for s, initial in INITIALS.items() if initial == symbol[0])
    return None


@lru_cache(None)
def _power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """The least cost from state to state over ``2**k`` equal turns, with turns inserted before each."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][t] for m in range(4)) for t in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, state = [NEVER] * 4, start
        for spent in (0, INSERT, 2 * INSERT):
            moves = [(state, DELETE)]
            if symbol:
                moves += [(_next(state), REROLE + LATE * symbol[1])]
                if (kept := _kept(state, symbol)) is not None:
                    moves += [(kept, LATE * symbol[1])]
            for to, cost in moves:
                row[to] = min(row[to], spent + cost)
            state = _next(state)
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(1 << 16)
def _before(symbol: Symbol, length: int, after: Costs) -> Costs:
    """Costs to come before a run of equal turns, from those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in _power(symbol, k))
    return after


def _unrolled(symbol: Symbol, length: int, state: int, before: Costs, after: Costs, edits: list) -> int:
    """Append the cheapest edits of a run, of these the first by alphabet, and return the state they end in."""
    if DELETE * length + after[state] == before[state]:
        edits.append(("D", length))
        return state
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        middle = _before(symbol, half, after)
        state = _unrolled(symbol, length - half, state, before, middle, edits)
        return _unrolled(symbol, half, state, middle, after, edits)
    while DELETE + after[state] != before[state]:
        if INSERT + before[_next(state)] == before[state]:
            edits.append(("I", 1))
            state = _next(state)
        elif (kept := _kept(state, symbol)) is not None and LATE * symbol[1] + after[kept] == before[state]:
            edits.append(("K", 1))
            return kept
        else:
            edits.append(("R", 1))
            return _next(state)
    edits.append(("D", 1))
    return state


def cheapest_edits(runs: list[tuple[Symbol, int]], state: int = START, after: Costs = ENDED,
                   last: bool = True) -> tuple[list[tuple[str, int]], int]:
    """Edits as (initial, times), and the state after them. Inserts at the end belong to the ``last`` part."""
    costs = [after]
    for symbol, length in reversed(runs):
        costs.append(_before(symbol, length, costs[-1]))
    edits = []
    for symbol, length in runs:
        state = _unrolled(symbol, length, state, costs.pop(), costs[-1], edits)
    while last and ENDED[state]:
        edits.append(("I", 1))
        state = _next(state)
    return edits, state


@dataclass
class Part:
    """What is known of the rest when only a part of a conversation is at hand."""

    state: int = START
    after: Costs = ENDED
    last: bool = True
    role: str | None = None


@dataclass
class Turn:
    """One or more copies of a turn in a row, all with the same fault."""

    symbol: Symbol
    copies: int
    fault: str | None
    turn: int | None
    role: str
    text: str


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[Turn]]]:
    """Consecutive turns of the same conversation; of equal turns only the first can be without fault."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        turns = []
        for _, turn, role, fault, copies, text in group:
            symbol = None if fault in ("blank", "duplicate") else (role[:1], fault == "truncated")
            turns.append(Turn(symbol, 1, fault, turn, role, text))
            if copies > 1:
                turns.append(Turn(None, copies - 1, "blank" if fault == "blank" else "duplicate", turn, role, text))
        yield conversation, turns


def _runs(turns: list[Turn]) -> list[tuple[Symbol, int]]:
    return [(symbol, sum(t.copies for t in run)) for symbol, run in groupby(turns, key=lambda t: t.symbol)]


def _in_order(turns: DataFrame) -> DataFrame:
    """Distinct turns with their faults and numbers of copies, sorted over all tasks."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    rows = rows.withColumns({"digest": F.sha2("text", 256), "place": place})
    again = (rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"))
             .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
    bare = F.btrim("text", F.lit(SPACES))
    fault = (F.when(bare == "", "blank").when(F.col("first") < F.col("place"), "duplicate")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    order = ["conv_id", "turn", "role", "text"]
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    return cut_lineage(rows.join(splittable(again), same, "left")
                       .select("conv_id", "turn", "role", fault.alias("fault"), "copies", "text")
                       .repartitionByRange(*order).sortWithinPartitions(*order))


def _ties(rows: DataFrame) -> dict[tuple[int, int | None], Part]:
    """For each task and conversation that goes on in another task, what its part must know of the others.

    Only the first and last conversation of a task can do so, so this collects two small rows a task.
    """
    narrow = rows.select(F.spark_partition_id().alias("task"), "conv_id", "turn", "role", "fault", "copies")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for task, conversation, turns in _parts(batches):
            runs, columns = _runs(turns), []
            for state in range(4):
                costs = tuple(0 if s == state else NEVER for s in range(4))
                for symbol, length in reversed(runs):
                    costs = tuple(min(c, NEVER) for c in _before(symbol, length, costs))
                columns += costs
            last = task, conversation, columns, turns[-1].role[:1]
            first = first or last
        for row in [first] * (first is not None) + [last] * (first is not last):
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                row, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string()))], ["task", "conv_id", "costs", "role"])

    ends = sorted(narrow.mapInArrow(summed, "task long, conv_id long, costs array<long>, role string").collect(),
                  key=lambda row: (row[0], row[1] is not None, row[1]))
    chains = [chain for _, group in groupby(ends, key=lambda row: row[1]) if len(chain := list(group)) > 1]
    parts = {}
    for chain in chains:
        after = ENDED
        for k in reversed(range(len(chain))):
            task, conversation, costs, _ = chain[k]
            parts[task, conversation] = Part(START, after, k == len(chain) - 1, chain[k - 1][3] if k else None)
            after = tuple(min(costs[4 * t + s] + after[t] for t in range(4)) for s in range(4))
    if not parts:
        return parts

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, conversation, turns in _parts(batches):
            if part := parts.get((task, conversation)):
                runs = _runs(turns)
                ends = [cheapest_edits(runs, state, part.after, part.last)[1] for state in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task], pa.int64()), pa.array([conversation], pa.int64()), pa.array([ends])],
                    ["task", "conv_id", "ends"])

    reached = {(task, conversation): ends for task, conversation, ends in
               narrow.mapInArrow(followed, "task long, conv_id long, ends array<long>").collect()}
    for chain in chains:
        state = START
        for task, conversation, *_ in chain:
            parts[task, conversation].state = state
            state = reached[task, conversation][state]
    return parts


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[Turn]]]:
    """As ``_conversations``, for rows that begin with the number of their task and have no text."""
    task = []

    def rest() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                task[:] = [batch.column(0)[0].as_py()]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.nulls(batch.num_rows)], list("abcdef"))

    for conversation, turns in _conversations(rest()):
        yield task[0], conversation, turns


EDITS = {"K": "keep", "D": "delete", "I": "insert", "R": "rerole"}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair of every conversation.

    Columns: ``conv_id``, ``place`` (orders the rows of a conversation), ``edit`` (keep, delete,
    insert or rerole), ``role`` and ``text`` after it, ``turn``, ``copies`` (equal deleted turns share a
    row), ``fault`` (blank, duplicate or truncated), ``breaks`` (neighbouring turns out of order, up
    to this one) and ``cost``.

    Turns come in order of turn, role and text, null turns first. Null roles and texts count as empty.
    Blank turns and those whose role and text came before are deleted. Repeated rows are duplicates,
    an empty table gives no rows, and other columns are ignored.
    """
    rows = _in_order(turns)
    ties = _ties(rows)
    names = ["conv_id", "place", "edit", "role", "text", "turn", "copies", "fault", "breaks", "cost"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, out = None, 0, []

        def without_task() -> Iterator[pa.RecordBatch]:
            nonlocal task
            for batch in batches:
                if batch.num_rows:
                    task = batch.column(0)[0].as_py()
                    yield pa.RecordBatch.from_arrays(batch.columns[1:], list("abcdef"))

        for conversation, own in _conversations(without_task()):
            part = ties.get((task, conversation), Part())
            edits, _ = cheapest_edits(_runs(own), part.state, part.after, part.last)
            for row in _applied(own, edits, part):
                out.append((conversation, (task << 40) + place, *row))
                place += 1
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.select(F.spark_partition_id().alias("task"), "conv_id", "turn", "role", "fault", "copies", "text").mapInArrow(
        edited, "conv_id long, place long, edit string, role string, text string, turn long, copies long, fault string, "
                "breaks long, cost long")


def _applied(turns: list[Turn], edits: list[tuple[str, int]], part: Part) -> Iterator[tuple]:
    """The turns after their edits; one edit may delete several turns, and parts of one."""
    state, role, queue = part.state, part.role, iter(edits)
    edit, times = next(queue, ("", 0))
    for turn in turns:
        left = turn.copies
        while left:
            if edit == "I":
                state = _next(state)
                yield EDITS[edit], ROLES[state], "", None, 1, None, 0, INSERT
                edit, times = next(queue)
                continue
            taken = min(left, times)
            breaks = taken - 1 + (role is not None and role + turn.role[:1] not in IN_ORDER)
            late = LATE * (turn.fault == "truncated")
            if edit == "D":
                row = turn.role, turn.text, turn.turn, taken, turn.fault, breaks, DELETE * taken
            elif edit == "K":
                state = _kept(state, turn.symbol)
                row = turn.role, turn.text, turn.turn, 1, turn.fault, breaks, late
            else:
                state = _next(state)
                row = ROLES[state], turn.text, turn.turn, 1, turn.fault, breaks, REROLE + late
            yield EDITS[edit], *row
            role, left, times = turn.role[:1], left - taken, times - taken
            if not times:
                edit, times = next(queue, ("", 0))
    while edit == "I":
        state = _next(state)
        yield EDITS[edit], ROLES[state], "", None, 1, None, 0, INSERT
        edit, times = next(queue, ("", 0))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults, costs and edits of every conversation, with a digest of the repaired text.

    The digest runs over a conversation from its first word to its last, so the edits
    of each are brought to one task, which reads them in order and holds none of them.
    """
    rows = (repaired_turns(turns).select("conv_id", "turn", "copies", "fault", "breaks", "cost", "edit", "role", "text", "place")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    initials = {name: initial for initial, name in EDITS.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conversation, group in groupby(edits, key=lambda row: row[0]):
            counts, illegal, total, audit, digest, between = dict.fromkeys(names[2:5], 0), 0, 0, [], sha256(), b""
            first = last = None
            turns = 0
            for _, turn, copies, fault, breaks, cost, edit, role, text in group:
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                if fault:
                    counts[fault] += copies
                illegal, total = illegal + breaks, total + cost
                audit.append(initials[edit] * copies)
                if edit != "delete":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            gaps = last - first + 1 - turns if turns else 0
            out.append((conversation, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()))
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.mapInArrow(read, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, repaired_sha256 string")
