"""Repair of broken conversations, at the least cost, by a parser of their roles.

The roles of a sound conversation follow a small grammar: perhaps a system
turn, then a user and an assistant turn in turn. A shift-reduce parser (LR)
reads the turns and may also delete one, give it another role or insert an
empty one, each at a cost. All ways are followed at once in a graph-structured
stack. What may follow depends only on the state on top of a stack, so of
stacks with equal tops only the cheapest goes on; of equally cheap ones, that
whose edits spell the smaller text. A turn is settled as soon as all stacks
agree on it, so a conversation passes through a task as a stream and is never
held as a whole."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import arrow_schema, slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added where a turn that ends in the middle of a sentence stays.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# The grammar by role initials: conversation = "" | turns | s turns; turns = u a | turns u a.
# States: 0 start, 1 after s, 2 first u, 3 turns, 4 turns after s, 5 u of further turns, 6 and 7 complete.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 6, (3, "u"): 5, (4, "u"): 5, (5, "a"): 7}
#: Complete states: how many symbols they replace by ``turns``.
REDUCE = {6: 2, 7: 3}
AFTER_TURNS = {0: 3, 1: 4}
ACCEPTED = {0, 3, 4}

FAULTS = ("", "blank", "duplicate", "truncated")
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id bigint, position bigint, edit string, role string, text string"

Stack = tuple  # (state, the stack below), () at the bottom


class Edit(NamedTuple):
    """What is done at one turn; ``role`` and ``text`` are null if it is deleted."""

    kind: str
    role: str | None
    text: str | None


class Way(NamedTuple):
    """One stack with the cheapest edits that lead to it. ``rank`` orders the
    texts that the edits spell; ``last`` is a chain of the unsettled turns."""

    stack: Stack
    cost: int
    rank: int
    last: list


def shifted(stack: Stack, symbol: str) -> Stack | None:
    """The stack after ``symbol`` and all reductions; None if it can't stand here."""
    state = SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (AFTER_TURNS[stack[0]], stack)
    return stack


@cache
def inserted(stack: Stack) -> list[tuple[Stack, str]]:
    """Stacks after inserting up to two turns, with the initials of these.
    More would lead back to the same tops."""
    found = []
    for n in range(3):
        for symbols in product(ROLES, repeat=n):
            at = stack
            for symbol in symbols:
                at = at and shifted(at, symbol)
            if at:
                found.append((at, "".join(symbols)))
    return found


@cache
def options(stack: Stack, initial: str, fault: str) -> list[tuple[Stack, int, str, str, str]]:
    """All that can be done at a turn: new stack, cost, edits, initials of
    inserted turns before it, and its new initial ('' for its own role)."""
    found = []
    for at, before in inserted(stack):
        cost, edits = COST[INSERT] * len(before), INSERT * len(before)
        found.append((at, cost + COST[DELETE], edits + DELETE, before, ""))
        if fault in ("blank", "duplicate"):
            continue
        stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
        if kept := shifted(at, initial):
            found.append((kept, stays + COST[KEEP], edits + KEEP, before, ""))
        found += [(new, stays + COST[REROLE], edits + REROLE, before, role) for role in ROLES if (new := shifted(at, role))]
    return found


def _written(edits: str, before: str, role: str, turn: tuple[str, str] | None) -> Iterator[Edit]:
    """The edits at one turn."""
    for initial in before:
        yield Edit(INSERT, ROLES[initial], "")
    if turn is not None:
        if edits[-1] == DELETE:
            yield Edit(DELETE, None, None)
        else:
            yield Edit(edits[-1], ROLES.get(role, turn[0]), turn[1])


def _settled(ways: list[Way]) -> Iterator[Edit]:
    """The edits that all ways share; cuts them off the chains. A link is
    [link before, its depth, arguments of ``_written``]."""
    tips = [way.last for way in ways]
    while len({id(tip) for tip in tips}) > 1:
        deepest = max(tip[1] for tip in tips)
        tips = [tip[0] if tip[1] == deepest else tip for tip in tips]
    link, chain = tips[0], []
    while link[0] is not None:
        chain.append(link[2])
        link = link[0]
    tips[0][0] = None
    for arguments in reversed(chain):
        yield from _written(*arguments)


def repair(turns: Iterable[tuple[str, str, str]], settle_every: int = 256) -> Iterator[Edit | int]:
    """The cheapest edits that make ``turns`` (role, text, fault) a sound
    conversation, in order; at last the cost."""
    ways = [Way((0, ()), 0, 0, [None, 0, None])]
    for n, (role, text, fault) in enumerate(turns, 1):
        best: dict[int, tuple] = {}
        for way in ways:
            for stack, cost, edits, before, new_role in options(way.stack, role[:1], fault):
                found = (way.cost + cost, way.rank, edits, stack, before, new_role, way.last)
                if (known := best.get(stack[0])) is None or found[:3] < known[:3]:
                    best[stack[0]] = found
        spelled = {key: i for i, key in enumerate(sorted({found[1:3] for found in best.values()}))}
        ways = [Way(stack, cost, spelled[rank, edits], [last, n, (edits, before, new_role, (role, text))])
                for cost, rank, edits, stack, before, new_role, last in best.values()]
        if n % settle_every == 0:
            yield from _settled(ways)
    cost, _, edits, before, last = min(
        ((way.cost + COST[INSERT] * len(before), way.rank, INSERT * len(before), before, way.last)
         for way in ways for stack, before in inserted(way.stack) if stack[0] in ACCEPTED), key=lambda end: end[:3])
    yield from _settled([Way((), cost, 0, last)])
    yield from _written(edits, before, "", None)
    yield cost


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in slices(batches, "text") for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _report(conv_id: int | None, rows: Iterator[dict]) -> dict:
    counts, audit, digest = dict.fromkeys((*FAULTS, "illegal", "distinct"), 0), [], sha256()
    seen = {"first": None, "last": None, "initial": None}

    def counted() -> Iterator[tuple[str, str, str]]:
        for row in rows:
            counts[row["fault"]] += 1
            if row["turn"] is not None and row["turn"] != seen["last"]:
                counts["distinct"] += 1
                seen.update(first=row["turn"] if seen["first"] is None else seen["first"], last=row["turn"])
            initial = row["role"][:1]
            counts["illegal"] += seen["initial"] is not None and seen["initial"] + initial not in LEGAL_NEIGHBOURS
            seen["initial"] = initial
            yield row["role"], row["text"], row["fault"]

    cost, separator = 0, b""
    for edit in repair(counted()):
        if isinstance(edit, int):
            cost = edit
            continue
        audit.append(edit.kind)
        if edit.role is not None:
            digest.update(separator + f"{edit.role}:{edit.text}".encode())
            separator = b"\n"
    span = seen["last"] - seen["first"] + 1 if counts["distinct"] else 0
    return {"conv_id": conv_id, "gaps": span - counts["distinct"], "cost": cost, "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest()} | {c: counts[c] for c in (*FAULTS[1:], "illegal")}


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found = []
    for conv_id, rows in _conversations(batches):
        found.append(_report(conv_id, rows))
        if len(found) == 1000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for conv_id, rows in _conversations(batches):
        for position, edit in enumerate(repair((r["role"], r["text"], r["fault"]) for r in rows)):
            if isinstance(edit, Edit):
                found.append({"conv_id": conv_id, "position": position} | dict(zip(("edit", "role", "text"), edit)))
                size += 100 + len(edit.text or "")
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, size = [], 0
    yield pa.RecordBatch.from_pylist(found, schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, with the first fault of
    each: 'blank' has no text, 'duplicate' repeats the role and text of an
    earlier turn, 'truncated' does not end in a full stop, question mark or
    exclamation mark; otherwise ''.

    The rows of a conversation are ordered by turn (nulls first), role and
    text. Null roles and texts are a space."""
    given = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    solid = F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r"))
    fault = F.when(solid == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    return (given.repartition("conv_id").withColumn("copy", earlier).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``: missing turn numbers (``gaps``), turns by
    fault, neighbours whose roles can't follow each other (``illegal``), and
    the ``cost``, the edits (``audit``: K keep, R other role, D delete, I
    insert) and a digest of the cheapest repair. Blank and duplicate turns are
    always deleted. An empty table gives no rows; a null conv_id is a
    conversation of its own."""
    schema = arrow_schema(REPORT)
    return with_faults(turns).mapInArrow(lambda batches: _reports(batches, schema), REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, turn by turn; deleted turns
    have a null role and text."""
    schema = arrow_schema(TURNS)
    return with_faults(turns).mapInArrow(lambda batches: _repaired(batches, schema), TURNS)
