"""Repairing the structure of conversations with the fewest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  A depth-first branch-and-bound search finds the cheapest edits: every
open branch lies on an explicit stack; a branch is cut when its cost and the least cost
of finishing it reach the best solution so far, or when its position was reached before
in the same state at no greater cost.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
# The role that a new or renamed turn gets, by the initial of the turn before it.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
DELETE, RENAME, INSERT, LEFT_TRUNCATED = 3, 2, 2, 1
# What is missing at the end of a conversation, by the initial of its last turn.
UNFINISHED = {"": 0, "a": 0, "u": INSERT, "s": 2 * INSERT}
# Conversations turned into Python objects at once.
SLICE = 200
RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: blank, duplicate, truncated or none ("")."""
    found, seen = [], set()
    for turn in turns:
        said = turn[1].rstrip(SPACES)
        if not said:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if said[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return found


def moves(turns: list[tuple[str, str]], at: int, last: str) -> list[tuple[str, int, int, str]]:
    """Edits possible at turn ``at`` behind a turn with initial ``last``: letter, cost, next turn, new last initial.

    ``turns`` holds each turn's role initial and fault.  D deletes, K keeps, R renames the
    role and I inserts a turn.
    """
    found = [("I", INSERT, at, NEXT[last])]
    if at < len(turns):
        role, fault = turns[at]
        found.append(("D", DELETE, at + 1, last))
        if fault in ("", "truncated"):
            left = LEFT_TRUNCATED if fault else 0
            if role == NEXT[last] or (role == "s" and not last):
                found.append(("K", left, at + 1, role))
            if role != NEXT[last]:
                found.append(("R", RENAME + left, at + 1, NEXT[last]))
    return found


def suffix_bounds(turns: list[tuple[str, str]]) -> list[dict[str, int]]:
    """For every position and last initial, the least cost of finishing the conversation from there."""
    bounds = [UNFINISHED]
    for at in range(len(turns) - 1, -1, -1):
        here = {last: min(c + bounds[-1][new] for _, c, to, new in moves(turns, at, last) if to > at) for last in NEXT}
        for _ in range(2):  # more than two inserted turns in a row never pay
            here = {last: min(cost, INSERT + here[NEXT[last]]) for last, cost in here.items()}
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make the turns sound; of equal ones the first in ASCII order.

    A turn's branches are tried by bound, then by letter.  So of two branches that are
    equally good the one tried first has the smaller letters, and the later one can be cut.
    """
    bounds = suffix_bounds(turns)
    best, audit = math.inf, ""
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, 0, "", None)]
    while stack:
        cost, at, last, path = stack.pop()
        if cost + bounds[at][last] >= best or reached.get((at, last), math.inf) <= cost:
            continue
        reached[at, last] = cost
        if at == len(turns) and not UNFINISHED[last]:
            best, letters = cost, []
            while path:
                letter, path = path
                letters.append(letter)
            audit = "".join(reversed(letters))
            continue
        branches = sorted((cost + c + bounds[to][new], letter, cost + c, to, new) for letter, c, to, new in moves(turns, at, last))
        stack.extend((c, to, new, (letter, path)) for _, letter, c, to, new in reversed(branches))
    return best, audit


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role and text) after the edits."""
    out, rest, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        out.append((role if letter == "K" else ROLES[NEXT[last]], text))
        last = out[-1][0][:1]
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Gaps, faults, cheapest edits and repaired turns of one conversation, its turns in order."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_edits(list(zip(initials, found)))
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(found.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, [{"role": r, "text": t} for r, t in apply_edits(turns, audit)],
    )


def _repaired(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            rows = []
            for row in batch.slice(start, SLICE).to_pylist():
                turns = row["turns"] or []
                rows.append((row["conv_id"], *repair([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])))
            turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            types = [*[pa.int64()] * 7, pa.string(), turn]
            names = [field.split()[0] for field in RESULT.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_conversations(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find the structural faults of every conversation and repair it with the cheapest edits.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other
    columns are not read.  Turns go by number, null numbers first, equal numbers by role and
    text.  Deleting a turn costs 3 and is required for blank texts and for turns said
    before; renaming a role and inserting an empty turn cost 2; a text that stays without
    the end of its last sentence costs 1.

    Returns per conversation: ``conv_id``; ``gaps`` (missing turn numbers); the counts
    ``blank``, ``duplicate`` and ``truncated`` (a turn counts for its first fault);
    ``illegal`` (neighbours in a wrong order of roles); ``cost``; ``audit`` (a letter per
    edit: D delete, I insert, K keep, R rename); and the repaired ``turns``.

    Null roles and texts count as empty.  Rows with a null ``conv_id`` are left out.  With
    ``ids``, there is a row for every ``conv_id`` in it, also without any turn; without it,
    an empty table gives an empty result.  A conversation's turns, like its result, are one
    row, so they must fit in a task's memory.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    grouped = known.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    if ids is not None:
        every = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        grouped = every.join(grouped, "conv_id", "left")
    return grouped.mapInArrow(_repaired, RESULT)
