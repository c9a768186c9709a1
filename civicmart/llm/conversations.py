"""Repair of the turn structure of conversations, with the fewest and lightest edits.

A well-formed conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Every state of a repair is a point of a lattice:
how many turns have been dealt with, and which role came last. Edits are its edges, with a cost
each. Two searches, one from the start and one back from all possible ends, always continue the
cheaper one. They stop when no cheaper or equally cheap way can be left where they meet; of all
cheapest ways, the one whose letters come first in the alphabet is taken.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}  # delete, insert, keep, change the role
CUT_OFF = 5  # added for a turn that stays although its text is cut off

START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # role of an inserted or changed turn

SPACE = " \t\n\v\f\r"
Point = tuple[int, int]  # turns dealt with, what came last


class Turns(NamedTuple):
    """What a repair depends on, with one character for each turn."""

    initials: str  # of the roles; a space where there is none
    faults: str  # BLANK, DUPLICATE, TRUNCATED or SOUND


BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"


def outline(turns: list[tuple[str, str]]) -> Turns:
    """Role and first fault of each (role, text): blank, seen before, or cut off before its end mark."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return Turns("".join(role[:1] or " " for role, _ in turns), "".join(faults))


def _edits(turns: Turns, point: Point) -> Iterator[tuple[str, int, Point]]:
    """The edits possible at a point, in alphabetical order: letter, cost and the point they lead to."""
    at, last = point
    after = FOLLOWS[last, NEEDED[last][0]]
    if at < len(turns.faults):
        yield "D", COSTS["D"], (at + 1, last)
    yield "I", COSTS["I"], (at, after)
    if at < len(turns.faults) and turns.faults[at] not in (BLANK, DUPLICATE):
        more = CUT_OFF if turns.faults[at] == TRUNCATED else 0
        if (last, turns.initials[at]) in FOLLOWS:
            yield "K", COSTS["K"] + more, (at + 1, FOLLOWS[last, turns.initials[at]])
        yield "R", COSTS["R"] + more, (at + 1, after)


def _origins(turns: Turns, point: Point) -> Iterator[tuple[int, Point]]:
    """The points from which one edit leads to a point, with its cost."""
    for at in range(max(point[0] - 1, 0), point[0] + 1):
        for last in (START, SYSTEM, USER, ASSISTANT):
            for _, cost, to in _edits(turns, (at, last)):
                if to == point:
                    yield cost, (at, last)


@functools.lru_cache(maxsize=1 << 12)
def cheapest(turns: Turns) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits that make the turns well-formed."""
    end = len(turns.faults)
    goals = {(end, START), (end, ASSISTANT)}
    # Of equally cheap points, each search settles first those it can pass through for free.
    ahead: dict[Point, int] = {}
    behind: dict[Point, int] = {}
    front, back = [(0, 0, START)], [(0, -at, last) for at, last in sorted(goals)]
    best = None
    while front and back and (best is None or front[0][0] + back[0][0] <= best):
        if front[0][0] <= back[0][0]:
            cost, at, last = heapq.heappop(front)
            near = [(step, to) for _, step, to in _edits(turns, (at, last))]
            mine, other, heap, sign = ahead, behind, front, 1
        else:
            cost, at, last = heapq.heappop(back)
            at = -at
            near = _origins(turns, (at, last))
            mine, other, heap, sign = behind, ahead, back, -1
        if (at, last) in mine:
            continue
        mine[at, last] = cost
        meetings = [cost + other[at, last]] if (at, last) in other else []
        if mine is ahead and (at, last) in goals:
            meetings.append(cost)
        for step, to in near:
            if to not in mine:
                heapq.heappush(heap, (cost + step, sign * to[0], to[1]))
            if to in other:
                meetings.append(cost + step + other[to])
        best = min([*meetings, *([] if best is None else [best])], default=None)

    # Points of the first search that a cheapest way passes through, found from its last point on.
    on_way: set[Point] = set()

    def leads_on(cost: int, step: int, to: Point) -> bool:
        if to in behind and cost + step + behind[to] == best:
            return True
        return to in on_way and ahead[to] == cost + step

    for point in reversed(ahead):
        cost = ahead[point]
        if point in goals and cost == best or any(leads_on(cost, step, to) for _, step, to in _edits(turns, point)):
            on_way.add(point)
    point, cost, letters = (0, START), 0, []
    while not (point in goals and cost == best):
        letter, step, point = next(edit for edit in _edits(turns, point) if leads_on(cost, edit[1], edit[2]))
        cost += step
        letters.append(letter)
    return best, "".join(letters)


def apply(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) of the turns after the edits."""
    left, last, out = iter(turns), START, []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        out.append((role if letter == "K" else NEEDED[last], text))
        last = FOLLOWS[last, out[-1][0][0]]
    return out


_REPAIRED = "struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,turns:array<struct<role:string,text:string>>>"
_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def _repaired(conversations: pa.Array) -> pa.Array:
    out = []
    for conversation in conversations:
        rows = conversation.as_py()
        turns = [(row["role"], row["text"]) for row in rows]
        numbers = {row["turn"] for row in rows} - {None}
        found = outline(turns)
        cost, audit = cheapest(found)
        out.append(
            {
                "blank": found.faults.count(BLANK),
                "duplicate": found.faults.count(DUPLICATE),
                "truncated": found.faults.count(TRUNCATED),
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(found.initials, found.initials[1:])),
                "cost": cost,
                "audit": audit,
                "turns": [{"role": role, "text": text} for role, text in apply(turns, audit)],
            }
        )
    return pa.array(out, _TYPE)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conv_id of `conversations` (conv_id, turn, role, text): its faults, the edits and
    the repaired turns.

    Turns are taken by number, null first; those with one number by role and text. Null roles and
    texts count as empty. `gaps` counts missing turn numbers, `illegal` neighbours whose roles
    may not follow each other, `audit` has a letter for each edit, in order. Conversations are
    repaired whole, so each must fit in one task, as its repaired text must in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", arrow_udf(_repaired, _REPAIRED)("turns").alias("_r")).select("conv_id", "_r.*")


def digest(repaired: DataFrame) -> DataFrame:
    """`repaired` with a hash of the repaired turns, `role:text` on a line each, in place of them."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
