"""Repair of damaged conversations by the cheapest edits of their turns.

A sound conversation is a system turn or none, and then questions and answers in turn. Four
edits lead there: keep a turn, give it the role that is due, delete it, or insert an empty turn.

The cheapest edits come from a depth-first branch and bound over (turn, role state). The
bound of a suffix is its cheapest repair when it may break off anywhere, which is at most two
inserted turns too low. So only prefixes close to the optimum are followed, and a conversation takes
time in proportion to its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import ship_package

BLANKS = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a question, after an answer.
DUE = {0: 2, 1: 2, 2: 3, 3: 2}
ROLES = {2: "user", 3: "assistant"}
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, said before, or without an end of sentence."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append(BLANK if not text else DUPLICATE if turn in seen else TRUNCATED if text[-1] not in ".!?" else SOUND)
        seen.add(turn)
    return found


def row_edits(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that use up a turn."""
    yield "D", DELETE, state
    if fault in (TRUNCATED, SOUND):
        extra = UNFINISHED if fault == TRUNCATED else 0
        if (state, initial) in KEEPS:
            yield "K", extra, KEEPS[state, initial]
        yield "R", REROLE + extra, DUE[state]


#: All turns look alike to the search but for their initial and fault.
EDITS = {(state, initial, fault): list(row_edits(state, initial, fault))
         for state in DUE for initial in ("s", "u", "a", "") for fault in (BLANK, DUPLICATE, TRUNCATED, SOUND)}


def suffix_bounds(turns: list[tuple[str, str]]) -> list[list[int]]:
    """For each turn and state, the least cost of repairing what follows, if it may end anywhere."""
    bounds = [[0] * len(DUE)]
    for initial, fault in reversed(turns):
        after = bounds[-1]
        used = [min(cost + after[to] for _, cost, to in EDITS[state, initial, fault]) for state in DUE]
        bounds.append([min(used[s], INSERT + used[DUE[s]], 2 * INSERT + used[DUE[DUE[s]]]) for s in DUE])
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) of the best repair of (initial, fault) turns.

    The audit has one letter per edit, K, R, D or I; of equally cheap ones the first in ASCII order wins.
    """
    bounds, n = suffix_bounds(turns), len(turns)
    # An end after the system turn or a question takes at most two more turns.
    limit, incumbent = bounds[0][0] + 2 * INSERT, None
    cheapest = [[limit + 1] * len(DUE) for _ in range(n + 1)]
    stack = [(0, 0, 0, None)]
    while stack:
        i, state, cost, audit = stack.pop()
        # Prefixes come in ASCII order, so one that is only as cheap as an earlier one is worse.
        if cost >= cheapest[i][state] or cost + bounds[i][state] > limit:
            continue
        cheapest[i][state] = cost
        if i == n and state in COMPLETE:
            limit, incumbent = cost - 1, (cost, audit)
            continue
        edits = [("I", INSERT, DUE[state], i)]
        if i < n:
            edits += [(edit, more, to, i + 1) for edit, more, to in EDITS[state, *turns[i]]]
        for edit, more, to, at in sorted(edits, reverse=True):
            if cost + more + bounds[at][to] <= limit:
                stack.append((at, to, cost + more, (audit, edit)))
    cost, audit = incumbent
    letters = []
    while audit:
        audit, edit = audit
        letters.append(edit)
    return cost, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits."""
    result, state, left = [], 0, iter(turns)
    for edit in audit:
        if edit == "I":
            state = DUE[state]
            result.append((ROLES[state], ""))
            continue
        role, text = next(left)
        if edit == "K":
            state = KEEPS[state, role[:1]]
        elif edit == "R":
            state = DUE[state]
            role = ROLES[state]
        if edit != "D":
            result.append((role, text))
    return result


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest repair and repaired turns of one conversation of (turn, role, text)."""
    turns = [(role, text) for _, role, text in rows]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits([(c if c in ("s", "u", "a") else "", f) for c, f in zip(initials, found)])
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairwise(initials)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``key``, turn, role, text), repaired.

    * gaps: turn numbers missing between the first and the last one
    * blank, duplicate, truncated: turns by their first fault
    * illegal: neighbouring turns whose roles cannot follow each other
    * cost, audit: the cheapest edits, see ``cheapest_edits``
    * repaired: the turns afterwards, as an array of (role, text)

    Turns are taken by number, null first, then by role and text. Null texts are blank. A null or
    empty role, like any that does not begin with s, u or a, must change or go. Other columns
    are ignored; an empty table gives none. A task holds one conversation at a time.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    names = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    types = pa.schema([*[(c, pa.int64()) for c in names], ("audit", pa.string()),
                       ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    schema = rows.select("key", *[F.lit(0).cast("bigint").alias(c) for c in names], F.lit("").alias("audit"),
                         F.array().cast("array<struct<role:string,text:string>>").alias("repaired")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, started, kind = None, [], False, None
        for batch in batches:
            done, keys, kind = [], [], batch.schema.field(0).type
            for owner, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if started and owner != current:
                    keys.append(current)
                    done.append(repair(held))
                    held = []
                current, started = owner, True
                held.append(tuple(row))
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), *pa.RecordBatch.from_pylist(done, types).columns], ["key", *types.names])
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), *pa.RecordBatch.from_pylist([repair(held)], types).columns], ["key", *types.names])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
