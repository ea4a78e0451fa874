"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is empty, or has pairs of user and assistant turns, perhaps
behind one system turn.  Each conversation gets the cheapest list of edits that
makes it sound: keep a turn (free), give it the other role, delete it, or insert
an empty one.

The edits come from a shortest path over turns and four states.  A backward pass
finds the cost of completing the conversation from every turn and state, but
stores it at every square root of n turns only.  The forward walk computes one
stretch between two such checkpoints again at a time and follows the edges that
lie on a cheapest path, of equals the one whose letter comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from math import isqrt
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import store

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an
# assistant turn.  A new or changed turn always takes the role due next.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Cost of ending a conversation in each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

# What a turn's code says: its role's state, or 0 for any other role, whether
# it must go, and whether it is cut off.
MUST_GO, IS_CUT_OFF = 4, 8
Costs = tuple[int, int, int, int]


def _keeps(code: int, state: int) -> bool:
    """Whether a turn may follow ``state`` as it is."""
    role = code & 3
    return role == DUE[state] or (state == START and role == SYSTEM)


def costs_before(code: int, after: Costs) -> Costs:
    """Cost of completing a conversation from each state before a turn."""
    found = [DELETE + cost for cost in after]
    if not code & MUST_GO:
        own = CUT_OFF if code & IS_CUT_OFF else 0
        for state in range(4):
            found[state] = min(found[state], REROLE + own + after[DUE[state]])
            if _keeps(code, state):
                found[state] = min(found[state], own + after[code & 3])
    user, assistant = min(found[USER], INSERT + found[ASSISTANT]), min(found[ASSISTANT], INSERT + found[USER])
    return min(found[START], INSERT + user), min(found[SYSTEM], INSERT + user), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost of repairing a conversation and the initials of its edits: Keep,
    Rerole, Delete and Insert, in order."""
    stretch, count = isqrt(len(codes)) + 1, len(codes)
    checkpoints = {count: AT_END}
    costs: Costs = AT_END
    for turn in range(count - 1, -1, -1):
        costs = costs_before(codes[turn], costs)
        if turn % stretch == 0:
            checkpoints[turn] = costs
    edits, state = [], START
    for first in range(0, count, stretch):
        last = min(first + stretch, count)
        known = [checkpoints[last]]
        for turn in range(last - 1, first - 1, -1):
            known.append(costs_before(codes[turn], known[-1]))
        known.reverse()
        for turn in range(first, last):
            before, after, code = known[turn - first], known[turn - first + 1], codes[turn]
            own = CUT_OFF if code & IS_CUT_OFF else 0
            while DELETE + after[state] != before[state] == INSERT + before[DUE[state]]:
                edits.append("I")
                state = DUE[state]
            if DELETE + after[state] == before[state]:
                edits.append("D")
            elif _keeps(code, state) and own + after[code & 3] == before[state]:
                edits.append("K")
                state = code & 3
            else:
                edits.append("R")
                state = DUE[state]
    while AT_END[state]:
        edits.append("I")
        state = DUE[state]
    return costs[START], "".join(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches, one by one."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in some], schema)
            some = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in some], schema)


def _survey(turns: Iterable[tuple]) -> tuple:
    """Faults and edits of one conversation, from ``(id, turn, code, fault)``
    in order.  A byte per turn is all that is kept."""
    codes, illegal, faults = bytearray(), 0, {"blank": 0, "duplicate": 0, "truncated": 0}
    lowest = highest = latest = None
    distinct = 0
    for _, turn, code, fault in turns:
        if codes and (codes[-1] & 3, code & 3) not in LEGAL:
            illegal += 1
        codes.append(code)
        if fault:
            faults[fault] += 1
        if turn is not None and turn != latest:
            lowest, highest, latest, distinct = turn if lowest is None else lowest, turn, turn, distinct + 1
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, *cheapest_edits(bytes(codes))


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The ``(role, text, edit)`` that edits make of ``(role, text)`` turns."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = STATE_OF[role[0]] if edit == "K" else DUE[state]
        yield role if edit == "K" else ROLE_NAMES[state], text, edit


@dataclass(frozen=True)
class Repairs:
    """``conversations`` has one row for each: ``gaps`` (turn numbers missing
    between the first and the last), the counts ``blank``, ``duplicate``,
    ``truncated`` and ``illegal``, ``cost`` and the edits as ``audit``.

    ``turns`` holds the repaired turns: ``place`` from 1, ``role``, ``text`` and
    ``edit``.  The turns of a conversation follow each other in one partition."""

    conversations: DataFrame
    turns: DataFrame


def _coded(rows: DataFrame) -> DataFrame:
    """Adds every turn's place, fault and code."""
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("id", "role", "text").orderBy("place")
    spoken = F.regexp_replace("text", r"[ \t-\r]+$", "")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(spoken == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), "truncated")
    )
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    extra = F.when(F.col("fault") == "truncated", IS_CUT_OFF).when(F.col("fault").isNotNull(), MUST_GO).otherwise(0)
    placed = rows.withColumn("place", F.row_number().over(in_order).cast("bigint"))
    return placed.withColumn("fault", fault).withColumn("code", role + extra)


def repair(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> Repairs:
    """Find the cheapest repair of every conversation and carry it out.

    A turn goes if its text is blank or if an earlier turn has its role and
    text; it is cut off if it does not end in a full stop, an exclamation mark
    or a question mark, which costs a point unless it is deleted.  Turns are
    taken by number, those without one first, then by role and text.  A null
    role or text counts as one space.  Rows without an id form a conversation
    of their own; other columns are ignored; an empty table gives no rows.

    One task reads a conversation, however long, as a sorted stream, and keeps
    one byte of each of its turns."""
    spark_type = conversations.schema[id_column].dataType.simpleString()
    rows = conversations.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))),
    )
    coded = store(_coded(rows), "coded-turns").frame

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        numbers = [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        schema = pa.schema([first.schema.field(0), *numbers, ("audit", pa.string())])
        found = ((key, *_survey(turns)) for key, turns in groupby(_rows(chain([first], batches)), lambda row: row[0]))
        yield from _in_batches(found, schema)

    surveyed = store(
        _sorted(coded.select("id", "turn", "code", "fault", "place"), "place").drop("place").mapInArrow(
            survey,
            f"id {spark_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
            " cost bigint, audit string",
        ),
        "conversation-edits",
    ).frame

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        texts = [(n, pa.string()) for n in ("role", "text", "edit")]
        schema = pa.schema([first.schema.field(0), ("place", pa.int64()), *texts])

        def turns() -> Iterator[tuple]:
            for key, own in groupby(_rows(chain([first], batches)), lambda row: row[0]):
                edits = next(own)[2]
                for place, turn in enumerate(_repaired(edits, (row[1:] for row in own)), 1):
                    yield key, place, *turn

        yield from _in_batches(turns(), schema)

    # The edits of a conversation come before its turns.
    edits = surveyed.select("id", F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("bigint").alias("place"))
    turns = _sorted(edits.unionByName(coded.select("id", "role", "text", "place")), "place").drop("place")
    return Repairs(
        surveyed.withColumnRenamed("id", id_column),
        turns.mapInArrow(rewrite, f"id {spark_type}, place bigint, role string, text string, edit string").withColumnRenamed(
            "id", id_column
        ),
    )


def _sorted(rows: DataFrame, place: str) -> DataFrame:
    return rows.repartition("id").sortWithinPartitions("id", place)


def transcript_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, in hexadecimal
    digits, as ``sha256``.  Takes ``turns`` of ``Repairs``, whose order it
    relies on."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return

        def found() -> Iterator[tuple]:
            for key, own in groupby(_rows(chain([first], batches)), lambda row: row[0]):
                _, role, text = next(own)
                state = hashlib.sha256(f"{role}:{text}".encode())
                for _, role, text in own:
                    state.update(f"\n{role}:{text}".encode())
                yield key, state.hexdigest()

        yield from _in_batches(found(), pa.schema([first.schema.field(0), ("sha256", pa.string())]))

    kind = turns.schema[id_column].dataType.simpleString()
    return turns.select(id_column, "role", "text").mapInArrow(digest, f"{id_column} {kind}, sha256 string")
