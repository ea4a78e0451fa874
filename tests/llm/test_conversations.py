import hashlib
import heapq
import random
import re

import pytest

from starloom.llm.conversations import cheapest_edits, repair, transcript_digests

RANDOM = random.Random(6)
SOUND = re.compile("(s?(ua)+)?")


def made_up_turns(count):
    """Made-up turns, some of them blank, repeated, cut off or without a role."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Yes. \n", "end.\x0b", "a\nb."]
    return [
        (RANDOM.choice([None, 0, 1, 2, 3, 4, 7]), RANDOM.choice(roles), RANDOM.choice(texts)) for _ in range(count)
    ]


def faults(turns):
    """Rows in order, with the first fault of each."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, found = set(), []
    for _, role, text in rows:
        spoken = re.sub(r"[^\x20\x09-\x0D]", "", text) != text and text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not spoken else "duplicate" if (role, text) in seen else None if spoken[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return [r[0] for r in rows], found


def cheapest(rows):
    """Cost, edits and turns of the best repair: Dijkstra over whole lists of
    edits, ordered by cost and then by the edits themselves."""
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, turns
        state = at, roles if len(roles) < 2 else roles[-1]
        if state in done or not SOUND.match(roles + "ua"):
            continue
        done.add(state)
        steps = [(2, "I", at, name, "") for name in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append((3, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps.append((extra, "K", at + 1, role, text))
                steps += [(2 + extra, "R", at + 1, name, text) for name in ("user", "assistant")]
        for price, edit, to, role, text in steps:
            if role is None:
                heapq.heappush(queue, (cost + price, edits + edit, to, roles, turns))
            elif role and any(SOUND.fullmatch(roles + role[0] + rest) for rest in ("", "a", "ua")):
                heapq.heappush(queue, (cost + price, edits + edit, to, roles + role[0], (*turns, f"{role}:{text}")))


def expected(turns):
    numbers, rows = faults(turns)
    known = {n for n in numbers if n is not None}
    cost, edits, kept = cheapest(rows)
    initials = [role[:1] for role, _, _ in rows]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(sum(f == kind for _, _, f in rows) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(kept).encode()).hexdigest(),
    )


def test_repairs_equal_an_exhaustive_search(spark):
    made = {i: made_up_turns(RANDOM.randint(1, 9)) for i in range(250)}
    rows = [(i, *turn, 1) for i, turns in made.items() for turn in turns]
    RANDOM.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place int").repartition(7)
    repairs = repair(table)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repairs.turns).collect()}
    empty = hashlib.sha256().hexdigest()
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in repairs.conversations.collect()}
    assert found == {i: expected(turns) for i, turns in made.items()}


def test_long_conversations_and_odd_tables(spark):
    turns = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(50_000) if i not in (7, 40_000)]
    table = spark.createDataFrame([(None, *t) for t in turns], "conv_id string, turn int, role string, text string")
    repairs = repair(table)
    (row,) = repairs.conversations.collect()
    assert row.conv_id is None and row.gaps == 2 and row.cost == 4
    assert row.audit.count("K") + row.audit.count("R") + row.audit.count("D") == len(turns)
    assert repairs.turns.count() == len(turns) + row.audit.count("I") - row.audit.count("D")
    nothing = repair(table.limit(0))
    assert nothing.conversations.count() == nothing.turns.count() == transcript_digests(nothing.turns).count() == 0


@pytest.mark.parametrize("codes, edits", [(b"", ""), (bytes([1]), "D"), (bytes([2]), "KI"), (bytes([3, 3]), "RK"), (bytes([6]), "D")])
def test_edits_of_short_conversations(codes, edits):
    cost, found = cheapest_edits(codes)
    assert found == edits and cost == sum({"K": 0, "D": 3, "I": 2, "R": 2}[e] for e in edits)
