"""Conversation repair against a search of all edits. All turns are made up for the test."""

import heapq
import random
import re

from lakeloom.llm import conversations


def plain_repair(turns):
    """Best (cost, audit) over all sequences of edits, each state of the role text kept whole."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles))
        following = [("I", 3, i, roles + c) for c in "ua"] if len(roles) < 2 * len(turns) + 2 else []
        if i < len(turns):
            initial, fault = turns[i]
            following.append(("D", 4, i + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                following += [("K", extra, i + 1, roles + (initial or "?"))] + [("R", 3 + extra, i + 1, roles + c) for c in "ua"]
        for edit, more, at, now in following:
            heapq.heappush(heap, (cost + more, audit + edit, at, now))


def test_edits_equal_a_search_of_all():
    rng = random.Random(1)
    assert conversations.cheapest_edits([]) == (0, "")
    for _ in range(1500):
        turns = [(rng.choice(["s", "u", "u", "a", "a", ""]), rng.choice(["sound", "sound", "sound", "truncated", "duplicate", "blank"]))
                 for _ in range(rng.randrange(1, 8))]
        assert conversations.cheapest_edits(turns) == plain_repair(turns)


def test_long_conversations_take_linear_time():
    rng = random.Random(2)
    turns = [(rng.choice("sua"), rng.choice(["sound", "truncated", "blank"])) for _ in range(30000)]
    cost, audit = conversations.cheapest_edits(turns)
    assert 0 <= cost - conversations.suffix_bounds(turns)[0][0] <= 6
    assert len(audit.replace("I", "")) == len(turns)


def test_faults_and_repair_of_rows(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi"), (1, 1, "assistant", "Hi"), (1, 5, "user", " \n"), (1, None, "system", "Be kind."),
            (2, None, None, None), (3, 2, "robot", "Beep! "), (None, 1, "user", "Who?"), (4, 7, "user", "A?"), (4, 7, "assistant", "B.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in conversations.repair_conversations(table).collect()}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert {k: numbers(r) for k, r in got.items()} == {
        1: (3, 1, 1, 1, 1, 11, "KKKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 0, 0, 6, "IKKI")}
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi")]
    assert [tuple(t) for t in got[None].repaired] == [("user", "Who?"), ("assistant", "")]
    assert conversations.repair_conversations(table.limit(0)).count() == 0
