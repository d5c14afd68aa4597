"""Conversation repair against a search of all edits, over made-up turns."""

import heapq
import random
import re

import pytest

from marketnest.llm import conversation_repair as repair

WHOLE, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def cheapest_by_search(turns, found):
    """Cost and letters of the best repair, by trying edits in order of cost."""
    heap, best, letters = [(0, "", 0, "")], None, []
    while heap:
        cost, audit, read, roles = heapq.heappop(heap)
        if best is not None and cost > best:
            break
        if read == len(turns) and WHOLE.fullmatch(roles):
            best = cost
            letters.append(audit)
        steps = [(2, "I", 0, x) for x in "ua"]
        if read < len(turns):
            steps.append((3, "D", 1, ""))
            if found[read] not in ("blank", "duplicate"):
                extra = found[read] == "truncated"
                steps += [(extra, "K", 1, turns[read][0][:1] or "?")] + [(2 + extra, "R", 1, x) for x in "ua"]
        for price, letter, step, role in steps:
            if BEGUN.fullmatch(roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, read + step, roles + role))
    return best, min(letters)


def test_edits_are_the_cheapest_with_the_least_letters():
    rng = random.Random(1)
    for _ in range(200):
        turns = [(rng.choice(["user", "assistant", "system", "", "tool"]), rng.choice(["a.", "b", "", "c!", " "])) for _ in range(rng.randint(0, 5))]
        found = repair.faults(turns)
        cost, audit = repair.cheapest_edits(turns, found)
        assert (cost, audit) == cheapest_by_search(turns, found), turns
        assert WHOLE.fullmatch("".join(role[0] for role, _ in repair.apply_edits(turns, audit)))


def test_long_conversation():
    turns = [("user", "a."), ("assistant", "b.")] * 1500
    turns = [(role, f"{k} {text}") for k, (role, text) in enumerate(turns)]
    assert repair.cheapest_edits(turns[:-1], repair.faults(turns[:-1])) == (2, "K" * 2999 + "I")


def test_repaired_rows(spark):
    """Made-up turns: gaps, null numbers, roles and texts, ties, repeated rows, and extra columns named like inner ones."""
    rows = [(1, 5, "user", "Hi."), (1, 2, "system", "Be kind."), (1, 6, "user", "Hi."), (1, 7, "assistant", "so then"),
            (2, None, None, None), (2, None, "user", "x."), (None, 1, "user", "ok?"), (None, 1, "user", "ok?")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r.conv_id: r for r in repair.repair_conversations(table).withColumn("digest", repair.repaired_digest()).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "so then")]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 5, "DKI")
    assert (found[None].duplicate, found[None].audit) == (1, "KDI")
    assert len({r.digest for r in found.values()}) == 3


@pytest.mark.parametrize("columns", ["conv_id long, turn long, role string, text string"])
def test_empty_table(spark, columns):
    assert repair.repair_conversations(spark.createDataFrame([], columns)).count() == 0
