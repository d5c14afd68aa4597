"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant turns in pairs.
Each turn is kept (K, free), given another role (R, costs 2) or deleted (D, 3); empty user and
assistant turns may be inserted anywhere (I, 2). A truncated turn that stays adds 1. Blank and
repeated turns must go. Of equally cheap repairs the one whose letters sort first wins.

Every way to repair is a path through a graph whose nodes are (turns read, last role). An edge
weighs one integer: its cost stands in the high digits, its letter in low digits of its own,
which come earlier in the number the earlier they come in the audit. So the smallest sum is the
cheapest repair whose letters sort first, and its low digits spell the audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\v\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
# Octal digits of the letters, in ASCII order; 0 pads a turn's unused places.
DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
# Places for letters per turn: two insertions before it and its own. Three never pay off.
PLACES = 3
# Roles that may follow each role, by initials; "" is the start. A repair ends at "" or "a".
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

Turns = list[tuple[str, str]]


def faults(turns: Turns) -> list[str]:
    """The first fault of each turn: blank, duplicate (of any earlier turn), truncated, or none ("")."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest_edits(turns: Turns, found: list[str]) -> tuple[int, str]:
    """Cost of the cheapest repair and its letters in order."""
    slots = len(turns) + 1
    low_bits = 3 * PLACES * slots

    def weight(letter: str, slot: int, place: int, extra: int = 0) -> int:
        return (COSTS[letter] + extra << low_bits) + (DIGITS[letter] << low_bits - 3 * (PLACES * slot + place + 1))

    def lower(totals: dict[str, int], state: str, total: int) -> None:
        totals[state] = min(total, totals.get(state, total))

    best = {"": 0}
    for slot in range(slots):
        before = [best]  # after 0, 1 and 2 insertions
        for place in range(PLACES - 1):
            added = {}
            for state, total in before[-1].items():
                for role in FOLLOWERS[state]:
                    if role in ROLES:
                        lower(added, role, total + weight("I", slot, place))
            before.append(added)
        if slot == len(turns):
            total = min(layer[state] for layer in before for state in ("", "a") if state in layer)
            break
        best = {}
        fault, initial = found[slot], turns[slot][0][:1]
        for place, layer in enumerate(before):
            for state, total in layer.items():
                ways = [(state, weight("D", slot, place))]
                if fault not in ("blank", "duplicate"):
                    for role in FOLLOWERS[state]:
                        if role == initial:
                            ways.append((role, weight("K", slot, place, fault == "truncated")))
                        elif role in ROLES:
                            ways.append((role, weight("R", slot, place, fault == "truncated")))
                for role, own in ways:
                    lower(best, role, total + own)
    letters = dict(zip(map(str, DIGITS.values()), DIGITS))
    return total >> low_bits, "".join(letters[d] for d in f"{total & (1 << low_bits) - 1:o}".replace("0", ""))


def apply_edits(turns: Turns, audit: str) -> Turns:
    """The repaired turns."""
    rest, out = iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter in "IR":
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        if letter != "D":
            out.append((role, text))
    return out


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text), with its faults and its cheapest repair.

    gaps counts the numbers missing between the lowest and highest turn; blank, duplicate and
    truncated count turns by their first fault; illegal counts neighbours whose roles don't fit;
    cost and audit describe the edits, repaired lists the turns as (role, text).

    Turns are taken by turn (null first), then role and text, so ties have a fixed order;
    repeated rows are repeated turns. A null role or text counts as empty, a null conv_id is one
    conversation, an empty table gives no rows. Other columns are ignored. A conversation is
    repaired by one task, in memory that grows with its own length only.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))))
        for conv, group in groupby(flat, key=lambda row: row[0]):
            numbers, turns = zip(*((turn, (role or "", text or "")) for _, turn, role, text in group))
            numbers, turns = {n for n in numbers if n is not None}, list(turns)
            found = faults(turns)
            cost, audit = cheapest_edits(turns, found)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
                "cost": cost, "audit": audit,
                "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}], schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired", pa.list_(turn))])
    return (rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(convert, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, "
                                 "repaired array<struct<role: string, text: string>>"))


def repaired_digest(repaired: str = "repaired") -> Column:
    """SHA-256 of the repaired turns, each as ``role:text``, joined by newlines."""
    lines = F.transform(repaired, lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
