"""Format conversations with a chat template that is only called, never looked into.

A template is any function from a list of (role, text) turns to one string. Each conversation
is rendered once for every prefix of its turns; what a prefix adds to the one before is the new
turn's span. Rendering the turn again with an empty text shows where its own text lies inside
that span. A template that changes earlier output when a turn is added is reported. The
prefixes of a conversation take time in proportion to the square of its length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Turns = list[tuple[str, str]]

END = "</turn>\n"
_CONTROL = re.compile(r"[\\#<]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def render_marked(turns: Turns) -> str:
    """The standard template: ``### role: text</turn>``, with a backslash before \\, # and < inside texts."""
    return "".join(f"### {_CONTROL.sub(r'\\\g<0>', role).replace(':', r'\:')}: {_CONTROL.sub(r'\\\g<0>', text)}{END}"
                   for role, text in turns)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_marked(formatted: str) -> Turns:
    """The turns that ``render_marked`` was given."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def locate_turns(turns: Turns, render: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Output for all turns; per turn the start and end of its span and of its text; whether history changes.

    Spans refer to the output of the prefix that ends with the turn. Where the template doesn't
    change earlier output, that is also their place in the whole.
    """
    before, spans, rewrites = "", [], False
    for k, (role, text) in enumerate(turns):
        after = render(turns[: k + 1])
        start = len(before)
        if not after.startswith(before):
            start, rewrites = len(os.path.commonprefix([before, after])), True
        bare = render([*turns[:k], (role, "")])
        head = start + len(os.path.commonprefix([bare[start:], after[start:]]))
        tail = len(after) - (len(bare) - head)
        if text and tail >= head and after.endswith(bare[head:]):
            spans.append((start, len(after), head, tail))
        else:
            spans.append((start, len(after), head, head))
        before = after
    return before, spans, rewrites


SPANS = "array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"


def format_conversations(rows: DataFrame, render: Callable[[Turns], str] = render_marked) -> DataFrame:
    """One row per conv_id: formatted, spans (in code points) and rewrites_history.

    Turns are ordered by turn, then role and text, so equal turn numbers give a fixed order;
    repeated rows are repeated turns. A null role or text counts as empty, a null conv_id is one
    conversation. Other columns are ignored.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((conv, (role or "", text or "")) for batch in batches
                 for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        for conv, group in groupby(turns, key=lambda turn: turn[0]):
            own = [turn for _, turn in group]
            formatted, spans, rewrites = locate_turns(own, render)
            named = [dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *span))) for (role, _), span in zip(own, spans)]
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv, "formatted": formatted, "spans": named, "rewrites_history": rewrites}], schema)

    span = pa.struct([("role", pa.string()), *((x, pa.int32()) for x in ("start", "end", "text_start", "text_end"))])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("spans", pa.list_(span)), ("rewrites_history", pa.bool_())])
    return (rows.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(convert, f"conv_id long, formatted string, spans {SPANS}, rewrites_history boolean"))
