"""Fingerprints that follow the edit distance of texts: Order MinHash.

A text's k-mers are the runs of eight bytes of its UTF-8 form, each numbered by how often it
has occurred before, so repeats count. For each of 64 hash orders the two smallest numbered
k-mers are selected, put back into text order and hashed together. Two texts agree in a place
where they share both k-mers in the same order; the share of such places grows as their edit
distance falls.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketnest.llm.texts import mix

K = 8
ORDERS = 64
# Long texts are worked on in pieces of so many k-mers.
BLOCK = 1 << 12

_random = np.random.default_rng(11)
_FACTOR = _random.integers(0, 1 << 31, (ORDERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_room = np.empty((ORDERS, BLOCK), np.uint32)


def numbered_kmers(text: bytes) -> np.ndarray:
    """A hash of every k-mer with its occurrence number, in text order; a short text is one k-mer."""
    text = text.ljust(K, b"\0")
    n = len(text) - K + 1
    kmers = mix(np.ndarray(n, "<u8", text, strides=(1,)))
    bits = np.uint64(n.bit_length())
    ordered = np.sort((kmers << bits) | np.arange(n, dtype=np.uint64))
    value = ordered >> bits
    place = np.arange(n)
    first = np.maximum.accumulate(np.where(np.append(True, value[1:] != value[:-1]), place, 0))
    repeat = place != first
    if repeat.any():
        at = (ordered & ((np.uint64(1) << bits) - np.uint64(1)))[repeat].astype(np.int64)
        kmers[at] = mix(kmers[at] + (place - first)[repeat].astype(np.uint64))
    return kmers


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text as base64; empty for a null or empty text."""
    if not text:
        return ""
    kmers = numbered_kmers(text.encode("utf-8", "surrogatepass"))
    low = (kmers >> np.uint64(32)).astype(np.uint32)
    rows = np.arange(ORDERS)
    values, places = [], []
    for start in range(0, len(low), BLOCK):
        part = low[start: start + BLOCK]
        hashed = np.multiply(part, _FACTOR, out=_room[:, : len(part)])
        for _ in range(min(2, hashed.shape[1])):
            at = hashed.argmin(1)
            values.append(hashed[rows, at])
            places.append(at + start)
            hashed[rows, at] = 0xFFFFFFFF
    places = np.array(places)
    if len(places) > 2:
        places = np.take_along_axis(places, np.argsort(np.array(values), 0, kind="stable")[:2], 0)
    pair = kmers[np.sort(places, 0)]
    return base64.b64encode((mix(pair[0] * np.uint64(3) + pair[-1]) >> np.uint64(48)).astype("<u2").tobytes()).decode()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps text column to new name.

    Every row gives one row; the other columns stay as they are.
    """
    kept = [c for c in docs.columns if c not in columns]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([fingerprint(t.as_py()) for t in batch.column(c)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *columns.values()])

    schema = docs.select(*kept, *(F.lit("").alias(name) for name in columns.values())).schema
    return docs.select(*kept, *columns).mapInArrow(convert, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1; two empty ones are alike."""
    @F.pandas_udf("double")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        unpack = lambda x: np.frombuffer(base64.b64decode(x), "<u2")
        return pd.Series([float(x == y) if not x or not y else float((unpack(x) == unpack(y)).mean())
                          for x, y in zip(left, right)], dtype=float)

    return agree(a, b)
