"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Word hashes are 64-bit, depend on the word's bytes alone, and are the same
in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketnest.session import new_run_folder

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20
# Bits of the filters that tasks hold. A full filter only means more work, never another result.
FILTER_BITS = 26

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps never redo it."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that are only needed inside a ``with`` block, and are removed at its end.

    Whatever is read after the block must have been stored outside of it by then.
    """

    def __enter__(self) -> Scratch:
        self.folders: list[tuple[SparkSession, str]] = []
        return self

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like the function ``stored``, for as long as the block lasts."""
        path = new_run_folder(df.sparkSession, purpose)
        self.folders.append((df.sparkSession, path))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        for spark, path in self.folders:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


class HashFilter:
    """Tells of most hashes outside a column that they aren't in it. Its size is fixed."""

    def __init__(self, hashes: DataFrame) -> None:
        column = F.col(hashes.columns[0])
        place = column.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        cells = (hashes.groupBy(F.shiftright(place, 6).alias("cell"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, CAST(%s & 63 AS int))" % hashes.columns[0])).alias("bits")).toArrow())
        self.cells = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << FILTER_BITS) - 1)
        return (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table of an export."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets) of about ``limit`` bytes.

    Null texts count as empty. A text longer than the limit makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (plus the total)."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    blank = SPACES[data]
    edge = np.empty(len(data) + 1, bool)  # no word runs over these positions
    edge[0] = edge[-1] = True
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    edge[:-1] = blank
    edge[offsets] = True
    ends = np.flatnonzero(~blank & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.multiply.accumulate(np.full(max(n, SLICE_BYTES + 1), base, np.uint64))
    return _powers[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = SLICE_BYTES) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + block, "right")))
        piece = _BYTE_CODES[data[low: ends[last - 1]]] * _power(_BASE, int(ends[last - 1] - low))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
        at = starts[first:last] - low
        out[first:last] = (total[ends[first:last] - low] - total[at]) * _power(_INVERSE, int(at[-1]) + 1)[at]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the index of each text's first word."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    return span_hashes(data, starts, ends), first


def string_column(values: list) -> pa.Array:
    return pa.array(values, pa.string())
