"""Token ids of texts whose chunks (words, mostly) can be encoded one by one and remembered."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from marketnest.llm.texts import SLICE_BYTES

# Distinct chunks of text whose ids a task remembers.
REMEMBERED = 250_000


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``codes`` of ``flat``; also the running total of their sizes, from 0."""
    own = sizes[codes]
    total = np.concatenate([[0], np.cumsum(own)])
    return flat[np.repeat(starts[codes] - total[:-1], own) + np.arange(total[-1])], total


class Codes(dict):
    """Numbers its keys as they are first seen."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


class ChunkEncoder:
    """``split`` cuts a text into chunks; ``learn`` gives new chunks' ids in one array, and how many each has."""

    def __init__(self, split: Callable[[str], list[str]], learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.split, self.learn = split, learn
        self._forget()

    def _forget(self) -> None:
        self.codes = Codes()
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (plus the total)."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        codes, ends = [np.zeros(0, np.int32)], [0]
        for text in texts:
            if text:
                chunks = self.split(text)
                codes.append(np.fromiter(map(self.codes.__getitem__, chunks), np.int32, len(chunks)))
            ends.append(ends[-1] + (len(codes[-1]) if text else 0))
        new = list(self.codes)[len(self.sizes):] if len(self.codes) > len(self.sizes) else []
        if new:
            ids, sizes = self.learn(new)
            self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
            self.sizes = np.concatenate([self.sizes, sizes])
        ids, total = gather(self.flat, np.cumsum(self.sizes) - self.sizes, self.sizes, np.concatenate(codes))
        return ids, total[ends]


def text_groups(column: pa.Array, limit: int = 2 * SLICE_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """First row and texts of groups of about ``limit`` code points."""
    group, size, first = [], 0, 0
    for row, text in enumerate(column):
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size >= limit:
            yield first, group
            group, size, first = [], 0, row + 1
    if group:
        yield first, group
