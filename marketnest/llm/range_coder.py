"""A range coder for token ids that mixes predictions of order 0, 1 and 2.

Ids are coded in blocks of 4,096. A block starts from nothing, carries a checksum of its ids and
can be read alone. Many blocks are coded side by side, one numpy lane each.

Before each id, order 2 and order 1 name the id that last followed the same two ids or the same
id, with a probability learned from how often such a guess has held. The rest of the range is
order 0: shares of 256 groups of neighbouring ids, renewed as the block goes on.

A block is: number of ids and CRC-32 of the ids as little-endian 32-bit integers (both 32-bit,
little-endian), then the code as 16-bit words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 4096
MAX_ID = 1 << 16
_GROUP_BITS = 8
_GROUPS = MAX_ID >> _GROUP_BITS
_SLOTS = 1 << 10
_RENEW = 64
# The range is cut into 2 ** 20 parts for guesses and groups, and each of these into 256 for ids.
_PARTS, _SHARE_BITS = 1 << 20, 15
_SHARES = 1 << _SHARE_BITS
# Blocks coded side by side. A step costs little more for many than for few.
_LANES = 1024
_U = np.uint64
_TOP, _LOW = _U(1 << 48), _U(1 << 40)


class _Guesses:
    """For each order (2, then 1), lane and context, the id that came last and how often in turn it held."""

    def __init__(self, lanes: int) -> None:
        self.base = np.arange(2 * lanes).reshape(2, lanes) * _SLOTS
        self.last = np.full(2 * lanes * _SLOTS, -1, np.int32)
        # 0: nothing came yet, 1: the guess failed last time, 2 to 4: it held once, twice, more often.
        self.kinds = np.zeros(2 * lanes * _SLOTS, np.int8)
        self.rates = np.tile(np.array([0.0, 0.2, 0.5, 0.7, 0.9]), 2 * lanes)  # how often a guess holds
        self.first_rate = np.arange(2 * lanes).reshape(2, lanes) * 5

    def look(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.at = self.base + contexts
        self.guess, self.kind = self.last.take(self.at), self.kinds.take(self.at)
        self.rate_at = self.first_rate + self.kind
        self.rate = self.rates.take(self.rate_at)
        return self.guess, self.rate

    def learn(self, ids: np.ndarray) -> None:
        held = self.guess == ids
        self.rates[self.rate_at] = self.rate + (held - self.rate) / 16
        self.kinds[self.at] = np.minimum(self.kind * held + np.int8(1), np.int8(4))
        self.last[self.at] = ids


class _Model:
    def __init__(self, lanes: int) -> None:
        self.guesses = _Guesses(lanes)
        self.before = np.zeros((2, lanes), np.int64)
        self.contexts = np.zeros((2, lanes), np.int64)
        self.share_at = np.arange(lanes) * (_GROUPS + 1)
        self.lane_shares = np.arange(lanes) * _SHARES
        self.counts = np.ones((lanes, _GROUPS), np.int64)
        self.count_at = np.arange(lanes) * _GROUPS
        self.steps = 0
        self._renew()

    def _renew(self) -> None:
        total = np.cumsum(self.counts, 1)
        share = total * (_SHARES - _GROUPS) // total[:, -1:] + np.arange(1, _GROUPS + 1)
        share = np.concatenate([np.zeros((len(share), 1), np.int64), share], 1)
        self.shares, self.ascending = share.ravel(), (share + self.lane_shares[:, None]).ravel()

    def predict(self) -> None:
        one, two = self.before
        self.contexts[0], self.contexts[1] = one * 40503 + two * 30011 >> 5, one
        self.contexts &= _SLOTS - 1
        (self.guess2, self.guess1), (p2, p1) = self.guesses.look(self.contexts)
        most = _PARTS - _SHARES  # leaves every group a part of its own
        self.end2 = (p2 * most).astype(np.int64)
        self.end1 = self.end2 + ((most - self.end2) * p1).astype(np.int64)
        self.rest = _PARTS - self.end1

    def group_parts(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the groups start, and how many parts they have."""
        at = self.share_at + group
        start, end = (self.shares.take(k) * self.rest >> _SHARE_BITS for k in (at, at + 1))
        return self.end1 + start, end - start

    def find_group(self, part: np.ndarray) -> np.ndarray:
        """The last group that starts at or before ``part``."""
        share = ((np.maximum(part - self.end1, 0) + 1 << _SHARE_BITS) - 1) // self.rest
        return self.ascending.searchsorted(share + self.lane_shares, "right") - self.share_at - 1

    def learn(self, ids: np.ndarray) -> None:
        self.guesses.learn(ids.astype(np.int32))
        self.before[1] = self.before[0]
        self.before[0] = ids
        counts, at = self.counts.ravel(), self.count_at + (ids >> _GROUP_BITS)
        counts[at] = counts.take(at) + 8
        self.steps += 1
        if self.steps % _RENEW == 0 or self.steps in (8, 24):
            self._renew()


def _settle(low: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Shift out the words that are settled; before each shift, yields which lanes have one."""
    while True:
        settled = (low ^ (low + size)) < _TOP
        moves = settled | (size < _LOW)
        if not moves.any():
            return
        short = moves ^ settled
        if short.any():
            size[short] = (~low[short] + _U(1)) & (_LOW - _U(1))
        yield moves
        bits = moves * _U(16)
        low <<= bits
        size <<= bits


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks that hold ``ids``, in order; raises ValueError for an id outside 0 to 65,535."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID - 1:,}")
    if len(ids) > BLOCK * _LANES:
        return [b for k in range(0, len(ids), BLOCK * _LANES) for b in encode_blocks(ids[k: k + BLOCK * _LANES])]
    if not len(ids):
        return []
    count = -(-len(ids) // BLOCK)
    sizes = np.full(count, BLOCK)
    sizes[-1] = len(ids) - BLOCK * (count - 1)
    table = np.zeros(count * BLOCK, np.uint16)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(count, BLOCK)[:, : sizes[0]].T)
    model = _Model(count)
    low, size = np.zeros(count, np.uint64), np.full(count, ~_U(0))
    room = 2 * int(sizes[0]) + 8
    words, starts = np.zeros(count * room, np.uint16), np.arange(count) * room
    at = starts.copy()
    for own in table:
        own = own.astype(np.int64)
        model.predict()
        second, first = own == model.guess2, own == model.guess1
        second &= model.end2 > 0
        first &= ~second & (model.end1 > model.end2)
        group = own >> _GROUP_BITS
        start, width = model.group_parts(group)
        start = (start << _GROUP_BITS) + (own & (1 << _GROUP_BITS) - 1) * width
        start = np.where(second, 0, np.where(first, model.end2 << _GROUP_BITS, start))
        width = np.where(second, model.end2 << _GROUP_BITS, np.where(first, (model.end1 - model.end2) << _GROUP_BITS, width))
        unit = size >> _U(28)
        low += unit * start.astype(np.uint64)
        size = unit * width.astype(np.uint64)
        for moves in _settle(low, size):
            words[at] = (low >> _U(48)).astype(np.uint16)  # written over where the lane doesn't move
            at += moves
        model.learn(own)
    for k in range(4):
        words[at + k] = (low >> _U(48 - 16 * k)).astype(np.uint16)
    out = []
    for k, n in enumerate(sizes.tolist()):
        head = np.array([n, zlib.crc32(ids[k * BLOCK: k * BLOCK + n].astype("<u4").tobytes())], "<u4").tobytes()
        out.append(head + words[starts[k]: at[k] + 4].astype("<u2").tobytes())
    return out


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of some blocks, one after another; raises ValueError where a checksum differs."""
    if len(blocks) > _LANES:
        return np.concatenate([decode_blocks(blocks[k: k + _LANES]) for k in range(0, len(blocks), _LANES)])
    if not blocks:
        return np.zeros(0, np.int32)
    heads = np.array([np.frombuffer(b, "<u4", 2) for b in blocks])
    sizes, count = heads[:, 0].astype(np.int64), len(blocks)
    words = np.frombuffer(b"".join([*(b[8:] for b in blocks), bytes(8)]), "<u2")
    at = np.cumsum([0, *(len(b) // 2 - 4 for b in blocks[:-1])])
    code = np.zeros(count, np.uint64)
    for _ in range(4):
        code = (code << _U(16)) | words.take(at, mode="clip")
        at += 1
    model = _Model(count)
    low, size = np.zeros(count, np.uint64), np.full(count, ~_U(0))
    ids = np.zeros((int(sizes.max()), count), np.int32)
    for t in range(len(ids)):
        model.predict()
        unit = size >> _U(28)
        value = np.minimum((code - low) // unit, _U((1 << 28) - 1)).astype(np.int64)
        part = value >> _GROUP_BITS
        second, first = part < model.end2, part < model.end1
        group = model.find_group(part)
        start, width = model.group_parts(group)
        inside = (value - (start << _GROUP_BITS)) // width
        own = np.where(second, model.guess2, np.where(first, model.guess1, (group << _GROUP_BITS) + inside)).astype(np.int64)
        own &= MAX_ID - 1  # past its end a block decodes to anything
        start = np.where(second, 0, np.where(first, model.end2 << _GROUP_BITS, (start << _GROUP_BITS) + inside * width))
        width = np.where(second, model.end2 << _GROUP_BITS, np.where(first, (model.end1 - model.end2) << _GROUP_BITS, width))
        low += unit * np.maximum(start, 0).astype(np.uint64)
        size = unit * width.astype(np.uint64)
        for moves in _settle(low, size):
            code = np.where(moves, (code << _U(16)) | words.take(at, mode="clip"), code)
            at += moves
        ids[t] = own
        model.learn(own)
    out = []
    for k, (n, crc) in enumerate(heads.tolist()):
        out.append(ids[:n, k])
        if zlib.crc32(out[-1].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {k} is damaged: its checksum differs")
    return np.concatenate(out)
