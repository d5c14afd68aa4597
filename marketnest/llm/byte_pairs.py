"""Byte-level BPE encoding and decoding by a file of token ranks.

Pre-tokens are merged with a rank queue. A bucket for each rank holds the positions, in linked
lists of symbols, whose pair merges at that rank; a two-level bitmap over the ranks finds the
lowest bucket in use by its first set bit. Merging leaves old entries behind, which are skipped
when their bucket's turn comes. All new pre-tokens of a batch share one queue, so a bucket's
merges are done together, and a pre-token of n bytes costs n merges however long it is.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketnest.llm.chunk_ids import ChunkEncoder, Codes, gather, text_groups
from marketnest.llm.texts import documents

# The split pattern of the public byte-level vocabularies.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space beside other white space, where a text may not be cut before the space.
_WIDE_GAP = regex.compile(r"\s (?:\s|$)|\x00")

class RankQueue:
    """Positions by merge rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.bits: dict[int, int] = defaultdict(int)  # for each 64 ranks, those in use
        self.groups = 0  # the groups of 64 with any in use

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            self.buckets[rank].append(positions[start:end])
            self.bits[rank >> 6] |= 1 << (rank & 63)
            self.groups |= 1 << (rank >> 6)

    def pop(self) -> tuple[int, np.ndarray]:
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.bits[group]
        rank = (group << 6) + (bits & -bits).bit_length() - 1
        self.bits[group] = bits & (bits - 1)
        if not self.bits[group]:
            self.groups &= self.groups - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class Vocabulary:
    """Token ranks and the pairs that merge."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        size = max(self.tokens) + 1
        self.none = size  # the rank of a pair that doesn't merge
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = rank
        self.keys = np.array(sorted(pairs))
        self.merged = np.array([pairs[k] for k in self.keys.tolist()] + [size])
        self.keys = np.append(self.keys, np.iinfo(np.int64).max)
        # Tokens that can merge on at a lower rank than their own: their merges go one at a time.
        self.early = np.zeros(size + 1, bool)
        for part in (self.keys[:-1] // size, self.keys[:-1] % size):
            self.early[part[self.merged[:-1] < part]] = True
        sizes = np.array([len(self.tokens.get(i, b"")) for i in range(size)])
        self.bytes = (np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(size)), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.none + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.none)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in one array, and the number of ids of each."""
        whole = np.array([self.ids.get(p, -1) for p in pieces], np.int64)
        split = [p for p, known in zip(pieces, whole.tolist()) if known < 0]
        flat, sizes = self._merge(split)
        counts = np.ones(len(pieces), np.int64)
        counts[whole < 0] = sizes
        out = np.empty(counts.sum(), np.int64)
        single = np.repeat(whole >= 0, counts)
        out[single], out[~single] = whole[whole >= 0], flat
        return out, counts

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in pieces], np.int64)
        n = int(sizes.sum())
        if not n:
            return np.zeros(0, np.int64), sizes
        ends = np.cumsum(sizes)
        # A slot between pre-tokens isn't needed: the last symbol of each has the slot n, token -1, after it.
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[(ends - sizes)[sizes > 0]] = n
        after[n] = n
        pair = np.append(self.rank(token[:-1], token[1:]), self.none)
        pair[ends - 1] = self.none
        queue = RankQueue()
        first = np.flatnonzero(pair < self.none)
        queue.push(pair[first], first)
        while queue.groups:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                at = np.unique(at)
                if self.early[rank]:
                    owner = np.searchsorted(ends, at, "right")
                    lead = np.diff(owner, prepend=-1) != 0
                    if not lead.all():
                        queue.push(np.full(len(at) - lead.sum(), rank), at[~lead])
                        at = at[lead]
                joined = after[at[:-1]] == at[1:]
                if joined.any():  # in a run of equal symbols, every other pair merges
                    place = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(np.append(True, ~joined), place, 0))
                    at = at[(place - start) % 2 == 0]
            gone = after[at]
            token[at] = rank
            token[gone] = -1
            pair[gone] = self.none
            beyond = after[gone]
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            near = np.concatenate([at, left[left < n]])
            following = after[near]
            ranks = np.where(following < n, self.rank(token[near], token[following]), self.none)
            pair[near] = ranks
            live = ranks < self.none
            if live.any():
                queue.push(ranks[live], near[live])
        used = token[:-1] >= 0
        return token[:-1][used], np.add.reduceat(np.append(used, False), ends - sizes) * (sizes > 0)

    def decode(self, ids: np.ndarray) -> bytes:
        flat, starts, sizes = self.bytes
        return gather(flat, starts, sizes, ids)[0].tobytes()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def encoder(vocab: Vocabulary) -> ChunkEncoder:
    """Cuts texts before single spaces, where a pre-token always ends, and remembers the chunks' ids."""
    def split(text: str) -> list[str]:
        return PATTERN.findall(text) if _WIDE_GAP.search(text) else text.replace(" ", "\0 ").split("\0")

    def learn(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = Codes()
        parts = [[pieces[p] for p in PATTERN.findall(chunk)] for chunk in chunks]
        flat, counts = vocab.encode_pieces([p.encode("utf-8", "surrogatepass") for p in pieces])
        own = np.fromiter((code for codes in parts for code in codes), np.int64)
        ids, total = gather(flat, np.cumsum(counts) - counts, counts, own)
        return ids, np.diff(total[np.cumsum([len(codes) for codes in parts])], prepend=0)

    return ChunkEncoder(split, learn)


def read_ranks(path: str) -> bytes:
    """A rank file of the driver's file system; it is sent to the tasks with their code."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ids (array of int) for each row; a null or empty text has no ids.

    The whole text is ordinary text: no string in it stands for a special token. Columns besides
    doc_id and text are ignored.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary(ranks))
        for batch in batches:
            for first, texts in text_groups(batch.column("text")):
                ids, starts = encoding.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "ids"])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "CAST(text AS string) text").mapInArrow(convert, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to rows of doc_id and ids."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks)
        for batch in batches:
            lists = batch.column("ids")
            ids, starts = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            decoded = [vocab.decode(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(convert, "doc_id long, ids array<int>, decoded binary")


def tokenize_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again: doc_id, n_tokens and digests of ids and bytes."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(documents(spark, source_dir), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
