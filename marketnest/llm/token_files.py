"""Token ids of a corpus in compressed files, in ascending doc_id order.

A file set is a Parquet dataset whose rows are segments of whole documents: ``part`` and
``segment`` give their order, ``doc_ids`` and ``sizes`` the documents, and ``blocks`` their ids
as independent, checksummed blocks (see ``range_coder``). Any segment can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from marketnest.llm.chunk_ids import ChunkEncoder, text_groups
from marketnest.llm.range_coder import decode_blocks, encode_blocks
from marketnest.llm.texts import documents
from marketnest.session import new_run_folder

END_ID = 1
# Words that the tokenizer gets as one text. It splits at white space, so their ids don't change.
WORDS_AT_ONCE = 256
# Ids that make a segment, about. The coder is fastest on many at once.
SEGMENT_IDS = 1 << 22
# Ids that a task hands on at once when it reads.
READ_IDS = 1 << 21


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def word_encoder(definition: str) -> ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
    tokenizer = _tokenizer(definition)

    def learn(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for group in (words[k: k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)):
            found = tokenizer.encode(" ".join(group), add_special_tokens=False)  # one at a time: its details take much memory
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            ids.append(np.array(found.ids, np.int32))
            places = np.fromiter((first for first, _ in found.offsets), np.int64)
            sizes.append(np.diff(np.searchsorted(places, starts)))
        return np.concatenate(ids), np.concatenate(sizes)

    return ChunkEncoder(lambda text: text.replace("\n", " ").split(" "), learn)


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Tokenize whole texts, end each document with id 1 and write the file set to ``path``.

    ``definition`` is the tokenizer's JSON. A null text has the end id only; repeated doc_ids
    are repeated documents, side by side; null doc_ids come first.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, held = word_encoder(definition), TaskContext.get().partitionId(), 0, []

        def coded() -> pa.RecordBatch:
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            return pa.RecordBatch.from_pylist([{"part": part, "segment": segment, "doc_ids": doc_ids.tolist(), "sizes": sizes.tolist(),
                                                "n_ids": len(ids), "blocks": encode_blocks(ids)}], schema)

        for batch in batches:
            for first, texts in text_groups(batch.column("text")):
                ids, starts = encoder.encode(texts)
                held.append((np.array(batch.column("doc_id").slice(first, len(texts)).to_pylist(), object), np.diff(starts) + 1,
                             np.insert(ids, starts[1:], END_ID)))
                if sum(len(ids) for *_, ids in held) >= SEGMENT_IDS:
                    yield coded()
                    segment += 1
        if held:
            yield coded()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary()))])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(convert, "part int, segment int, doc_ids array<long>, sizes array<long>, n_ids long, blocks array<binary>")
     .write.parquet(path))


def portions(ends: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """First and end document of portions of about ``limit`` ids; ``ends`` is the running total of ids, from 0."""
    cuts = [0, *(np.flatnonzero(np.diff(ends[:-1] // limit)) + 1).tolist(), len(ends) - 1]
    return list(zip(cuts, cuts[1:]))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids, from a file set."""
    segments = spark.read.parquet(path)
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("part_start", F.coalesce(F.sum("n").over(before("part")), F.lit(0)))
             .select("part", "part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("part", "segment", "n_ids").withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("inside")).alias("start")))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, sizes, blocks, start = (batch.column(c)[row].as_py() for c in ("doc_ids", "sizes", "blocks", "start"))
                ends = np.cumsum([0, *sizes])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(decode_blocks(blocks), pa.int32()))
                docs = pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ends[:-1] + start), ids], ["doc_id", "start", "ids"])
                yield from (docs.slice(first, end - first) for first, end in portions(ends, READ_IDS))

    return segments.join(starts, ["part", "segment"]).select("doc_ids", "sizes", "blocks", "start").mapInArrow(
        convert, "doc_id long, start long, ids array<int>")


def token_files_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each document as read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, source_dir), definition, path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy().astype("<u4") for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(describe, "doc_id long, start long, n_tokens long, ids_crc32 long")
