"""Near-duplicate documents: HyperMinHash signatures, banded candidates, full-set checks.

A document's set holds its distinct shingles of five lower-cased words; a text with fewer
words is one shingle, and a text without words has an empty set and no duplicates. Two
documents are linked when the Jaccard similarity of their sets is at least 75 percent.

1. Every document gets 256 registers. A register keeps the smallest shingle hash of its
   bucket, compressed to a leading-zero count and ten mantissa bits.
2. Documents with equal sets form one class; one document stands for the class from here on.
3. Six registers make a band. Documents that share a band are candidates if their sizes, and
   one bit of each register, leave room for the similarity. Each is first compared with the
   band's smallest document only, so a group of n near copies costs n comparisons. Members that
   are still apart from the band's largest component are compared with another of its documents,
   a different one for each band. In groups that are still apart, the members of small ones are
   compared with each other. For large ones, bands give way to shingles in order of rarity: similar documents share one among their rarest quarter. Members meet all
   documents of other components that share such a shingle, so no link is lost, and documents
   that have no more in common than one widespread passage don't meet.
4. Candidates pass a similarity estimate from the registers, five standard errors below the
   threshold, and then a comparison of their full shingle sets.

Two documents at exactly 75 percent share no band about once in 4,000 pairs, at 80 percent once
in 300,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketnest.llm.components import connected_components
from marketnest.llm.texts import HashFilter, Scratch, documents, mix, slices, stored, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 6
# Members of a group that one task compares with the group's first document.
GROUP_CHUNK = 256
# Bands with so many documents at most compare all of these that are still apart.
SMALL_GROUP = 32

_ORDER = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text of an Arrow column."""
    for _, _, data, offsets in slices(column):
        hashes, first = word_hashes(data, offsets)
        full = max(0, len(hashes) - SHINGLE_WORDS + 1)
        rolled = np.zeros(full, np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += hashes[k: k + full] * _ORDER[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a: b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((hashes[a:b] * _ORDER[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


_BUCKET_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set: 0 for an empty bucket, else leading zeros and mantissa."""
    at = np.searchsorted(shingles, np.append(_BUCKET_STARTS, _BUCKET_STARTS[-1]))
    at[-1] = len(shingles)
    used = at[1:] > at[:-1]
    out = np.zeros(REGISTERS, np.uint16)
    rest = (shingles[at[:-1][used]] - _BUCKET_STARTS[used]).astype(np.float64) + 1
    fraction, exponent = np.frexp(rest)
    zeros = (64 - BUCKET_BITS + 1 - exponent).astype(np.uint16)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    out[used] = np.minimum(zeros, 62) * np.uint16(1 << MANTISSA_BITS) + mantissa + np.uint16(1)
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
    """Jaccard estimates from rows of registers, less the chance that unequal minima look equal.

    Also returns the standard error of an estimate at the threshold. Registers draw from the
    union of both sets without replacement, so small sets, of which most shingles have a register
    of their own, are known better.
    """
    used = np.maximum(((a > 0) | (b > 0)).sum(1), 1)
    equal = ((a == b) & (a > 0)).sum(1) / used
    by_chance = 0.7213 * 2.0 ** -MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2.0
    share = MIN_PERCENT / 100
    union = (size_a + size_b) / (1 + share)
    left_out = np.clip(1 - used / union, 0.05, 1)
    return (equal - by_chance) / (1 - by_chance), np.sqrt(share * (1 - share) / used * left_out)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_digest (equal for equal sets, null for empty ones), registers and sketch.

    The sketch is the lowest bit of each register, as four integers.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, registers(s))
                    for s in shingle_sets(batch.column("text"))]
            rows = [(n, digest, marks.tobytes(), np.packbits(marks.astype(np.uint8) & 1).view(np.int64).tolist()) for n, digest, marks in sets]
            sizes, digests, marks, sketches = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(marks, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "registers", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, registers binary, sketch array<long>")


def _bands(classes: DataFrame) -> DataFrame:
    """A row for each band of each document, without nearly all bands that no other document shares."""
    width = 2 * BAND_REGISTERS
    cut = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
                      lambda i: F.struct(i.alias("band"), F.substring("registers", i * width + 1, F.lit(width)).alias("marks")))
    used = F.col("b.marks") != F.lit(bytearray(width))
    key = F.xxhash64("b.band", "b.marks")
    shared = classes.select(F.explode(cut).alias("b")).where(used).groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    repeated = HashFilter(shared.select("key"))

    @F.pandas_udf("boolean")
    def is_shared(keys: pd.Series) -> pd.Series:
        return pd.Series(repeated(keys.to_numpy().view(np.uint64)))

    return (classes.select("doc_id", "n_shingles", "sketch", F.explode(cut).alias("b")).where(used).where(is_shared(key))
            .select("doc_id", "n_shingles", *(F.col("sketch")[k].alias(f"s{k}") for k in range(REGISTERS // 64)), "b.band", "b.marks"))


def _room(x: str, y: str) -> Column:
    """Whether sizes and sketches of two joined band rows leave room for the similarity.

    At the threshold a quarter of the used registers differ, and half of these in the sketch's
    bit. The bound lies 4.5 standard errors and two bits above that.
    """
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    used = REGISTERS * (1 - F.exp(-(sizes[0] + sizes[1]) / ((1 + MIN_PERCENT / 100) * REGISTERS)))
    distance = sum((F.bit_count(F.col(f"{x}.s{k}").bitwiseXOR(F.col(f"{y}.s{k}"))) for k in range(REGISTERS // 64)), F.lit(0))
    return (100 * F.least(*sizes) >= MIN_PERCENT * F.greatest(*sizes)) & (distance <= used / 8 + 1.5 * F.sqrt(used) + 2)


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose registers allow the similarity."""
    side = lambda x: classes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))

    @F.pandas_udf("boolean")
    def allowed(n_a: pd.Series, n_b: pd.Series, r_a: pd.Series, r_b: pd.Series) -> pd.Series:
        rows = lambda r: np.frombuffer(b"".join(r), np.uint16).reshape(-1, REGISTERS)
        estimate, error = estimated_similarity(rows(r_a), rows(r_b), n_a.to_numpy(float), n_b.to_numpy(float))
        return pd.Series(estimate >= MIN_PERCENT / 100 - 5 * error)

    return pairs.join(side("a"), "a").join(side("b"), "b").where(allowed("n_a", "n_b", "r_a", "r_b")).select("a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets are similar enough.

    Pairs are grouped by b. A group is cut into chunks of about ``GROUP_CHUNK`` members, each
    with its own copy of b's text, and a chunk is streamed: memory holds one set at a time.
    """
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP_CHUNK).alias("chunks"))
    cut = pairs.join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("chunks")).alias("chunk"))
    places = (cut.select(F.col("a").alias("doc_id"), "b", "chunk", F.lit(False).alias("first"))
              .union(cut.select(F.col("b").alias("doc_id"), "b", "chunk", F.lit(True)).distinct()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, base = None, None
        for batch in batches:
            found = []
            columns = (batch.column(x).to_pylist() for x in ("doc_id", "b", "chunk", "first"))
            for doc, b, chunk, first, own in zip(*columns, shingle_sets(batch.column("text"))):
                if first:
                    group, base = (b, chunk), own
                elif group == (b, chunk):
                    both = len(np.intersect1d(own, base, assume_unique=True))
                    if 100 * both >= MIN_PERCENT * (len(own) + len(base) - both):
                        found.append((doc, b))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(places, "doc_id")
    return (texts.repartition("b", "chunk").sortWithinPartitions("b", "chunk", F.desc("first"))
            .mapInArrow(compare, "a long, b long").distinct())


def _apart(bands: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows of the bands that still hold several components, with component, main, the band's largest, and members."""
    known = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    rows = bands.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = rows.groupBy("band", "marks", "component").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("band", "marks").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"), F.sum("n").alias("members"))
               .where("parts > 1").select("band", "marks", F.col("top.component").alias("main"), "members"))
    return scratch.stored(rows.join(largest, ["band", "marks"]), "apart")


def _rare_shingles(apart: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rarest quarter of the shingles of each document in ``apart``, as rows like those of the bands.

    Shingles that only one of these documents has are left out. ``rest`` counts the document's
    shingles from this one on, in order of rarity. A document that shares too few shingles to be
    similar to any other leaves its task with no rows.
    """
    members = scratch.stored(apart.select("doc_id", "n_shingles", *(f"s{k}" for k in range(REGISTERS // 64))).distinct(), "members")
    texts = scratch.stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                           .join(members, "doc_id", "left_semi"), "member-texts")

    def spread(batches: Iterator[pa.RecordBatch], known: HashFilter | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, own in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
                size = len(own)
                own = own if known is None else own[known(own)]
                if 100 * len(own) >= MIN_PERCENT * size:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc)), pa.array(own.view(np.int64))], ["doc_id", "marks"])

    schema = "doc_id long, marks long"
    shared = scratch.stored(texts.mapInArrow(spread, schema).groupBy("marks").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    several = HashFilter(shared.select("marks"))
    shingles = texts.mapInArrow(lambda batches: spread(batches, several), schema)
    rest = F.dense_rank().over(Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("marks")))
    return (shingles.join(shared, "marks").withColumn("rest", rest).drop("n").join(members, "doc_id")
            .where(100 * F.col("rest") >= MIN_PERCENT * F.col("n_shingles")).withColumn("band", F.lit(0)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per doc_id: n_shingles, component_id (smallest linked doc_id) and kept.

    Rows with a null doc_id are left out; rows that repeat a doc_id count once, with the
    text of any of them. A null or blank text has no shingles and stands alone. Other
    columns are ignored, whatever their names.
    """
    docs = docs.where("doc_id IS NOT NULL")
    with Scratch() as scratch:
        return stored(_groups(docs, scratch), "near-duplicates")


def _groups(docs: DataFrame, scratch: Scratch) -> DataFrame:
    signed = scratch.stored(signatures(docs).dropDuplicates(["doc_id"]), "signatures")
    by_set = signed.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("b"))
    first = scratch.stored(signed.where("n_shingles > 0").select(F.col("doc_id").alias("a"), "set_digest").join(by_set, "set_digest")
                   .select("a", "b"), "classes")
    classes = scratch.stored(signed.join(first.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi"), "sets")
    bands = scratch.stored(_bands(classes), "bands")

    same = lambda x, y: (F.col(f"{x}.band") == F.col(f"{y}.band")) & (F.col(f"{x}.marks") == F.col(f"{y}.marks"))
    sketched = F.struct("doc_id", "n_shingles", *(f"s{k}" for k in range(REGISTERS // 64)))
    lowest = (bands.groupBy("band", "marks").agg(F.min(sketched).alias("low"), F.count("*").alias("n")).where("n > 1")
              .select("band", "marks", "low.*"))
    pairs = (bands.alias("x").join(lowest.alias("y"), same("x", "y") & (F.col("x.doc_id") > F.col("y.doc_id")) & _room("x", "y"))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = scratch.stored(confirmed(scratch.stored(_likely(pairs, classes), "pairs"), docs), "links")

    apart = _apart(bands.join(lowest.select("band", "marks"), ["band", "marks"], "left_semi"), links, scratch)
    guide = (apart.where("component = main").groupBy("band", "marks")
             .agg(F.min_by(sketched, F.xxhash64("doc_id", "band")).alias("low")).select("band", "marks", "low.*"))
    pairs = (apart.where("component <> main").alias("x").join(guide.alias("y"), same("x", "y") & _room("x", "y"))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = scratch.stored(links.union(confirmed(scratch.stored(_likely(pairs, classes), "pairs"), docs)), "links")

    apart = _apart(apart.drop("component", "main", "members"), links, scratch)
    small = apart.where(F.col("members") <= SMALL_GROUP)
    near = small.alias("x").join(small.alias("y"), same("x", "y") & (F.col("x.doc_id") > F.col("y.doc_id"))
                                 & (F.col("x.component") != F.col("y.component")) & _room("x", "y"))
    rare = _rare_shingles(apart.where(F.col("members") > SMALL_GROUP), docs, scratch)
    apart = _apart(scratch.stored(rare, "rare-shingles"), links, scratch)
    enough = (100 + MIN_PERCENT) * F.least("s.rest", "o.rest") >= MIN_PERCENT * (F.col("s.n_shingles") + F.col("o.n_shingles"))
    crossed = apart.where("component <> main").alias("s").join(
        apart.alias("o"), same("s", "o") & (F.col("s.component") != F.col("o.component")) & enough & _room("s", "o")
        & ((F.col("o.component") == F.col("o.main")) | (F.col("s.doc_id") > F.col("o.doc_id"))))
    pairs = crossed.select(F.greatest("s.doc_id", "o.doc_id").alias("a"), F.least("s.doc_id", "o.doc_id").alias("b"))
    pairs = pairs.union(near.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))).distinct()
    more = confirmed(scratch.stored(_likely(pairs, classes), "pairs"), docs)

    links = links.union(more).union(first.where("a <> b"))
    component = scratch.stored(connected_components(links), "components")
    return (signed.select("doc_id", "n_shingles").join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group, columns unchanged.

    Rows with a null doc_id are in no group and all stay. Rows that repeat a doc_id are the same
    document, even if their texts differ: at most one of them stays.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    known = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return known.union(docs.where(docs["doc_id"].isNull()))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, source_dir))
