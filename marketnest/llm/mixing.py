"""Mix document sources to target weights.

Sources weigh 1, 2, 3, repeating, in code-point order of their names (null last), and share
the corpus's total size by weight. No source gives more than three times its size; what is
left over goes to the others by weight, until no target is above that.

Each document gets a hash-random key. Within a source, documents are taken in key order up
to the exact budget; a budget above the source's size repeats whole passes first. Running
sums are made in two levels, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketnest.llm.texts import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Key ranges that a source is cut into.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target for every source of ``sizes`` (source, size).

    Capped targets are found in one pass: sources are ordered by the weight unit at which they
    reach their cap, and a source is capped if the unit left at its turn is at least that.
    The windows below run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("cap", (MAX_PASSES * F.col("source_size")).cast("double"))
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("unit", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("shared", F.min(F.when(F.col("reach") > F.col("unit"), F.struct("reach", "unit"))).over(whole))
        .withColumn("target", F.when(F.col("reach") <= F.col("unit"), F.col("cap")).otherwise(F.col("weight") * F.col("shared.unit")))
        .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan of the mix: doc_id, size, source_size, target, taken, and source, key, copies.

    ``size`` is the column to budget by, words of the text by default. ``taken`` counts what
    the mix takes of the document, repeats included: the source's last document may be taken
    in part. ``copies`` rounds that to whole documents. Null and blank texts have size 0 and
    are never taken; every input row gives one output row, repeated rows too.
    """
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        (word_count(F.col("text")) if size is None else size).alias("size"))
    sizes = stored(sizes.withColumn("key", F.xxhash64("doc_id")), "sizes")
    sizes = sizes.withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** 64 / RANGES)))
    targets = source_targets(sizes)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select(F.col("source").alias("name"), F.col("range").alias("part"), "range_start", "source_size", "target"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(ranges, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part"))))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - passes * F.col("source_size") - F.col("range_start") - F.col("inside")
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long").alias("taken"),
        "source", "key", F.when(F.col("size") > 0, passes + (2 * left >= F.col("size")).cast("long")).otherwise(0).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix, each repeated as often as it is taken; columns unchanged.

    A source's cut is one key, so the texts are never shuffled: each row looks its source up
    in a table with one row for each source.
    """
    cuts = (mix_sources(docs).where("size > 0").groupBy(F.col("source").alias("name"))
            .agg(F.min("copies").alias("least"), F.max("copies").alias("most"),
                 F.max(F.struct("copies", "key")).alias("last")))
    flat = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    chosen = (flat.join(cuts, F.col("row.source").cast("string").eqNullSafe(F.col("name")))
              .where(word_count(F.col("row.text")) > 0))
    more = (F.col("most") > F.col("least")) & (F.xxhash64("row.doc_id") <= F.col("last.key"))
    copies = F.when(more, F.col("most")).otherwise(F.col("least")).cast("int")
    return chosen.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(documents(spark, source_dir)).drop("source", "key", "copies")
