"""Refresh a search index with only the documents that changed since the last publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketnest.functions.json_fields import PAYLOAD_OPTIONS
from marketnest.plans.search import SEARCH_INDEX
from marketnest.sinks.exports import COMPRESSION, bulk_deletions, bulk_lines

NEW, CHANGED, REMOVED = "new", "changed", "removed"


def _digests(documents: DataFrame, key: str, alias: str) -> DataFrame:
    """The key and one digest for each other field. Equal values, nulls included, have equal digests."""
    fields = [F.unhex(F.md5(F.to_json(F.struct(F.col(f"`{c}`").alias("value")), PAYLOAD_OPTIONS))) for c in documents.columns if c != key]
    return documents.select(key, F.array(*fields).alias(alias))


def document_changes(old: DataFrame, new: DataFrame, key: str = "candidate_id") -> DataFrame:
    """One row per document that differs between two publications with the same fields.

    Columns: the key; ``change``: new, changed or removed; ``changed_fields``: the names of the
    fields that differ, sorted, for changed documents and NULL for others. Only the key and the
    fields' digests are shuffled, not the documents.
    """
    names = [c for c in new.columns if c != key]
    both = _digests(old, key, "before").join(_digests(new.select(key, *names), key, "after"), key, "full")
    differs = F.transform(F.arrays_zip("before", "after"), lambda field: ~field["before"].eqNullSafe(field["after"]))
    fields = F.array_sort(F.filter(F.transform(F.array(*map(F.lit, names)), lambda name, k: F.when(F.get(differs, k), name)), lambda name: name.isNotNull()))
    change = F.when(F.col("before").isNull(), NEW).when(F.col("after").isNull(), REMOVED).otherwise(CHANGED)
    found = both.where(~F.col("before").eqNullSafe(F.col("after"))).withColumn("change", change)
    return found.select(key, "change", F.when(F.col("change") == CHANGED, fields).alias("changed_fields"))


def write_change_files(changes: DataFrame, new: DataFrame, path: str, index: str = SEARCH_INDEX, key: str = "candidate_id") -> str:
    """Write bulk-load files: every new or changed document whole, and a deletion for every removed one."""
    stale = changes.where(F.col("change") == REMOVED).select(key)
    fresh = new.join(changes.where(F.col("change") != REMOVED).select(key), key, "left_semi")
    bulk_lines(fresh, index, key).unionByName(bulk_deletions(stale, index, key)).write.options(**COMPRESSION).text(path)
    return path
