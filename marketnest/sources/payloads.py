"""JSON payload ingest: a column of JSON documents turned into a nested table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_known(payloads: DataFrame, schema: T.StructType | str, column: str = "payload") -> DataFrame:
    """Parse with a known schema: one pass, no staging, malformed rows become NULL fields."""
    return payloads.select(F.from_json(F.col(column), schema).alias("__doc")).select("__doc.*")


def parse_inferred(payloads: DataFrame, staging_dir: str, column: str = "payload") -> DataFrame:
    """Parse with a schema merged over the rows: mixed scalar types widen to string and
    fields that are always NULL become strings.

    The payload text is staged as JSON-lines files under ``staging_dir`` (a folder on
    storage every executor can reach), then read with Spark's JSON source, whose schema
    inference is a distributed pass over all staged rows. Every payload gives one row: line
    breaks between its fields are staged as spaces, and a payload that is NULL, blank or no JSON
    object (an array of objects, say) is a row of NULLs.
    """
    line = F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " ")
    payloads.select(F.when(line.rlike(r"^\s*\{"), line).otherwise("{}").alias(column)).write.text(staging_dir)
    return payloads.sparkSession.read.json(staging_dir)
