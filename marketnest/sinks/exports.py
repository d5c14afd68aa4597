"""Document exports: JSON lines and search-index bulk-load files.

Documents repeat their field names in every line, so the files are gzipped, which search indexes
and Spark read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketnest.functions.json_fields import MICROSECOND_TIMESTAMP_FORMAT, PAYLOAD_OPTIONS

COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row and line; NULL fields are written as JSON null and
    timestamps keep their microseconds."""
    (df.write.mode("overwrite")
       .options(**COMPRESSION)
       .option("ignoreNullFields", "false")
       .option("timestampFormat", MICROSECOND_TIMESTAMP_FORMAT)
       .option("timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT)
       .json(path))
    return path


def bulk_lines(df: DataFrame, index: str, id_column: str) -> DataFrame:
    """Per document, one text value holding the action line and the document line.

    Keeping both lines in one value means no file split or repartition can ever separate
    an action from its document.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")).alias("index")))
    document = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), PAYLOAD_OPTIONS)
    return df.select(F.concat_ws("\n", action, document).alias("value"))


def write_bulk_files(df: DataFrame, path: str, index: str, id_column: str) -> str:
    """Write bulk-load files (newline-delimited action/document pairs) under ``path``."""
    bulk_lines(df, index, id_column).write.mode("overwrite").options(**COMPRESSION).text(path)
    return path


def bulk_deletions(df: DataFrame, index: str, id_column: str) -> DataFrame:
    """Per row, the action line that deletes its document."""
    return df.select(F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_column).cast("string").alias("_id")).alias("delete"))).alias("value"))
