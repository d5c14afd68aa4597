"""Published concept snapshots: one folder per concept under a catalog root, with a subfolder per version.

A version counts once its ``_PUBLISHED`` file is there, which is the last thing to be written.
Readers take the newest such version, so they find a whole snapshot at every moment, also while
the next one is written or after its run failed. Nothing is moved or replaced; older versions stay
until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


PUBLISHED = "_PUBLISHED"


def _files(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str, concept: str) -> list[str]:
    """Names of all versions of a concept, begun or published, oldest first."""
    place, files = _files(spark, f"{root.rstrip('/')}/{concept}")
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []


def snapshot_path(spark: SparkSession, root: str, concept: str) -> str:
    """Folder of the newest published version of a concept."""
    for version in reversed(_versions(spark, root, concept)):
        path = f"{root.rstrip('/')}/{concept}/{version}"
        marker, files = _files(spark, f"{path}/{PUBLISHED}")
        if files.exists(marker):
            return path
    raise FileNotFoundError(f"{concept} has not been published under {root}")


def write_snapshot(df: DataFrame, root: str, concept: str, partition_columns: Sequence[str] = ()) -> str:
    """Publish the rows of ``df`` as the newest version of ``concept`` and return its folder.

    ``partition_columns`` lays the snapshot out in folders by those columns (e.g. an event
    date), so readers filtering on them skip whole folders. Spark's output committer
    publishes only the files of committed tasks, so a retried task or a lost executor
    never leaves partial or duplicate files behind.
    """
    earlier = _versions(df.sparkSession, root, concept)
    number = int(earlier[-1].split("-")[1]) + 1 if earlier else 1
    path = f"{root.rstrip('/')}/{concept}/version-{number:08d}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.parquet(path)
    marker, files = _files(df.sparkSession, f"{path}/{PUBLISHED}")
    files.create(marker).close()
    return path


def read_snapshot(spark: SparkSession, root: str, concept: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a published concept; selecting columns prunes the scan, nested fields included."""
    df = spark.read.parquet(snapshot_path(spark, root, concept))
    return df.select(*columns) if columns else df
