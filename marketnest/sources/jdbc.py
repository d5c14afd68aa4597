"""Relational-store reads over JDBC, split into parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Read a table, or a subquery written as ``(SELECT ...) alias``, over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries
    in parallel, one per task; rows outside the bounds still land in the first or last
    range, so the bounds only shape the split. Filters and column selections applied to
    the result are pushed into the range queries. ``properties`` carries the driver class
    and credentials, which the caller supplies.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """``(min, max)`` of ``key``, computed by the database in one small query."""
    bounds = jdbc_scan(spark, url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties).first()
    return int(bounds.lo or 0), int(bounds.hi or 0)
