"""Scans of exported source tables.

An export is a folder with one Parquet dataset per table, ``<root>/<table>.parquet``.
Tables with a declared schema are read with it (no inference, no schema drift); any
other table is read as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketnest.sources.schemas import SOURCE_SCHEMAS

# Tables that hold the rows of several source tables, told apart by their ``source`` column.
SHARED_TABLES = {
    "terms": ("locales", "normalized_skills"),
    "job_links": ("jobs_skills", "jobs_optional_skills", "employer_jobs"),
    "candidate_records": (
        "educations", "matching_answers", "candidate_questions", "question_responses", "company_favorites", "shortlistings",
        "candidate_hidden_companies", "employer_hides", "candidate_role_selections", "place_selections"),
}

DEFAULT_LAYOUT = "{root}/{table}.parquet"


def table_path(root: str, table: str, layout: str = DEFAULT_LAYOUT) -> str:
    """Location of one table of an export."""
    return layout.format(root=root.rstrip("/"), table=table)


def read_table(spark: SparkSession, root: str, table: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Scan one exported table. Filters and column selections applied later reach the scan."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table, layout))


def read_optional_table(spark: SparkSession, root: str, table: str, layout: str = DEFAULT_LAYOUT) -> DataFrame | None:
    """Like ``read_table``, but ``None`` when the export does not carry the table."""
    try:
        return read_table(spark, root, table, layout)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def listed_tables(spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> set[str] | None:
    """Names of the tables present under ``root``, from one listing of the folder on its
    Hadoop file system (local, HDFS, object stores alike); ``None`` if it cannot be listed."""
    suffix = layout.split("{table}", 1)[1] if layout.startswith("{root}/{table}") else None
    if suffix is None:
        return None
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(path)]
    except Exception:
        return None
    return {n[: len(n) - len(suffix)] if suffix else n for n in names if n.endswith(suffix)}


def from_shared_table(rows: DataFrame, table: str) -> DataFrame:
    """One source table out of a shared one, in its declared columns; those not there are NULL."""
    fields = SOURCE_SCHEMAS[table].fields
    return rows.where(F.col("source") == table).select(*(
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))


class SourceTables:
    """Access to the tables of one export. Each table is scanned once per ``SourceTables``
    and the same DataFrame is handed to every job that uses it."""

    def __init__(self, spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT,
                 read: Callable[[str], DataFrame] | None = None):
        """``read`` gives a table by name from elsewhere, such as a relational store."""
        self.spark = spark
        self._read = read or (lambda table: read_table(spark, root, table, layout))
        self.root = root
        self.layout = layout
        self._frames: dict[str, DataFrame] = {}
        self._present: set[str] | None = None
        self._listed = False

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self.table(table)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def optional(self, name: str) -> DataFrame | None:
        """The table, from its own files or a shared table; ``None`` when this export lacks it."""
        if name in self._frames:
            return self._frames[name]
        own = self._own(name)
        shared = next((table for table, names in SHARED_TABLES.items() if name in names), None)
        if own is None and shared and (rows := self._own(shared)) is not None:
            own = self._frames[name] = from_shared_table(rows, name)
        return own

    def _own(self, name: str) -> DataFrame | None:
        if not self._listed:
            self._present = listed_tables(self.spark, self.root, self.layout)
            self._listed = True
        if self._present is not None:
            return self.table(name) if name in self._present else None
        if name not in self._frames:
            frame = read_optional_table(self.spark, self.root, name, self.layout)
            if frame is None:
                return None
            self._frames[name] = frame
        return self._frames[name]
