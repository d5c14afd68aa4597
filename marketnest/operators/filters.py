"""Row filters. Each compares a bare source column with a literal, so Catalyst can push
the predicate into the Parquet or JDBC scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketnest.functions.json_fields import has_top_level_key


def subtype_filter(df: DataFrame, value: str, column: str = "type") -> DataFrame:
    """Keep one kind of row of a shared table, e.g. users of type ``Candidate``.

    Exact, case-sensitive match; NULL never matches.
    """
    return df.where(F.col(column) == F.lit(value))


def point_lookup(df: DataFrame, key_value, key: str = "id", subtype: str | None = None, type_column: str = "type") -> DataFrame:
    """Fetch the row(s) whose ``key`` equals ``key_value``, optionally of one subtype."""
    cond = F.col(key) == F.lit(key_value)
    if subtype is not None:
        cond = cond & (F.col(type_column) == F.lit(subtype))
    return df.where(cond)


def cutoff_timestamp(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    return dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())


def _timestamp_literal(df: DataFrame, column: str, value: dt.datetime) -> Column:
    # Cast the literal to the column's own type so the comparison stays on the bare column.
    dtype = df.schema[column].dataType
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(dtype)


def since_filter(df: DataFrame, column: str, start: dt.datetime) -> DataFrame:
    """Keep rows with ``column >= start``; no upper bound. NULL times are dropped."""
    return df.where(F.col(column) >= _timestamp_literal(df, column, start))


def trailing_days_filter(df: DataFrame, column: str, as_of: dt.date, days: int) -> DataFrame:
    """Keep rows from midnight ``days`` days before ``as_of`` onward (inclusive, no upper bound).

    Rows dated after ``as_of`` are kept, as late-arriving future-dated events should be.
    """
    return since_filter(df, column, cutoff_timestamp(as_of, days))


def in_list_filter(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values`` (exact match)."""
    return df.where(F.col(column).isin(list(values)))


def not_in_list_filter(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is set and not one of ``values``; NULL does not pass."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def json_key_filter(df: DataFrame, column: str, key: str) -> DataFrame:
    """Keep rows whose JSON object text has ``key`` at the top level, even with a null value."""
    return df.where(has_top_level_key(column, key))
