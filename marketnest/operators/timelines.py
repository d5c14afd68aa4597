"""Running totals along the timeline of each key, without one task for a busy key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def running(events: DataFrame, keys: Sequence[str], time: str, then_by: Sequence[str] = (), sums: dict[str, Column] | None = None,
            latest: dict[str, Column] | None = None, include_own: bool = True, period_seconds: int = HOUR) -> DataFrame:
    """Add running sums and running maxima over all rows of the same keys, ordered by ``time``, then ``then_by``.

    ``sums`` and ``latest`` map new columns to what they add up or take the greatest of (NULLs
    count for nothing; a sum without rows is 0, a maximum without rows NULL). With
    ``include_own=False`` a row's totals end with the row before it.

    The timeline is cut into periods. Each period is totalled where its rows lie, and the totals of
    all earlier periods are put before its rows as one row more. So rows are only ordered within
    their period, once, and those of a key are spread over as many tasks as it has periods. Rows
    without a key or a time are left out.
    """
    sums, latest = sums or {}, latest or {}
    rows = events.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, time)))
    rows = rows.withColumn("__period", F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(period_seconds * 1_000_000)))
    rows = rows.select("*", *(value.alias(f"__{name}") for name, value in (sums | latest).items()))
    totals = rows.groupBy(*keys, "__period").agg(
        *(F.sum(f"__{name}").alias(f"__{name}") for name in sums), *(F.max(f"__{name}").alias(f"__{name}") for name in latest))
    earlier = Window.partitionBy(*keys).orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "__period", *(F.sum(f"__{name}").over(earlier).alias(f"__{name}") for name in sums),
                            *(F.max(f"__{name}").over(earlier).alias(f"__{name}") for name in latest))
    # Carried rows have no time, which sorts them first.
    own = (Window.partitionBy(*keys, "__period").orderBy(F.col(time).asc_nulls_first(), *then_by)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_own else -1))
    return rows.unionByName(carried, allowMissingColumns=True).select(
        *events.columns, *(F.coalesce(F.sum(f"__{name}").over(own), F.lit(0)).alias(name) for name in sums),
        *(F.max(f"__{name}").over(own).alias(name) for name in latest)).where(F.col(time).isNotNull())
