"""Embed, attach and nest operators.

These turn flat related tables into nested columns without multiplying rows:

- ``embed`` / ``embed_flat``: a to-one related row as a struct, or as prefixed columns;
- ``nest``: child rows grouped on their foreign key into one ordered array per parent;
- ``attach``: left-join such grouped children onto their parents, choosing what a parent
  without children gets (NULL, ``[]`` or ``[null]``);
- ``bridge_walk``: many-to-many walks through a bridge table;
- ``last_element`` / ``first_non_null``: positional picks from the nested arrays.

Arrays are always deterministic: elements are sorted on explicit order keys, and
NULL elements are kept (a bare ``collect_list`` would drop them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = "__nest_key"

ON_EMPTY_NULL = "null"
ON_EMPTY_EMPTY = "empty"
ON_EMPTY_NULL_ELEMENT = "null_element"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_struct(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The whole row (or the chosen columns) of ``df`` as one struct."""
    return F.struct(*[F.col(f"`{c}`") for c in (columns or df.columns)])


def _contains_unorderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_contains_unorderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _contains_unorderable(dtype.elementType)
    return False


def _compare_on(keys: Sequence[str]):
    """Comparator over the named struct fields, ascending with NULLs first."""

    def compare(left: Column, right: Column) -> Column:
        result = F.lit(0)
        for key in reversed(keys):
            a, b = left[key], right[key]
            result = (
                F.when(a.isNull() & b.isNull(), result)
                .when(a.isNull(), F.lit(-1))
                .when(b.isNull(), F.lit(1))
                .when(a < b, F.lit(-1))
                .when(a > b, F.lit(1))
                .otherwise(result)
            )
        return result

    return compare


def nest_expr(value: Column, order_by: Sequence[Column], orderable: bool = True) -> Column:
    """Aggregate expression: collect ``value`` into an array sorted on ``order_by``.

    Order keys sort ascending with NULLs first; pass ``(c.isNull(), c)`` to put NULLs last.
    NULL values are kept as NULL elements. When the value holds maps, set ``orderable``
    to False: the sort then compares the order keys only.
    """
    keys = [f"k{i}" for i in range(len(order_by))]
    packed = F.struct(*[o.alias(k) for o, k in zip(order_by, keys)], value.alias("v"))
    collected = F.collect_list(packed)
    ordered = F.sort_array(collected) if orderable else F.array_sort(collected, _compare_on(keys))
    return F.transform(ordered, lambda e: e["v"])


def nest(
    child: DataFrame,
    key: str,
    alias: str,
    value: Column | str | None = None,
    order_by: Sequence[Column | str] | None = None,
    key_alias: str | None = None,
) -> DataFrame:
    """Group ``child`` on ``key`` into ``(key, alias)``, one array per key value.

    ``value`` defaults to the whole child row as a struct. ``order_by`` defaults to the
    child's ``id`` for whole rows, else to the value itself. Rows with a NULL key are
    dropped, as no parent can match them. Only the columns the value needs are shuffled,
    and collection runs as a partial (map-side) then final aggregate.
    """
    if value is None:
        value_col = row_struct(child)
        default_order = [F.col("id")] if "id" in child.columns else []
    else:
        value_col = _col(value)
        default_order = []
    order_cols = [_col(o) for o in order_by] if order_by is not None else default_order
    if not order_cols:
        order_cols = [value_col]
    schema = child.schema
    if value is None:
        orderable = not any(_contains_unorderable(f.dataType) for f in schema.fields)
    elif isinstance(value, str) and value in schema.names:
        orderable = not _contains_unorderable(schema[value].dataType)
    else:
        value_type = child.select(value_col.alias("v")).schema["v"].dataType
        orderable = not _contains_unorderable(value_type)
    out_key = key_alias or key
    return (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(nest_expr(value_col, order_cols, orderable).alias(alias))
    )


def nest_sorted_values(child: DataFrame, key: str, column: str, alias: str, key_alias: str | None = None) -> DataFrame:
    """Group one scalar column on ``key`` into an ascending array, repeats and NULLs kept
    (NULLs first).

    Cheaper than ``nest`` for id lists: only the bare values are collected and sorted,
    and NULLs are counted rather than carried.
    """
    v = F.col(column)
    dtype = child.schema[column].dataType
    nulls = F.array_repeat(F.lit(None).cast(dtype), F.count_if(v.isNull()).cast("int"))
    return (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_alias or key))
        .agg(F.concat(nulls, F.sort_array(F.collect_list(v))).alias(alias))
    )


def empty_as(arr: Column, dtype: T.ArrayType, on_empty: str) -> Column:
    """Replace a missing array (parent without children) according to ``on_empty``."""
    if on_empty == ON_EMPTY_NULL:
        return arr
    if on_empty == ON_EMPTY_EMPTY:
        return F.coalesce(arr, F.array().cast(dtype))
    if on_empty == ON_EMPTY_NULL_ELEMENT:
        return F.coalesce(arr, F.array(F.lit(None).cast(dtype.elementType)))
    raise ValueError(f"unknown on_empty {on_empty!r}")


def attach(
    parent: DataFrame,
    parent_key: str,
    grouped: DataFrame,
    alias: str,
    grouped_key: str | None = None,
    on_empty: str = ON_EMPTY_NULL,
) -> DataFrame:
    """Left-join one grouped child (``nest`` output) onto its parents.

    The child is grouped before the join, so siblings never multiply parent rows.
    """
    grouped_key = grouped_key or parent_key
    parent_cols = parent.columns
    if grouped_key == parent_key and parent_cols[0] == parent_key and alias not in parent_cols \
            and list(grouped.columns) == [grouped_key, alias]:
        # Equi-join on the shared key name: the key stays first and appears once.
        joined = parent.join(grouped, on=parent_key, how="left")
        if on_empty == ON_EMPTY_NULL:
            return joined
        arr = empty_as(F.col(alias), grouped.schema[alias].dataType, on_empty)
        return joined.select(*[F.col(f"`{c}`") for c in parent_cols], arr.alias(alias))
    g = grouped.select(F.col(grouped_key).alias(_KEY), F.col(alias).alias(f"{_KEY}_v"))
    joined = parent.join(g, parent[parent_key] == g[_KEY], "left")
    kept = [F.col(f"`{c}`") for c in parent_cols if c != alias]
    arr = F.col(f"{_KEY}_v")
    if on_empty != ON_EMPTY_NULL:
        arr = empty_as(arr, grouped.schema[alias].dataType, on_empty)
    return joined.select(*kept, arr.alias(alias))


def typed_null_array(element: T.DataType, on_empty: str = ON_EMPTY_NULL) -> Column:
    """The value a parent gets when a child table is not available at all."""
    dtype = T.ArrayType(element, True)
    return empty_as(F.lit(None).cast(dtype), dtype, on_empty)


def embed(
    parent: DataFrame,
    dim: DataFrame,
    parent_key: str,
    alias: str,
    dim_key: str = "id",
    how: str = "left",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Embed the ``dim`` row whose ``dim_key`` equals ``parent_key`` as struct ``alias``.

    ``how='left'`` keeps unmatched parents with a NULL struct (not a struct of NULLs,
    because the struct is built before the join); ``how='inner'`` drops them. ``dim_key``
    must be unique in ``dim``, so no parent repeats.
    """
    packed = dim.select(F.col(dim_key).alias(_KEY), row_struct(dim, columns).alias(alias))
    joined = parent.join(packed, parent[parent_key] == packed[_KEY], how)
    return joined.select(*[F.col(f"`{c}`") for c in parent.columns if c != alias], F.col(alias))


def embed_flat(
    parent: DataFrame,
    dim: DataFrame,
    parent_key: str,
    prefix: str,
    dim_key: str = "id",
    how: str = "left",
    columns: Sequence[str] | None = None,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Like ``embed``, but spread the ``dim`` columns as ``<prefix><column>`` columns."""
    cols = [c for c in (columns or dim.columns) if c not in skip]
    packed = dim.select(F.col(dim_key).alias(_KEY), *[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in cols])
    joined = parent.join(packed, parent[parent_key] == packed[_KEY], how)
    return joined.select(*[parent[f"`{c}`"] for c in parent.columns], *[packed[f"`{prefix}{c}`"] for c in cols])


def bridge_walk(
    parent: DataFrame,
    parent_key: str,
    bridge: DataFrame,
    bridge_parent_key: str,
    bridge_target_key: str,
    target: DataFrame,
    target_key: str = "id",
    how: str = "inner",
) -> DataFrame:
    """Walk parent -> bridge -> target.

    ``how='inner'`` drops dangling links and keeps repeated ones; ``how='left'`` keeps
    parents without links and dangling links (their target columns are NULL).
    """
    b = bridge.withColumnRenamed(bridge_parent_key, "__bridge_parent").withColumnRenamed(bridge_target_key, "__bridge_target")
    step = parent.join(b, parent[parent_key] == b["__bridge_parent"], how)
    walked = step.join(target, step["__bridge_target"] == target[target_key], how)
    return walked.drop("__bridge_parent", "__bridge_target")


def last_element(arr: Column | str) -> Column:
    """The final element of an array, NULL for a NULL or empty array."""
    return F.try_element_at(_col(arr), F.lit(-1))


def non_null_elements(arr: Column | str) -> Column:
    """The array without its NULL elements; NULL stays NULL."""
    return F.filter(_col(arr), lambda x: x.isNotNull())


def first_non_null(arr: Column | str, k: int, element_type: T.DataType = T.StringType()) -> Column:
    """The first ``k`` non-null elements, ``[]`` when there are none or the array is NULL."""
    kept = F.coalesce(non_null_elements(arr), F.array().cast(T.ArrayType(element_type)))
    return F.slice(kept, 1, k)


def latest_row(child: DataFrame, key: str, order_by: Sequence[Column], alias: str, key_alias: str | None = None) -> DataFrame:
    """Per ``key``, the child row that sorts last on ``order_by`` (ascending, NULLs first).

    A bounded aggregate (``max_by``): each task keeps one running row per key, so a key
    with very many children never builds an array.
    """
    order = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order_by)])
    return (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_alias or key))
        .agg(F.max_by(row_struct(child), order).alias(alias))
    )


def nulls_first_key(c: Column | str) -> list[Column]:
    """Order keys that sort ``c`` ascending with NULLs first, as ``max_by`` needs them."""
    c = _col(c)
    return [c.isNotNull(), c]
