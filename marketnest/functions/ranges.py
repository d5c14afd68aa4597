"""Range text such as ``4-6``, ``15+`` or ``3``, turned into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketnest.functions.json_fields import integer_from_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def years_from_range(text: Column | str) -> Column:
    """Whole years from experience text: drop every ``+``, split on ``-``, take the second
    part when there are exactly two, else the first, and read it as an integer.

    ``4-6`` -> 6, ``15+`` -> 15, ``1-2-3`` -> 1, `` 2-4`` -> 4; ``4-``, ``abc``, empty and
    NULL -> NULL. Nothing fails.
    """
    parts = F.split(F.regexp_replace(_col(text), r"\+", ""), "-")
    picked = F.when(F.size(parts) == 2, F.try_element_at(parts, F.lit(2))).otherwise(F.try_element_at(parts, F.lit(1)))
    return integer_from_text(picked)


_PAIR = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"
_OPEN = r"^\s*([0-9]+)\s*\+\s*$"
_ONE = r"^\s*([0-9]+)\s*$"


def bounds_from_range(text: Column | str) -> Column:
    """``struct(gte, lte)`` bounds of a count range.

    ``a-b`` -> (a, b); ``n+`` -> (n, NULL); ``n`` -> (n, n); NULL -> (0, 0); anything
    else -> (NULL, NULL).
    """
    t = _col(text)

    def num(pattern: str, group: int) -> Column:
        return F.regexp_extract(t, pattern, group).try_cast("bigint")

    gte = (
        F.when(t.isNull(), F.lit(0).cast("bigint"))
        .when(t.rlike(_PAIR), num(_PAIR, 1))
        .when(t.rlike(_OPEN), num(_OPEN, 1))
        .when(t.rlike(_ONE), num(_ONE, 1))
    )
    lte = (
        F.when(t.isNull(), F.lit(0).cast("bigint"))
        .when(t.rlike(_PAIR), num(_PAIR, 2))
        .when(t.rlike(_ONE), num(_ONE, 1))
        .otherwise(F.lit(None).cast("bigint"))
    )
    return F.struct(gte.alias("gte"), lte.alias("lte"))
