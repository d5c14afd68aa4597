"""JSON text columns: key tests, field extraction, integer keys and row payloads.

Event payloads are free-form JSON text. Rules used throughout:

- a payload counts only when it parses as a JSON object;
- only top-level keys count, and when a key occurs twice the last occurrence wins;
- a field read as text gives a JSON string's unquoted content, a number's literal text,
  a nested value's JSON text, and NULL for JSON null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, with surrounding white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Microsecond timestamps, so that a payload round trip keeps every digit.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PAYLOAD_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


# Put after the text, so that text which closes the array early is told apart. No payload holds it.
_END = '{"\ue000":""}'
# Put before a number that is read as a string.
_LITERAL = "\ue000"


def _objects(json_text: Column) -> Column:
    """The text read as the start of a JSON array that ends with ``_END``: two maps for one object, another number for anything else."""
    return F.from_json(F.concat(F.lit("["), json_text, F.lit(f",{_END}]")), "array<map<string,string>>", _STRICT)


def _values(json_text: Column | str, key: str) -> Column:
    """Every top-level value of ``key`` in order; NULL when the text is not one JSON object.

    A number is marked and put in quotes before parsing, which keeps its literal text.
    """
    number = rf'("{re.escape(key)}"\s*:\s*)({_NUMBER})(?=\s*[,}}])'
    one = _objects(F.regexp_replace(_col(json_text), number, f'$1"{_LITERAL}$2"'))
    fields = "array<struct<key:string,value:string>>"
    found = F.transform(one, lambda own: F.filter(F.map_entries(own), lambda field: field["key"].isin(key, _LITERAL)))
    return F.aggregate(
        found, F.struct(F.lit(0).alias("n"), F.lit(None).cast(fields).alias("found"), F.lit(None).cast(fields).alias("last")),
        lambda seen, own: F.struct((seen["n"] + 1).alias("n"), F.when(seen["n"] == 0, own).otherwise(seen["found"]).alias("found"), own.alias("last")),
        lambda seen: F.when((seen["n"] == 2) & (F.get(seen["last"], F.lit(0))["key"] == _LITERAL), seen["found"]))


def is_json_object(json_text: Column | str) -> Column:
    """True when the text parses as one JSON object and nothing else, else false (never NULL)."""
    ends = F.transform(_objects(_col(json_text)), lambda own: F.map_contains_key(own, _LITERAL))
    return F.coalesce(ends == F.array(F.lit(False), F.lit(True)), F.lit(False))


def has_top_level_key(json_text: Column | str, key: str) -> Column:
    """True when the text is a JSON object with ``key`` among its top-level keys.

    A key whose value is JSON null still counts. Never NULL.
    """
    return F.coalesce(F.size(_values(json_text, key)) > 0, F.lit(False))


def json_text_field(json_text: Column | str, key: str) -> Column:
    """The last top-level occurrence of ``key`` as text (see the module rules)."""
    value = F.get(F.reverse(_values(json_text, key)), F.lit(0))["value"]
    return F.regexp_replace(value, f'"?{_LITERAL}([^"]*)"?', "$1")


def integer_from_text(text: Column | str) -> Column:
    """Read text of optional sign and digits (white space around ignored) as a 64-bit integer.

    Anything else, including overflow, gives NULL; nothing fails.
    """
    return F.regexp_extract(_col(text), _INTEGER_TEXT, 1).try_cast("bigint")


def json_integer_field(json_text: Column | str, key: str) -> Column:
    """The last top-level ``key`` as a 64-bit integer.

    Accepts a JSON integer without fraction or exponent, or a JSON string of optional sign
    and digits; ``7`` and ``"7"`` both give 7, while null, ``""``, ``"n/a"`` and ``7.0`` give NULL.
    """
    return integer_from_text(json_text_field(json_text, key))


def once(value: Column) -> Column:
    """The same value, worked out once for each row even when a later filter uses it too."""
    return F.explode(F.array(value))


def row_to_payload(*cols: Column | str) -> Column:
    """One JSON object per row: nulls kept as JSON null, timestamps with microseconds."""
    fields = [_col(c) for c in cols] if cols else [F.col("*")]
    return F.to_json(F.struct(*fields), PAYLOAD_OPTIONS)
