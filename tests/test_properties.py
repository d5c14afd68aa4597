"""Property tests: Spark expressions against plain-Python statements of the same rules,
on many generated inputs evaluated in one DataFrame per property."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketnest.functions import ranges as R
from marketnest.functions.json_fields import has_top_level_key, json_integer_field, json_text_field

RANGE_TEXT = st.text(alphabet="0123456789+- a\t", max_size=8) | st.none()


def years_rule(text):
    if text is None:
        return None
    parts = text.replace("+", "").split("-")
    pick = parts[1] if len(parts) == 2 else parts[0]
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", pick)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def bounds_rule(text):
    if text is None:
        return (0, 0)
    if m := re.fullmatch(r"\s*([0-9]+)\s*-\s*([0-9]+)\s*", text):
        return (int(m.group(1)), int(m.group(2)))
    if m := re.fullmatch(r"\s*([0-9]+)\s*\+\s*", text):
        return (int(m.group(1)), None)
    if m := re.fullmatch(r"\s*([0-9]+)\s*", text):
        return (int(m.group(1)), int(m.group(1)))
    return (None, None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RANGE_TEXT, min_size=1, max_size=200))
def test_range_functions_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", R.years_from_range("v").alias("y"), R.bounds_from_range("v").alias("b")).collect()
    for r in rows:
        assert r.y == years_rule(r.v), r.v
        assert (r.b.gte, r.b.lte) == bounds_rule(r.v), r.v


JOB_VALUES = st.one_of(
    st.integers(min_value=-10**6, max_value=10**6),
    st.text(alphabet="0123456789 +-x", max_size=6),
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.booleans(),
)


@st.composite
def payloads(draw):
    """Made-up event data: JSON objects with zero, one or two job_id keys, or other text."""
    kind = draw(st.sampled_from(["object", "object", "object", "array", "junk", "null"]))
    if kind == "null":
        return None, None
    if kind == "array":
        return "[1, 2]", None
    if kind == "junk":
        return draw(st.text(max_size=5)), None
    keys = draw(st.lists(st.sampled_from(["job_id", "source", "nested"]), max_size=4))
    parts, last = [], None
    for k in keys:
        if k == "nested":
            parts.append('"nested": {"job_id": 5}')
            continue
        v = draw(JOB_VALUES)
        parts.append(f'"{k}": {json.dumps(v)}')
        if k == "job_id":
            last = ("set", v)
    return "{" + ", ".join(parts) + "}", last


def text_rule(last):
    if last is None:
        return None
    v = last[1]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return None


def integer_rule(last):
    if last is None or last[1] is None:
        return None
    v = last[1]
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v)
        return int(m.group(1)) if m else None
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=1, max_size=200))
def test_json_keys_follow_the_rules(spark, cases):
    df = spark.createDataFrame([(d,) for d, _ in cases], "data string")
    rows = df.select(has_top_level_key("data", "job_id").alias("k"), json_text_field("data", "job_id").alias("t"),
                     json_integer_field("data", "job_id").alias("i")).collect()
    for (data, last), r in zip(cases, rows):
        assert r.k == (last is not None), data
        assert r.i == integer_rule(last), data
        if last is not None and (last[1] is None or isinstance(last[1], str)):
            assert r.t == text_rule(last), data
