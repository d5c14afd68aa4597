"""Derived search-document fields on invented values."""

import datetime as dt

import pytest

from marketnest.functions import ranges as R
from marketnest.functions import search_fields as sf


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize("text, years", [("4-6", 6), ("15+", 15), ("1-2-3", 1), (" 2-4", 4), ("4-", None),
                                         ("abc", None), ("", None), (None, None)])
def test_years_from_range(spark, text, years):
    assert _one(spark, R.years_from_range("v"), "v string", text) == years


@pytest.mark.parametrize("text, bounds", [(None, (0, 0)), ("1-3", (1, 3)), ("10+", (10, None)), ("0", (0, 0)),
                                          (" 7 ", (7, 7)), ("lots", (None, None))])
def test_bounds_from_range(spark, text, bounds):
    got = _one(spark, R.bounds_from_range("v"), "v string", text)
    assert (got.gte, got.lte) == bounds


@pytest.mark.parametrize("types, pref, label", [
    (["full_time", "contract"], "full_time", "full_time_preferred"),
    (["contract", "full_time"], "contract", "contract_preferred"),
    (["full_time", "contract"], None, "both_equally"),
    (["contract_only"], "full_time", "contract_only"),
    (["full_time_only", None, "x"], None, "full_time_only,x"),
    (["full_time"], "full_time", "both_equally"),
    (["contract", "part_time"], "contract", "both_equally"),
    ([], "contract", "both_equally"),
    (None, None, "both_equally"),
])
def test_job_type_preference(spark, types, pref, label):
    df = spark.createDataFrame([(types, pref)], "t array<string>, p string")
    assert df.select(sf.job_type_preference("t", "p").alias("o")).first().o == label


def test_recent_offers_boundary(spark):
    offers = [{"created_at": dt.datetime(2026, 10, 1, 23, 59)}, {"created_at": dt.datetime(2026, 10, 2)},
              {"created_at": dt.datetime(2027, 2, 1)}, {"created_at": None}]
    df = spark.createDataFrame([(offers,), (None,)], "o array<struct<created_at:timestamp_ntz>>")
    got = [r.n for r in df.select(sf.recent_offers_count("o", dt.date(2027, 1, 1)).alias("n")).collect()]
    assert got == [2, 0]


def test_rejected_and_consulting(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "a boolean")
    assert [r.r for r in df.select(sf.rejected("a").alias("r")).collect()] == [False, True, True]
    answers = spark.createDataFrame(
        [([("consulting", "y")],), ([("consulting", "n"), ("other", "y")],), (None,)],
        "a array<struct<question_key:string,answer_key:string>>")
    assert [r.c for r in answers.select(sf.open_to_consulting("a").alias("c")).collect()] == [True, False, False]


def test_skills_fields_skip_null_elements(spark):
    df = spark.createDataFrame([(["a", None, "b", "c", "d", "e", "f"],), ([None],), (None,)], "s array<string>")
    rows = df.select(sf.skills_list("s").alias("l"), sf.top_skills("s").alias("t")).collect()
    assert rows[0].l == "a,b,c,d,e,f" and rows[0].t == ["a", "b", "c", "d", "e"]
    assert rows[1].l == "" and rows[1].t == []
    assert rows[2].l == "" and rows[2].t == []


def test_work_auths(spark):
    df = spark.createDataFrame([({"US": "citizen"},), ({"US": "visa_required"},), ({"CA": "citizen"},), (None,)],
                               "m map<string,string>")
    got = [None if r.w is None else tuple(r.w) for r in df.select(sf.work_auths("m").alias("w")).collect()]
    assert got == [(True, False), (False, True), (False, False), None]


def test_offset_timestamp_text_truncates_to_milliseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 1, 1, 3, 4, 5, 999999),), (None,)], "t timestamp_ntz")
    got = [r.o for r in df.select(sf.offset_timestamp_text("t", "-05:00").alias("o")).collect()]
    assert got == ["2026-12-31T22:04:05.999-05:00", None]
    assert spark.range(1).select(sf.epoch_seconds("2027-01-01 06:00:00").alias("e")).first().e == 1798783200
