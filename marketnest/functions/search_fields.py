"""Derived fields of the candidate search document, as Column expressions.

Each takes the columns of a candidate document (see ``plans.candidates``) and returns
one Column; none needs Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketnest.operators.nesting import first_non_null, last_element

# desired_job_types pair that asks for a stated preference between the two.
FULL_TIME = "full_time"
CONTRACT = "contract"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recent_offers_count(offers: Column | str, as_of: dt.date, months: int = 3) -> Column:
    """Offers whose creation date is strictly after ``as_of`` minus ``months`` calendar
    months; 0 when there are none."""
    since = F.add_months(F.lit(as_of), -months)
    recent = F.filter(_col(offers), lambda o: F.to_date(o["created_at"]) > since)
    return F.coalesce(F.size(recent), F.lit(0)).cast("bigint")


def job_type_preference(job_types: Column | str, preference: Column | str) -> Column:
    """One label for desired job types and the full-time/contract preference.

    Any type ending in ``only`` -> the types joined by ``,``; exactly ``full_time`` and
    ``contract`` -> ``full_time_preferred`` / ``contract_preferred`` by preference, else
    ``both_equally``; everything else, NULL included -> ``both_equally``.
    """
    types, pref = _col(job_types), _col(preference)
    only = F.coalesce(F.exists(types, lambda x: x.endswith("only")), F.lit(False))
    pair = (
        (F.size(types) == 2)
        & F.coalesce(F.array_contains(types, FULL_TIME), F.lit(False))
        & F.coalesce(F.array_contains(types, CONTRACT), F.lit(False))
    )
    chosen = (
        F.when(pref == FULL_TIME, F.lit("full_time_preferred"))
        .when(pref == CONTRACT, F.lit("contract_preferred"))
        .otherwise(F.lit("both_equally"))
    )
    return (
        F.when(only, F.array_join(types, ","))
        .when(F.coalesce(pair, F.lit(False)), chosen)
        .otherwise(F.lit("both_equally"))
    )


def id_list(structs: Column | str, field: str) -> Column:
    """One field of every element of an array of structs, repeats kept; ``[]`` if none."""
    arr = _col(structs)
    return F.coalesce(F.transform(arr, lambda e: e[field]), F.array().cast(T.ArrayType(T.LongType())))


def summary_line(*parts: Column, sep: str) -> Column:
    """Parts joined by ``sep``; NULL parts are left out with their separator."""
    return F.concat_ws(sep, *parts)


def work_summary(latest_employment: Column) -> Column:
    """``<position> at <company>`` of the latest employment; NULL without one."""
    e = latest_employment
    return F.when(e.isNotNull(), summary_line(e["position"], e["company"], sep=" at "))


def education_summary(latest_education: Column, sep: str = ",") -> Column:
    """``<university>,<degree>`` of the latest education; NULL without one."""
    e = latest_education
    return F.when(e.isNotNull(), summary_line(e["university"], e["degree"], sep=sep))


def rejected(approved: Column | str) -> Column:
    """True unless approved is true; NULL counts as rejected. Never NULL."""
    return ~F.coalesce(_col(approved), F.lit(False))


def open_to_consulting(answers: Column | str, question: str = "consulting", answer: str = "y") -> Column:
    """True when some answer has exactly that question and answer key. Never NULL."""
    hit = F.exists(_col(answers), lambda a: (a["question_key"] == question) & (a["answer_key"] == answer))
    return F.coalesce(hit, F.lit(False))


def coords(place: Column) -> Column:
    """``{lat, lng}`` of a place; NULL without a place."""
    return F.when(place.isNotNull(), F.struct(place["latitude"].alias("lat"), place["longitude"].alias("lng")))


def coords_array(place: Column) -> Column:
    """``[longitude, latitude]`` (longitude first) of a place; NULL without a place."""
    return F.when(place.isNotNull(), F.array(place["longitude"], place["latitude"]))


def skills_list(skills: Column | str, sep: str = ",") -> Column:
    """Skill names joined in order, NULL elements skipped; ``""`` when there are none."""
    return F.coalesce(F.array_join(_col(skills), sep), F.lit(""))


def top_skills(skills: Column | str, k: int = 5) -> Column:
    """The first ``k`` non-null skill names; ``[]`` when there are none."""
    return first_non_null(skills, k)


def work_auths(authorizations: Column | str, country: str = "US",
               qualified=("citizen", "green_card"), sponsorship=("visa_required",)) -> Column:
    """Whether the candidate may work in ``country`` and whether they need sponsorship.

    Both false when the country is absent; NULL when there are no authorizations.
    """
    m = _col(authorizations)
    status = F.try_element_at(m, F.lit(country))
    return F.when(
        m.isNotNull(),
        F.struct(
            F.coalesce(status.isin(list(qualified)), F.lit(False)).alias("us_qualified"),
            F.coalesce(status.isin(list(sponsorship)), F.lit(False)).alias("us_need_sponsorship"),
        ),
    )


def resume_metadata(profile: Column, address_prefix: str) -> Column:
    """Resume file details with a download address; NULL without a file name."""
    name = profile["resume_file_name"]
    original = F.concat(F.lit(address_prefix), profile["id"].cast("string"), F.lit("/"), name)
    return F.when(
        profile.isNotNull() & name.isNotNull(),
        F.struct(
            original.alias("original"),
            name.alias("file_name"),
            profile["resume_content_type"].alias("content_type"),
            profile["resume_file_size"].alias("size"),
        ),
    )


def offset_timestamp_text(ts: Column | str, offset: str = "-05:00") -> Column:
    """A UTC timestamp shifted to a fixed offset, as ``yyyy-MM-ddTHH:mm:ss.SSS<offset>``.

    Fractions are truncated to milliseconds; NULL stays NULL.
    """
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    shift = sign * (int(hours) * 60 + int(minutes))
    local = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.timestamp_add("MINUTE", F.lit(shift), local.cast("timestamp_ntz"))
    text = shifted.cast("string")  # not date_format, which goes through the session's time zone
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit(offset))


def epoch_seconds(utc_text: str) -> Column:
    """Whole seconds since 1970-01-01 UTC of a ``YYYY-MM-DD HH:MM:SS`` UTC time."""
    moment = dt.datetime.fromisoformat(utc_text).replace(tzinfo=dt.timezone.utc)
    return F.lit(int(moment.timestamp())).cast("bigint")

