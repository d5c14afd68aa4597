"""Candidate jobs: the candidate concept and the per-candidate facts it is made of.

Every output has one row per user of type ``Candidate`` (deleted, rejected and
unapproved ones included). Child rows are grouped on the candidate key before they are
joined, so children never multiply candidates, and all joins of grouped children use the
same key: the candidates are shuffled once and every grouped child arrives already
partitioned on that key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketnest import settings
from marketnest.functions import search_fields as sf
from marketnest.functions.ranges import bounds_from_range, years_from_range
from marketnest.operators.filters import point_lookup, subtype_filter
from marketnest.operators.nesting import (
    ON_EMPTY_NULL,
    ON_EMPTY_NULL_ELEMENT,
    attach,
    embed,
    embed_flat,
    latest_row,
    nest,
    nest_sorted_values,
    nulls_first_key,
    row_struct,
    typed_null_array,
)
from marketnest.sources import schemas
from marketnest.sources.tables import SourceTables

CANDIDATE = "Candidate"
EMPLOYER = "Employer"

# User columns of the candidate document, in published order.
USER_FIELDS = ["slug", "name", "email", "signup_email", "approved", "created_at", "deleted_at", "approved_at", "rejected_at"]


def candidate_users(users: DataFrame) -> DataFrame:
    """Users of type exactly ``Candidate``; all columns unchanged."""
    return subtype_filter(users, CANDIDATE)


def candidate_keys(users: DataFrame, *extra: str) -> DataFrame:
    """``candidate_id`` plus the chosen user columns, for every candidate."""
    return candidate_users(users).select(F.col("id").alias("candidate_id"), *extra)


# ------------------------------------------------------------------------- to-one lookups

def profile_embed(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` and the whole profile row as struct ``profile`` (NULL without one)."""
    return embed(candidate_keys(users, "profile_id"), profiles, "profile_id", "profile").drop("profile_id")


def profile_flat(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` followed by every profile column under its own name."""
    keys = candidate_keys(users, "profile_id")
    return embed_flat(keys, profiles, "profile_id", prefix="").drop("profile_id")


def with_home_place(df: DataFrame, places: DataFrame, markets: DataFrame, key: str = "place_id") -> DataFrame:
    """Add structs ``place`` and ``market`` where the row's place anchors a market; both
    NULL otherwise (also when the place exists but anchors none).

    Two lookups, each against one reference table (places, markets), so each side is a
    plain scan whose size the planner can bound and broadcast: the large left side is
    never shuffled for them.
    """
    p = places.select(F.col("id").alias("__place_key"), row_struct(places).alias("__place"))
    m = markets.where(F.col("place_id").isNotNull()).select(
        F.col("place_id").alias("__market_place"), row_struct(markets).alias("market"))
    with_place = df.join(p, df[key] == p["__place_key"], "left")
    with_market = with_place.join(m, with_place["__place_key"] == m["__market_place"], "left")
    anchored = F.col("market").isNotNull()
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("place", "market")]
    return with_market.select(*kept, F.when(anchored, F.col("__place")).alias("place"), F.col("market"))


def place_market_columns(users: DataFrame, places: DataFrame, markets: DataFrame) -> DataFrame:
    """``candidate_id`` with ``place_X`` and ``market_X`` columns of the anchored home place."""
    homed = with_home_place(candidate_keys(users, "place_id"), places, markets)
    place_cols = [F.col("place")[c].alias(f"place_{c}") for c in places.columns]
    market_cols = [F.col("market")[c].alias(f"market_{c}") for c in markets.columns]
    return homed.select("candidate_id", *place_cols, *market_cols)


def users_with_home(users: DataFrame, places: DataFrame, prefix: str = "home_") -> DataFrame:
    """Every user, any type, with ``<prefix>X`` for every column of its home place."""
    return embed_flat(users, places, "place_id", prefix=prefix)


def geo_point(users: DataFrame, places: DataFrame, markets: DataFrame) -> DataFrame:
    """Home-place coordinates as ``{lat, lng}`` and as ``[lng, lat]``."""
    homed = with_home_place(candidate_keys(users, "place_id"), places, markets)
    return homed.select("candidate_id", sf.coords(F.col("place")).alias("coords"),
                        sf.coords_array(F.col("place")).alias("coords_array"))


# ------------------------------------------------------------------------- grouped children

def employment_order(employments: DataFrame) -> list[Column]:
    """Employments sort by start date (NULLs first), then id: the last one is the latest."""
    return [F.col("started"), F.col("id")]


def nested_employments(employments: DataFrame) -> DataFrame:
    """Per candidate, whole employment rows ordered by start date (NULLs first), then id."""
    return nest(employments, "user_id", "employments", order_by=employment_order(employments), key_alias="candidate_id")


def nested_educations(educations: DataFrame) -> DataFrame:
    """Per candidate, whole education rows ordered by graduation year (NULLs first), then id."""
    return nest(educations, "candidate_id", "educations", order_by=[F.col("graduation_year"), F.col("id")])


def nested_rows(child: DataFrame, alias: str, key: str = "candidate_id") -> DataFrame:
    """Whole child rows per candidate, ordered by child id."""
    return nest(child, key, alias, key_alias="candidate_id")


def nested_ids(child: DataFrame, column: str, alias: str, key: str = "candidate_id", key_alias: str = "candidate_id") -> DataFrame:
    """One column of the child rows per key, ascending, repeats and NULLs kept (NULLs first)."""
    return nest_sorted_values(child, key, column, alias, key_alias=key_alias)


def named_skill_selections(selections: DataFrame, skills: DataFrame) -> DataFrame:
    """Selections with the selected skill's ``name`` and ``primary_role_id`` (NULL when the
    skill id is NULL or dangles). ``skills`` is a small reference table."""
    s = skills.select(F.col("id").alias("__skill"), "name", "primary_role_id")
    return selections.join(s, selections["skill_id"] == s["__skill"], "left").drop("__skill")


def skill_selection_order() -> list[Column]:
    """Selection time ascending with NULL times last; ties by name (NULLs last), then id."""
    return [F.col("created_at").isNull(), F.col("created_at"), F.col("name").isNull(), F.col("name"), F.col("id")]


def nested_skill_names(selections: DataFrame, skills: DataFrame) -> DataFrame:
    """Per candidate, skill names in selection order; a dangling skill is a NULL element."""
    named = named_skill_selections(selections, skills)
    return nest(named, "candidate_id", "skills", value="name", order_by=skill_selection_order())


def nested_skill_pairs(selections: DataFrame, skills: DataFrame) -> DataFrame:
    """Per candidate, ``(name, primary_role_id)`` per selection, sorted by name then role."""
    named = named_skill_selections(selections, skills)
    pair = F.struct(F.col("name"), F.col("primary_role_id"))
    return nest(named, "candidate_id", "skills", value=pair, order_by=[F.col("name"), F.col("primary_role_id"), F.col("id")])


def question_responses(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per response with its question; questions without responses are dropped.

    Columns: ``question_id, sender_id, candidate_id, message, status, type`` from the
    question, ``response_message, response_status`` from the response.
    """
    q = questions.select(F.col("id").alias("question_id"), "sender_id", "candidate_id", "message", "status", "type")
    r = responses.select(F.col("question_id").alias("__question"), F.col("message").alias("response_message"),
                         F.col("status").alias("response_status"))
    return q.join(r, q["question_id"] == r["__question"], "inner").drop("__question")


_RESPONSE_FIELDS = ["candidate_id", "message", "status", "type", "response_message", "response_status"]


def nested_responses(pairs: DataFrame, key: str = "candidate_id", with_sender: bool = False) -> DataFrame:
    """Per key (candidate or sender), the question and response pairs as structs."""
    fields = (["sender_id"] if with_sender else []) + _RESPONSE_FIELDS
    value = F.struct(*[F.col(c) for c in fields])
    order = [F.col("question_id")] + [F.col(c) for c in fields]
    return nest(pairs, key, "responses", value=value, order_by=order)


def nested_favorites(favorites: DataFrame) -> DataFrame:
    """``(candidate_id, employer_id, company_id)`` per favorite, ordered by employer, company, id."""
    value = F.struct("candidate_id", "employer_id", "company_id")
    order = [F.col("employer_id"), F.col("company_id")] + ([F.col("id")] if "id" in favorites.columns else [])
    return nest(favorites, "candidate_id", "favorites", value=value, order_by=order)


def nested_buckets(role_selections: DataFrame, roles: DataFrame) -> DataFrame:
    """Selected roles as ``bucket_id`` plus the role's columns; a dangling role is NULL."""
    r = roles.select(F.col("id").alias("__role"), F.struct(F.col("id").alias("bucket_id"), *[F.col(c) for c in roles.columns]).alias("__bucket"))
    walked = role_selections.join(r, role_selections["role_id"] == r["__role"], "left")
    return nest(walked, "candidate_id", "buckets", value=F.col("__bucket"), order_by=[F.col("role_id"), F.col("id")])


# ------------------------------------------------------------------------- candidate concept

@dataclass
class CandidateSources:
    """Inputs of the candidate concept. Child tables an export lacks may be ``None``;
    their arrays are then what a candidate without such children gets."""

    users: DataFrame
    profiles: DataFrame
    places: DataFrame
    markets: DataFrame
    employments: DataFrame | None = None
    offers: DataFrame | None = None
    memberships: DataFrame | None = None
    skill_selections: DataFrame | None = None
    skills: DataFrame | None = None
    educations: DataFrame | None = None
    answers: DataFrame | None = None
    questions: DataFrame | None = None
    responses: DataFrame | None = None
    favorites: DataFrame | None = None
    shortlistings: DataFrame | None = None
    hidden_companies: DataFrame | None = None
    employer_hides: DataFrame | None = None
    role_selections: DataFrame | None = None
    roles: DataFrame | None = None
    place_selections: DataFrame | None = None

    @classmethod
    def from_export(cls, tables: SourceTables) -> "CandidateSources":
        return cls(
            users=tables.users, profiles=tables.candidate_profiles, places=tables.places, markets=tables.markets,
            employments=tables.employments, offers=tables.offers, memberships=tables.auction_memberships,
            skill_selections=tables.candidate_skill_selections, skills=tables.skills,
            educations=tables.optional("educations"), answers=tables.optional("matching_answers"),
            questions=tables.optional("candidate_questions"), responses=tables.optional("question_responses"),
            favorites=tables.optional("company_favorites"), shortlistings=tables.optional("shortlistings"),
            hidden_companies=tables.optional("candidate_hidden_companies"),
            employer_hides=tables.optional("employer_hides"),
            role_selections=tables.optional("candidate_role_selections"), roles=tables.optional("roles"),
            place_selections=tables.optional("place_selections"),
        )


def _row_type(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


_RESPONSE_TYPE = T.StructType([T.StructField(c, T.LongType() if c == "candidate_id" else T.StringType()) for c in _RESPONSE_FIELDS])
_FAVORITE_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in ("candidate_id", "employer_id", "company_id")])
_BUCKET_TYPE = T.StructType([T.StructField("bucket_id", T.LongType())] + list(_row_type(schemas.ROLES).fields))


def concept_candidates(src: CandidateSources, profile_columns=None) -> DataFrame:
    """The full candidate document, one row per candidate.

    Fields: ``candidate_id``, the user fields, ``profile``, ``place`` and ``market``, and the
    arrays ``employments, educations, answers, responses, favorites, shortlistings_job_ids,
    offers, candidate_hidden_company_ids, hidden_by_employer_ids, memberships, buckets,
    place_selections, skills``. A candidate without children gets NULL, except for
    ``buckets``, ``place_selections`` and ``skills``, which hold one NULL element.
    ``profile_columns`` limits the embedded profile to those columns (e.g. to keep identity
    fields out of a published table); by default the whole profile row is embedded.
    """
    base = candidate_keys(src.users, *USER_FIELDS, "profile_id", "place_id")
    base = embed(base, src.profiles, "profile_id", "profile", columns=profile_columns)
    base = with_home_place(base, src.places, src.markets)

    children: list[tuple[str, DataFrame | None, T.DataType, str]] = []

    def child(alias: str, grouped_fn, element: T.DataType, on_empty: str = ON_EMPTY_NULL, *needed):
        ready = all(x is not None for x in needed)
        children.append((alias, grouped_fn() if ready else None, element, on_empty))

    child("employments", lambda: nested_employments(src.employments), _row_type(schemas.EMPLOYMENTS), ON_EMPTY_NULL, src.employments)
    child("educations", lambda: nested_educations(src.educations), _row_type(schemas.EDUCATIONS), ON_EMPTY_NULL, src.educations)
    child("answers", lambda: nested_rows(src.answers, "answers"), _row_type(schemas.MATCHING_ANSWERS), ON_EMPTY_NULL, src.answers)
    child("responses", lambda: nested_responses(question_responses(src.questions, src.responses)), _RESPONSE_TYPE,
          ON_EMPTY_NULL, src.questions, src.responses)
    child("favorites", lambda: nested_favorites(src.favorites), _FAVORITE_TYPE, ON_EMPTY_NULL, src.favorites)
    child("shortlistings_job_ids", lambda: nested_ids(src.shortlistings, "job_id", "shortlistings_job_ids"), T.LongType(),
          ON_EMPTY_NULL, src.shortlistings)
    child("offers", lambda: nested_rows(src.offers, "offers"), _row_type(schemas.OFFERS), ON_EMPTY_NULL, src.offers)
    child("candidate_hidden_company_ids", lambda: nested_ids(src.hidden_companies, "company_id", "candidate_hidden_company_ids"),
          T.LongType(), ON_EMPTY_NULL, src.hidden_companies)
    child("hidden_by_employer_ids", lambda: nested_ids(src.employer_hides, "employer_id", "hidden_by_employer_ids"),
          T.LongType(), ON_EMPTY_NULL, src.employer_hides)
    child("memberships", lambda: nested_rows(src.memberships, "memberships"), _row_type(schemas.AUCTION_MEMBERSHIPS),
          ON_EMPTY_NULL, src.memberships)
    child("buckets", lambda: nested_buckets(src.role_selections, src.roles), _BUCKET_TYPE, ON_EMPTY_NULL_ELEMENT,
          src.role_selections, src.roles)
    child("place_selections", lambda: nested_rows(src.place_selections, "place_selections"), _row_type(schemas.PLACE_SELECTIONS),
          ON_EMPTY_NULL_ELEMENT, src.place_selections)
    child("skills", lambda: nested_skill_names(src.skill_selections, src.skills), T.StringType(), ON_EMPTY_NULL_ELEMENT,
          src.skill_selections, src.skills)

    doc = base
    for alias, grouped, element, on_empty in children:
        if grouped is not None:
            doc = attach(doc, "candidate_id", grouped, alias, on_empty=on_empty)
    absent = {alias: typed_null_array(element, on_empty) for alias, grouped, element, on_empty in children if grouped is None}
    fields = [absent[alias].alias(alias) if alias in absent else F.col(alias) for alias, *_ in children]
    return doc.select("candidate_id", *USER_FIELDS, "profile", "place", "market", *fields)


# ------------------------------------------------------------------------- per-candidate facts

def latest_employment(users: DataFrame, employments: DataFrame, prefix: str = "last_") -> DataFrame:
    """``candidate_id`` with ``<prefix>X`` for every column of the latest employment
    (latest start, NULL starts first, ties to the higher id); NULLs without one."""
    order = [*nulls_first_key("started"), F.col("id")]
    latest = latest_row(employments, "user_id", order, "__latest", key_alias="__candidate")
    keys = candidate_keys(users)
    joined = keys.join(latest, keys["candidate_id"] == latest["__candidate"], "left")
    return joined.select("candidate_id", *[F.col("__latest")[c].alias(f"{prefix}{c}") for c in employments.columns])


def work_summary(users: DataFrame, employments: DataFrame) -> DataFrame:
    """``<position> at <company>`` of each candidate's latest employment; NULL without one."""
    order = [*nulls_first_key("started"), F.col("id")]
    latest = latest_row(employments.select("id", "user_id", "started", "position", "company"), "user_id", order,
                        "__latest", key_alias="__candidate")
    keys = candidate_keys(users)
    joined = keys.join(latest, keys["candidate_id"] == latest["__candidate"], "left")
    return joined.select("candidate_id", sf.work_summary(F.col("__latest")).alias("work_summary"))


def education_summary(candidates: DataFrame, educations: DataFrame, sep: str = ",") -> DataFrame:
    """``<university>,<degree>`` of each candidate's latest education (by graduation year,
    NULLs first, then id); NULL without one. ``candidates`` has ``candidate_id``."""
    order = [*nulls_first_key("graduation_year"), F.col("id")]
    latest = latest_row(educations.select("id", "candidate_id", "graduation_year", "university", "degree"),
                        "candidate_id", order, "__latest", key_alias="__candidate")
    joined = candidates.join(latest, candidates["candidate_id"] == latest["__candidate"], "left")
    return joined.select("candidate_id", sf.education_summary(F.col("__latest"), sep).alias("education_summary"))


def open_to_consulting(candidates: DataFrame, answers: DataFrame) -> DataFrame:
    """Whether each candidate answered ``y`` to the ``consulting`` question; never NULL."""
    yes = answers.where((F.col("question_key") == "consulting") & (F.col("answer_key") == "y")) \
        .select(F.col("candidate_id").alias("__yes")).distinct()
    joined = candidates.join(yes, candidates["candidate_id"] == yes["__yes"], "left")
    return joined.select("candidate_id", F.col("__yes").isNotNull().alias("open_to_consulting"))


def hoisted_profile_fields(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Search-relevant profile fields at the top level; the user's ``created_at`` wins."""
    base = embed(candidate_keys(users, "created_at", "profile_id"), profiles, "profile_id", "profile")
    p = F.col("profile")
    return base.select(
        "candidate_id", "created_at",
        p["remote"].alias("remote"), p["preferred_contract_rate"].alias("preferred_contract_rate"),
        p["min_total_comp"].alias("min_total_comp"), p["us_dod_clearance"].alias("us_dod_clearance_display_name"),
    )


def recent_offers_count(users: DataFrame, offers: DataFrame, as_of: dt.date, months: int = settings.RECENT_OFFER_MONTHS) -> DataFrame:
    """Offers per candidate whose creation date is strictly after ``as_of`` minus ``months``
    calendar months; 0 when none. Counted with a partial aggregate, never an array."""
    since = dt.datetime.combine(_add_months(as_of, -months) + dt.timedelta(days=1), dt.time())
    recent = offers.where(F.col("created_at") >= F.lit(since.strftime("%Y-%m-%d %H:%M:%S")).cast(offers.schema["created_at"].dataType))
    counts = recent.groupBy(F.col("candidate_id").alias("__candidate")).agg(F.count(F.lit(1)).alias("__n"))
    keys = candidate_keys(users)
    joined = keys.join(counts, keys["candidate_id"] == counts["__candidate"], "left")
    return joined.select("candidate_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("recent_offers_count"))


def _add_months(d: dt.date, months: int) -> dt.date:
    """Calendar-month shift that clamps to the month's end, as Spark's ``add_months``."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def _profile_projection(users: DataFrame, profiles: DataFrame, *cols: Column) -> DataFrame:
    base = embed(candidate_keys(users, "profile_id"), profiles, "profile_id", "profile")
    return base.select("candidate_id", *cols)


def job_type_preference(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` and the job-type preference label."""
    p = F.col("profile")
    return _profile_projection(users, profiles, sf.job_type_preference(p["desired_job_types"], p["fulltime_contract_preference"])
                               .alias("job_type_preference"))


def numeric_years_of_experience(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` and the years of experience read from the profile's range text."""
    return _profile_projection(users, profiles, years_from_range(F.col("profile")["primary_role_experience"])
                               .alias("numeric_years_of_experience"))


def number_of_reports_range(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` and the number-of-reports bounds."""
    return _profile_projection(users, profiles, bounds_from_range(F.col("profile")["number_of_reports"])
                               .alias("number_of_reports_range"))


def work_auths(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``candidate_id`` and the US work-authorization flags."""
    return _profile_projection(users, profiles, sf.work_auths(F.col("profile")["work_authorizations"]).alias("work_auths"))


def resume_metadata(users: DataFrame, profiles: DataFrame, address_prefix: str) -> DataFrame:
    """``candidate_id`` and the resume file details with a download address."""
    return _profile_projection(users, profiles, sf.resume_metadata(F.col("profile"), address_prefix).alias("resume"))


def rejected_flag(users: DataFrame) -> DataFrame:
    """``candidate_id`` and whether the candidate counts as rejected (not approved)."""
    return candidate_keys(users, "approved").select("candidate_id", sf.rejected("approved").alias("rejected"))


def index_metadata(users: DataFrame, profiles: DataFrame, run_time_utc: str, offset: str = "-05:00") -> DataFrame:
    """Search-index metadata: ``id``, ``indexed_at`` (epoch seconds of the run) and the
    candidate's timestamps rendered with milliseconds at a fixed offset."""
    base = embed(candidate_keys(users, "created_at", "approved_at", "rejected_at", "deleted_at", "profile_id"),
                 profiles.select("id", "submitted_at"), "profile_id", "profile")
    return base.select(
        F.col("candidate_id").alias("id"),
        sf.epoch_seconds(run_time_utc).alias("indexed_at"),
        *[sf.offset_timestamp_text(c, offset).alias(c) for c in ("created_at", "approved_at", "rejected_at", "deleted_at")],
        sf.offset_timestamp_text(F.col("profile")["submitted_at"], offset).alias("submitted_at"),
    )


def skills_ordered(users: DataFrame, selections: DataFrame, skills: DataFrame) -> DataFrame:
    """Skill names in selection order; ``[null]`` for a candidate without selections."""
    return attach(candidate_keys(users), "candidate_id", nested_skill_names(selections, skills), "skills",
                  on_empty=ON_EMPTY_NULL_ELEMENT)


def skill_pairs(users: DataFrame, selections: DataFrame, skills: DataFrame) -> DataFrame:
    """``(name, primary_role_id)`` per selection; one pair of NULLs without selections."""
    attached = attach(candidate_keys(users), "candidate_id", nested_skill_pairs(selections, skills), "skills")
    empty_pair = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("primary_role_id")))
    return attached.withColumn("skills", F.coalesce(F.col("skills"), empty_pair))


def top_skills(users: DataFrame, selections: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """``candidate_id`` and the first ``k`` skills selected."""
    ordered = skills_ordered(users, selections, skills)
    return ordered.select("candidate_id", sf.top_skills("skills", k).alias("top_skills"))


def skills_list(users: DataFrame, selections: DataFrame, skills: DataFrame) -> DataFrame:
    """``candidate_id`` and the selected skill names joined by commas."""
    ordered = skills_ordered(users, selections, skills)
    return ordered.select("candidate_id", sf.skills_list("skills").alias("skills_list"))


def offers_and_employments(users: DataFrame, employments: DataFrame, offers: DataFrame) -> DataFrame:
    """Employments (by start, then id) and offers (by id) as arrays of whole rows."""
    keys = candidate_keys(users)
    with_emp = attach(keys, "candidate_id", nested_employments(employments), "employments")
    return attach(with_emp, "candidate_id", nested_rows(offers, "offers"), "offers")


def memberships_nested(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Auction memberships (by id) as an array of whole rows; NULL without any."""
    return attach(candidate_keys(users), "candidate_id", nested_rows(memberships, "memberships"), "memberships")


def place_candidate_counts(places: DataFrame, users: DataFrame) -> DataFrame:
    """Candidates living in each place (deleted and rejected ones included); 0 when none."""
    counts = candidate_users(users).where(F.col("place_id").isNotNull()).groupBy(
        F.col("place_id").alias("__place")).agg(F.count(F.lit(1)).alias("__n"))
    joined = places.select(F.col("id").alias("place_id")).join(counts, F.col("place_id") == F.col("__place"), "left")
    return joined.select("place_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("candidates"))


# ------------------------------------------------------------------------- jobs over a source export

RESUME_ADDRESS_PREFIX = "https://files.example/resumes/"


def _t(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def candidate_users_job(spark, source_dir):
    """Users of type Candidate."""
    return candidate_users(_t(spark, source_dir).users)


def candidate_point_lookup_job(spark, source_dir, candidate_id: int = 1):
    """The candidate user row with the given id, if any."""
    return point_lookup(_t(spark, source_dir).users, candidate_id, subtype=CANDIDATE)


def candidate_profile_embed_job(spark, source_dir):
    """Each candidate with the profile as one struct."""
    t = _t(spark, source_dir)
    return profile_embed(t.users, t.candidate_profiles)


def candidate_profile_flat_job(spark, source_dir):
    """Each candidate with the profile columns spread into the row."""
    t = _t(spark, source_dir)
    return profile_flat(t.users, t.candidate_profiles)


def place_market_join_job(spark, source_dir):
    """Each candidate with the home place and market columns, where the place anchors a market."""
    t = _t(spark, source_dir)
    return place_market_columns(t.users, t.places, t.markets)


def enrich_users_with_place_job(spark, source_dir):
    """Every user with the home place's columns."""
    t = _t(spark, source_dir)
    return users_with_home(t.users, t.places)


def geo_point_job(spark, source_dir):
    """Each candidate's home coordinates as an object and as a longitude-first pair."""
    t = _t(spark, source_dir)
    return geo_point(t.users, t.places, t.markets)


def candidate_offers_and_employments_job(spark, source_dir):
    """Each candidate with arrays of employments and offers."""
    t = _t(spark, source_dir)
    return offers_and_employments(t.users, t.employments, t.offers)


def candidate_memberships_nested_job(spark, source_dir):
    """Each candidate with the array of auction memberships."""
    t = _t(spark, source_dir)
    return memberships_nested(t.users, t.auction_memberships)


def latest_employment_job(spark, source_dir):
    """Each candidate with the latest employment's columns."""
    t = _t(spark, source_dir)
    return latest_employment(t.users, t.employments)


def work_summary_job(spark, source_dir):
    """Each candidate's one-line summary of the latest employment."""
    t = _t(spark, source_dir)
    return work_summary(t.users, t.employments)


def hoist_profile_fields_job(spark, source_dir):
    """Each candidate with the search-relevant profile fields at the top level."""
    t = _t(spark, source_dir)
    return hoisted_profile_fields(t.users, t.candidate_profiles)


def recent_offers_count_job(spark, source_dir):
    """Each candidate's number of offers in the last three calendar months."""
    t = _t(spark, source_dir)
    return recent_offers_count(t.users, t.offers, settings.as_of_date(spark))


def job_type_preference_job(spark, source_dir):
    """Each candidate's job-type preference label."""
    t = _t(spark, source_dir)
    return job_type_preference(t.users, t.candidate_profiles)


def numeric_years_of_experience_job(spark, source_dir):
    """Each candidate's years of experience."""
    t = _t(spark, source_dir)
    return numeric_years_of_experience(t.users, t.candidate_profiles)


def number_of_reports_range_job(spark, source_dir):
    """Each candidate's number-of-reports bounds."""
    t = _t(spark, source_dir)
    return number_of_reports_range(t.users, t.candidate_profiles)


def work_auths_job(spark, source_dir):
    """Each candidate's US work-authorization flags."""
    t = _t(spark, source_dir)
    return work_auths(t.users, t.candidate_profiles)


def resume_metadata_job(spark, source_dir):
    """Each candidate's resume details with a download address."""
    t = _t(spark, source_dir)
    return resume_metadata(t.users, t.candidate_profiles, RESUME_ADDRESS_PREFIX)


def rejected_flag_job(spark, source_dir):
    """Each candidate's rejected flag."""
    return rejected_flag(_t(spark, source_dir).users)


def index_metadata_job(spark, source_dir):
    """Each candidate's search-index metadata at the configured run time."""
    t = _t(spark, source_dir)
    return index_metadata(t.users, t.candidate_profiles, settings.index_run_time(spark))


def candidate_skills_ordered_job(spark, source_dir):
    """Each candidate's skill names in selection order."""
    t = _t(spark, source_dir)
    return skills_ordered(t.users, t.candidate_skill_selections, t.skills)


def candidate_skill_pairs_job(spark, source_dir):
    """Each candidate's (skill name, primary role) pairs."""
    t = _t(spark, source_dir)
    return skill_pairs(t.users, t.candidate_skill_selections, t.skills)


def top_skills_job(spark, source_dir):
    """Each candidate's first five skills."""
    t = _t(spark, source_dir)
    return top_skills(t.users, t.candidate_skill_selections, t.skills)


def skills_list_job(spark, source_dir):
    """Each candidate's skill names as one text."""
    t = _t(spark, source_dir)
    return skills_list(t.users, t.candidate_skill_selections, t.skills)


def place_candidate_counts_job(spark, source_dir):
    """Candidates living in each place."""
    t = _t(spark, source_dir)
    return place_candidate_counts(t.places, t.users)


def concept_candidates_job(spark, source_dir):
    """The candidate concept over an export (optional child tables used when present)."""
    return concept_candidates(CandidateSources.from_export(_t(spark, source_dir)))


# ------------------------------------------------------------------------- favorites, id lists, enriched selections

def candidate_favorites(candidates: DataFrame, favorites: DataFrame) -> DataFrame:
    """``(candidate_id, employer_id, company_id)`` of each favorite of each candidate,
    ordered by employer, company, then favorite id; NULL when none."""
    return attach(candidates, "candidate_id", nested_favorites(favorites), "favorites")


def favorited_by_ids(candidates: DataFrame, favorites: DataFrame, field: str, alias: str) -> DataFrame:
    """One id field of each candidate's favorites in favorite order, repeats kept; ``[]``
    when none."""
    with_favorites = candidate_favorites(candidates, favorites)
    return with_favorites.select("candidate_id", sf.id_list("favorites", field).alias(alias))


def candidate_id_lists(candidates: DataFrame, shortlistings: DataFrame, hidden_companies: DataFrame,
                       employer_hides: DataFrame) -> DataFrame:
    """Per candidate: shortlisted job ids, hidden company ids and hiding employer ids, each
    ascending with repeats kept, NULL when there are none."""
    doc = attach(candidates, "candidate_id", nested_ids(shortlistings, "job_id", "shortlistings_job_ids"), "shortlistings_job_ids")
    doc = attach(doc, "candidate_id", nested_ids(hidden_companies, "company_id", "candidate_hidden_company_ids"),
                 "candidate_hidden_company_ids")
    return attach(doc, "candidate_id", nested_ids(employer_hides, "employer_id", "hidden_by_employer_ids"), "hidden_by_employer_ids")


def enriched_place_selections(candidates: DataFrame, selections: DataFrame, places: DataFrame, markets: DataFrame) -> DataFrame:
    """Each candidate's selected places with address, coordinates, country and the details
    of the market the place belongs to (by ``places.market_id``), ordered by selection id;
    ``[null]`` without selections. Field set inferred from an example search document."""
    p = places.select(F.col("id").alias("__place"), "address", "latitude", "longitude", "country_code",
                      F.col("market_id").alias("__place_market"))
    m = markets.select(F.col("id").alias("__market"), F.col("name").alias("market_name"), "region_code",
                       "launch_status", "time_zone")
    walked = selections.join(p, selections["place_id"] == p["__place"], "left")
    walked = walked.join(m, walked["__place_market"] == m["__market"], "left")
    value = F.struct(
        F.col("address"), F.col("place_id"),
        F.when(F.col("__place").isNotNull(), F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))).alias("coordinates"),
        F.col("country_code"), F.col("address").alias("address_suggestion"), F.col("__market").alias("market_id"),
        F.col("market_name"), F.col("region_code"), F.col("launch_status"), F.col("time_zone"),
    )
    grouped = nest(walked, "candidate_id", "place_selections", value=value, order_by=[F.col("id")])
    return attach(candidates, "candidate_id", grouped, "place_selections", on_empty=ON_EMPTY_NULL_ELEMENT)


def enriched_buckets(candidates: DataFrame, role_selections: DataFrame, roles: DataFrame, primary_roles: DataFrame) -> DataFrame:
    """Each candidate's selected roles as ``(name, experience, bucket_id, primary_role_id,
    primary_role_name)``, ordered by selection id; a dangling role keeps only the
    experience; ``[null]`` without selections. Inferred from an example search document."""
    r = roles.select(F.col("id").alias("__role"), F.col("name"), F.col("primary_role_id"))
    pr = primary_roles.select(F.col("id").alias("__primary"), F.col("name").alias("primary_role_name"))
    walked = role_selections.join(r, role_selections["role_id"] == r["__role"], "left")
    walked = walked.join(pr, walked["primary_role_id"] == pr["__primary"], "left")
    value = F.struct(F.col("name"), F.col("experience"), F.col("__role").alias("bucket_id"), F.col("primary_role_id"),
                     F.col("primary_role_name"))
    grouped = nest(walked, "candidate_id", "buckets", value=value, order_by=[F.col("id")])
    return attach(candidates, "candidate_id", grouped, "buckets", on_empty=ON_EMPTY_NULL_ELEMENT)


# ------------------------------------------------------------------------- profile card

_PAIR_ROLE = T.StructType([T.StructField("role_id", T.LongType()), T.StructField("name", T.StringType())])


def candidate_card(users: DataFrame, profiles: DataFrame, selections: DataFrame, skills: DataFrame, places: DataFrame,
                   candidate_ids=None, role_selections: DataFrame | None = None,
                   roles: DataFrame | None = None, place_selections: DataFrame | None = None) -> DataFrame:
    """A flat profile card per candidate: ``candidate_id``, every profile column, ``roles``
    (role id and name pairs), ``skills`` (skill name and primary role pairs), ``places``
    (the home place as a one-element array) and ``selected_places`` (selected place ids).

    ``candidate_ids`` (a DataFrame with ``candidate_id``, or a list of ids) limits the card
    to those candidates through a semi-join on the candidate key, so the id set may be of
    any size; without it every candidate gets a card. A candidate without role, skill or place
    selections gets one pair of NULLs or ``[null]``, as a left join before grouping gives.
    """
    cands = candidate_users(users)
    if candidate_ids is not None:
        if not isinstance(candidate_ids, DataFrame):
            candidate_ids = users.sparkSession.createDataFrame([(int(i),) for i in candidate_ids], "candidate_id bigint")
        wanted = candidate_ids.select(F.col("candidate_id").alias("__wanted"))
        cands = cands.join(wanted, cands["id"] == wanted["__wanted"], "left_semi")
    keys = cands.select(F.col("id").alias("candidate_id"), "profile_id", "place_id")
    card = embed_flat(keys, profiles, "profile_id", prefix="")
    profile_cols = list(profiles.columns)

    if role_selections is not None and roles is not None:
        r = roles.select(F.col("id").alias("__role"), F.col("name").alias("__role_name"))
        walked = role_selections.join(r, role_selections["role_id"] == r["__role"], "left")
        pair = F.struct(F.col("__role").alias("role_id"), F.col("__role_name").alias("name"))
        grouped = nest(walked, "candidate_id", "roles", value=pair, order_by=[F.col("__role"), F.col("__role_name")])
        card = attach(card, "candidate_id", grouped, "roles")
    else:
        card = card.withColumn("roles", F.lit(None).cast(T.ArrayType(_PAIR_ROLE)))
    none_pair = F.array(F.struct(F.lit(None).cast("bigint").alias("role_id"), F.lit(None).cast("string").alias("name")))
    card = card.withColumn("roles", F.coalesce(F.col("roles"), none_pair))

    card = attach(card, "candidate_id", nested_skill_pairs(selections, skills), "skills")
    card = card.withColumn("skills", F.coalesce(F.col("skills"), F.array(F.struct(
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("primary_role_id")))))

    card = embed(card, places, "place_id", "__home").withColumn("places", F.array(F.col("__home"))).drop("__home")
    if place_selections is not None:
        card = attach(card, "candidate_id", nested_ids(place_selections, "place_id", "selected_places"), "selected_places",
                      on_empty=ON_EMPTY_NULL_ELEMENT)
    else:
        card = card.withColumn("selected_places", typed_null_array(T.LongType(), ON_EMPTY_NULL_ELEMENT))
    return card.select("candidate_id", *[F.col(f"`{c}`") for c in profile_cols], "roles", "skills", "places", "selected_places")


def candidate_card_job(spark, source_dir):
    """The profile card of every candidate."""
    t = _t(spark, source_dir)
    return candidate_card(t.users, t.candidate_profiles, t.candidate_skill_selections, t.skills, t.places,
                          role_selections=t.optional("candidate_role_selections"), roles=t.optional("roles"),
                          place_selections=t.optional("place_selections"))
