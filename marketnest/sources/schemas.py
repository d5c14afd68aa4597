"""Declared schemas of the marketplace's source tables.

Jobs read sources with these schemas instead of inferring them, so a published table's
schema follows from the code alone. Only columns listed here are read; a source may
carry more.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("id", _L), ("type", _S), ("slug", _S), ("name", _S), ("email", _S), ("signup_email", _S),
    ("approved", _B), ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS),
    ("approved_at", _TS), ("rejected_at", _TS), ("profile_id", _L), ("place_id", _L),
    ("company_id", _L), ("locale_id", _L),
)

CANDIDATE_PROFILES = _schema(
    ("id", _L), ("created_at", _TS), ("updated_at", _TS), ("headline", _S), ("summary", _S),
    ("desired_job_types", T.ArrayType(_S)), ("fulltime_contract_preference", _S),
    ("primary_role_experience", _S), ("primary_role_id", _L), ("remote", _S),
    ("preferred_contract_rate", _L), ("min_total_comp", _L), ("preferred_salary", _L),
    ("us_dod_clearance", _S), ("would_relocate", _B), ("desired_job_start_date", _DATE),
    ("work_authorizations", T.MapType(_S, _S)), ("resume_file_name", _S),
    ("resume_content_type", _S), ("resume_file_size", _L), ("resume_updated_at", _TS),
    ("submitted_at", _TS), ("number_of_reports", _S),
)

COMPANIES = _schema(
    ("id", _L), ("name", _S), ("slug", _S), ("industry", _S), ("size_range", _S), ("website", _S),
    ("created_at", _TS), ("updated_at", _TS),
)

PLACES = _schema(
    ("id", _L), ("uuid", _S), ("address_type", _S), ("address", _S), ("city", _S), ("state", _S),
    ("state_code", _S), ("country", _S), ("country_code", _S), ("latitude", _D), ("longitude", _D),
    ("market_id", _L), ("created_at", _TS), ("updated_at", _TS), ("candidates_count", _L),
)

MARKETS = _schema(
    ("id", _L), ("name", _S), ("lat", _D), ("lng", _D), ("region_code", _S), ("time_zone", _S),
    ("launch_status", _S), ("default_duration", _L), ("fallback_market_id", _L), ("place_id", _L),
    ("slug", _S),
)

SKILLS = _schema(("id", _L), ("name", _S), ("primary_role_id", _L), ("created_at", _TS))

JOBS = _schema(
    ("id", _L), ("company_id", _L), ("place_id", _L), ("bucket_id", _L), ("primary_role_id", _L),
    ("title", _S), ("description", _S), ("status", _S), ("remote", _B), ("salary_min", _L),
    ("created_at", _TS), ("updated_at", _TS),
)

AUCTION_MEMBERSHIPS = _schema(
    ("id", _L), ("candidate_id", _L), ("status", _S), ("created_at", _TS), ("updated_at", _TS),
    ("responded_at", _TS), ("preferred", _B), ("start_at", _TS), ("close_at", _TS),
    ("uncurated", _B), ("ml_model_id", _L), ("ml_confidence_score", _D), ("approval_type", _S),
    ("vertical_id", _L), ("region_id", _L), ("offers_count", _L), ("auto_reactivation", _B),
)

EMPLOYMENTS = _schema(
    ("id", _L), ("user_id", _L), ("company", _S), ("position", _S), ("started", _DATE),
    ("ended", _DATE), ("created_at", _TS), ("updated_at", _TS), ("normalized_company", _S),
    ("current", _B), ("summary", _S), ("import_source", _S),
)

CANDIDATE_SKILL_SELECTIONS = _schema(("id", _L), ("candidate_id", _L), ("skill_id", _L), ("created_at", _TS))

OFFERS = _schema(
    ("id", _L), ("employer_id", _L), ("candidate_id", _L), ("company_id", _L), ("job_id", _L),
    ("auction_membership_id", _L), ("job_title", _S), ("salary", _L), ("currency", _S),
    ("equity", _S), ("status", _S), ("market_id", _L), ("place_id", _L), ("contract", _B),
    ("ever_introduced", _B), ("introduced_at", _TS), ("rejected_at", _TS), ("message", _S),
    ("created_at", _TS), ("updated_at", _TS),
)

ACTIVITIES = _schema(
    ("id", _L), ("type", _S), ("owner_id", _L), ("target_type", _S), ("target_id", _S),
    ("data", _S), ("created_at", _TS), ("updated_at", _TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "candidate_profiles": CANDIDATE_PROFILES,
    "companies": COMPANIES,
    "places": PLACES,
    "markets": MARKETS,
    "skills": SKILLS,
    "jobs": JOBS,
    "auction_memberships": AUCTION_MEMBERSHIPS,
    "employments": EMPLOYMENTS,
    "candidate_skill_selections": CANDIDATE_SKILL_SELECTIONS,
    "offers": OFFERS,
    "activities": ACTIVITIES,
}

# Child and bridge tables that the concepts embed when an export carries them.
EDUCATIONS = _schema(
    ("id", _L), ("university", _S), ("degree", _S), ("graduation_year", _L), ("candidate_id", _L),
    ("created_at", _TS), ("updated_at", _TS), ("study_field", _S), ("import_source", _S),
)
MATCHING_ANSWERS = _schema(
    ("id", _L), ("candidate_id", _L), ("question_key", _S), ("answer_key", _S), ("created_at", _TS), ("updated_at", _TS),
)
PLACE_SELECTIONS = _schema(
    ("id", _L), ("candidate_id", _L), ("place_id", _L), ("market_id", _L), ("created_at", _TS), ("updated_at", _TS),
)
ROLES = _schema(
    ("id", _L), ("name", _S), ("primary_role_id", _L), ("created_at", _TS), ("updated_at", _TS), ("slug", _S),
)
PRIMARY_ROLES = _schema(("id", _L), ("name", _S))
CANDIDATE_ROLE_SELECTIONS = _schema(("id", _L), ("candidate_id", _L), ("role_id", _L), ("experience", _S))
COMPANY_FAVORITES = _schema(("id", _L), ("candidate_id", _L), ("employer_id", _L), ("company_id", _L))
SHORTLISTINGS = _schema(("id", _L), ("candidate_id", _L), ("job_id", _L))
CANDIDATE_HIDDEN_COMPANIES = _schema(("id", _L), ("candidate_id", _L), ("company_id", _L))
EMPLOYER_HIDES = _schema(("id", _L), ("candidate_id", _L), ("employer_id", _L))
CANDIDATE_QUESTIONS = _schema(
    ("id", _L), ("sender_id", _L), ("candidate_id", _L), ("message", _S), ("status", _S), ("type", _S),
)
QUESTION_RESPONSES = _schema(("id", _L), ("question_id", _L), ("message", _S), ("status", _S))
JOBS_SKILLS = _schema(("id", _L), ("job_id", _L), ("skill_id", _L))
JOBS_OPTIONAL_SKILLS = _schema(("id", _L), ("job_id", _L), ("skill_id", _L))
EMPLOYER_JOBS = _schema(("id", _L), ("job_id", _L), ("employer_id", _L))
NORMALIZED_SKILLS = _schema(("name", _S),)
LOCALES = _schema(("id", _L), ("code", _S), ("name", _S))
EMPLOYER_PROFILES = _schema(("id", _L), ("title", _S), ("created_at", _TS), ("updated_at", _TS))

SOURCE_SCHEMAS.update({
    "educations": EDUCATIONS,
    "matching_answers": MATCHING_ANSWERS,
    "place_selections": PLACE_SELECTIONS,
    "roles": ROLES,
    "primary_roles": PRIMARY_ROLES,
    "candidate_role_selections": CANDIDATE_ROLE_SELECTIONS,
    "company_favorites": COMPANY_FAVORITES,
    "shortlistings": SHORTLISTINGS,
    "candidate_hidden_companies": CANDIDATE_HIDDEN_COMPANIES,
    "employer_hides": EMPLOYER_HIDES,
    "candidate_questions": CANDIDATE_QUESTIONS,
    "question_responses": QUESTION_RESPONSES,
    "jobs_skills": JOBS_SKILLS,
    "jobs_optional_skills": JOBS_OPTIONAL_SKILLS,
    "employer_jobs": EMPLOYER_JOBS,
    "normalized_skills": NORMALIZED_SKILLS,
    "locales": LOCALES,
    "employer_profiles": EMPLOYER_PROFILES,
})
