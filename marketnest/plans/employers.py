"""Employer jobs: the employers concept and its parts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketnest.operators.filters import subtype_filter
from marketnest.operators.nesting import attach, embed, typed_null_array
from marketnest.plans.candidates import EMPLOYER, nested_ids, nested_responses, question_responses
from marketnest.sources import schemas
from marketnest.sources.tables import SourceTables


def employer_users(users: DataFrame) -> DataFrame:
    """Users of type exactly ``Employer``; all columns unchanged."""
    return subtype_filter(users, EMPLOYER)


def employers_with_company(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Employers whose ``company_id`` names an existing company; each appears once."""
    ids = companies.select(F.col("id").alias("__company"))
    employers = employer_users(users)
    return employers.join(ids, employers["company_id"] == ids["__company"], "left_semi")


def employer_keys(users: DataFrame) -> DataFrame:
    """``employer_id`` of every employer."""
    return employer_users(users).select(F.col("id").alias("employer_id"))


def employer_offer_ids(employers: DataFrame, offers: DataFrame) -> DataFrame:
    """Per employer (``employer_id``), the ids of all its offers ascending; NULL when none.

    Only the offer id is shuffled, and lists are pre-built per task (partial aggregate)
    before the final merge, so even the busiest employer's list stays narrow.
    """
    grouped = nested_ids(offers.select("id", "employer_id"), "id", "offer_ids", key="employer_id", key_alias="employer_id")
    return attach(employers, "employer_id", grouped, "offer_ids")


def hidden_candidates_by_employer(employers: DataFrame, hides: DataFrame) -> DataFrame:
    """Per employer, the candidate ids it hid, ascending, repeats and NULLs kept (NULLs
    first); NULL when it hid none."""
    grouped = nested_ids(hides.select("employer_id", "candidate_id"), "candidate_id", "hidden_candidates",
                         key="employer_id", key_alias="employer_id")
    return attach(employers, "employer_id", grouped, "hidden_candidates")


@dataclass
class EmployerSources:
    """Inputs of the employers concept; child tables an export lacks may be ``None``."""
    users: DataFrame
    companies: DataFrame
    places: DataFrame
    offers: DataFrame | None = None
    profiles: DataFrame | None = None
    hides: DataFrame | None = None
    questions: DataFrame | None = None
    responses: DataFrame | None = None

    @classmethod
    def from_export(cls, tables: SourceTables) -> "EmployerSources":
        return cls(users=tables.users, companies=tables.companies, places=tables.places, offers=tables.offers,
                   profiles=tables.optional("employer_profiles"), hides=tables.optional("employer_hides"),
                   questions=tables.optional("candidate_questions"), responses=tables.optional("question_responses"))


_RESPONSE_FIELDS = ["sender_id", "candidate_id", "message", "status", "type", "response_message", "response_status"]
_SENDER_RESPONSE_TYPE = T.StructType(
    [T.StructField(c, T.LongType() if c.endswith("_id") else T.StringType()) for c in _RESPONSE_FIELDS])
_PROFILE_TYPE = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.EMPLOYER_PROFILES.fields])


def concept_employers(src: EmployerSources) -> DataFrame:
    """One document per employer whose company exists.

    Fields: ``employer_id``, ``company`` (struct), ``profiles`` (one struct, NULL without
    a profile), ``hidden_candidates``, ``responses`` (questions the employer sent, with
    their responses), ``places`` (a one-element array of the home place, ``[null]``
    without one) and ``offer_ids``.
    """
    employers = employer_users(src.users).select(F.col("id").alias("employer_id"), "company_id", "profile_id", "place_id")
    # The inner embed keeps only employers whose company exists.
    doc = embed(employers, src.companies, "company_id", "company", how="inner")
    if src.profiles is not None:
        doc = embed(doc, src.profiles, "profile_id", "profiles")
    else:
        doc = doc.withColumn("profiles", F.lit(None).cast(_PROFILE_TYPE))
    doc = embed(doc, src.places, "place_id", "__place").withColumn("places", F.array(F.col("__place"))).drop("__place")

    if src.hides is not None:
        doc = hidden_candidates_by_employer(doc, src.hides)
    else:
        doc = doc.withColumn("hidden_candidates", typed_null_array(T.LongType()))
    if src.questions is not None and src.responses is not None:
        pairs = question_responses(src.questions, src.responses)
        doc = attach(doc, "employer_id", nested_responses(pairs, key="sender_id", with_sender=True), "responses",
                     grouped_key="sender_id")
    else:
        doc = doc.withColumn("responses", typed_null_array(_SENDER_RESPONSE_TYPE))
    if src.offers is not None:
        doc = employer_offer_ids(doc, src.offers)
    else:
        doc = doc.withColumn("offer_ids", typed_null_array(T.LongType()))
    return doc.select("employer_id", "company", "profiles", "hidden_candidates", "responses", "places", "offer_ids")


def employers_with_company_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employers whose company exists."""
    t = SourceTables(spark, source_dir)
    return employers_with_company(t.users, t.companies)


def employer_offer_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employer's offer ids."""
    t = SourceTables(spark, source_dir)
    return employer_offer_ids(employer_keys(t.users), t.offers)


def concept_employers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employers concept over an export."""
    return concept_employers(EmployerSources.from_export(SourceTables(spark, source_dir)))
