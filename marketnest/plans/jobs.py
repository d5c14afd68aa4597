"""Work on the jobs table: the jobs concept, the active-job rule and the skill vocabulary."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketnest import settings
from marketnest.operators.filters import cutoff_timestamp, not_in_list_filter
from marketnest.operators.nesting import attach, embed, nest, row_struct, typed_null_array
from marketnest.plans.activities import introduced_offers, job_introduction_fanout, recently_viewed_jobs, viewed_job_flag
from marketnest.sources import schemas
from marketnest.sources.tables import SourceTables


def jobs_outside_denied_companies(jobs: DataFrame, denied=settings.DENIED_JOB_COMPANIES) -> DataFrame:
    """Jobs whose company is set and not on the deny-list."""
    return not_in_list_filter(jobs, "company_id", denied)


def active_jobs(jobs: DataFrame, viewed: DataFrame, as_of: dt.date, days: int = settings.JOB_LOOKBACK_DAYS,
                allowed_roles=settings.ALLOWED_JOB_ROLES, denied_companies=settings.DENIED_JOB_COMPANIES) -> DataFrame:
    """Jobs worth publishing: created since the cut-off, or recently viewed with an allowed
    primary role and a company that is set and not denied. New jobs skip both lists."""
    cutoff = F.lit(cutoff_timestamp(as_of, days).strftime("%Y-%m-%d %H:%M:%S")).cast(jobs.schema["created_at"].dataType)
    is_new = F.coalesce(F.col("created_at") >= cutoff, F.lit(False))
    allowed = (
        F.col("viewed")
        & F.coalesce(F.col("primary_role_id").isin(list(allowed_roles)), F.lit(False))
        & F.col("company_id").isNotNull()
        & F.coalesce(~F.col("company_id").isin(list(denied_companies)), F.lit(False))
    )
    return viewed_job_flag(jobs, viewed).where(is_new | allowed).drop("viewed")


def skill_vocabulary(names: DataFrame, column: str = "name") -> DataFrame:
    """Distinct lower-cased names (no trimming); NULL names give no row."""
    return names.where(F.col(column).isNotNull()).select(F.lower(F.col(column)).alias("name")).distinct()


def normalize_skills(skills: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(id, normalized_name, name)`` per skill: ``normalized_name`` is the lower-cased
    name when the de-duplicated, lower-cased vocabulary holds it, else NULL. The
    vocabulary is de-duplicated first, so no skill repeats."""
    vocab = skill_vocabulary(vocabulary).select(F.col("name").alias("normalized_name"))
    joined = skills.join(vocab, F.lower(skills["name"]) == vocab["normalized_name"], "left")
    return joined.select("id", "normalized_name", "name")


def job_skill_links(jobs: DataFrame, links: DataFrame, skills: DataFrame) -> DataFrame:
    """Job-to-skill links whose job and skill both exist; repeated links stay repeated.

    Columns: ``job_id, skill_id, skill_name``.
    """
    j = jobs.select(F.col("id").alias("__job"))
    s = skills.select(F.col("id").alias("__skill"), F.col("name").alias("skill_name"))
    walked = links.select("job_id", "skill_id").join(j, F.col("job_id") == j["__job"], "inner")
    walked = walked.join(s, walked["skill_id"] == s["__skill"], "inner")
    return walked.select("job_id", "skill_id", "skill_name")


def nested_job_skills(links: DataFrame, normalized: DataFrame, alias: str) -> DataFrame:
    """Per job, ``(id, normalized_name, name)`` of each linked skill (dangling links
    dropped, repeats kept), ordered by skill id."""
    doc = normalized.select(F.col("id").alias("__skill"), F.struct("id", "normalized_name", "name").alias("__doc"))
    walked = links.join(doc, links["skill_id"] == doc["__skill"], "inner")
    return nest(walked, "job_id", alias, value=F.col("__doc"), order_by=[F.col("skill_id"), F.col("id")] if "id" in links.columns else [F.col("skill_id")])


def employer_documents(users: DataFrame, places: DataFrame, locales: DataFrame | None) -> DataFrame:
    """Every user with its home ``place`` and ``locale`` embedded as structs."""
    doc = embed(users, places, "place_id", "place")
    if locales is not None:
        return embed(doc, locales, "locale_id", "locale")
    return doc.withColumn("locale", F.lit(None).cast(T.StructType([T.StructField(f.name, f.dataType) for f in schemas.LOCALES.fields])))


def job_employer_documents(employer_jobs: DataFrame, users: DataFrame, places: DataFrame, locales: DataFrame | None) -> DataFrame:
    """Per job, the linked users (dangling links dropped, repeats kept) with place and
    locale embedded, ordered by user id."""
    docs = employer_documents(users, places, locales)
    packed = docs.select(F.col("id").alias("__user"), row_struct(docs).alias("__doc"))
    walked = employer_jobs.join(packed, employer_jobs["employer_id"] == packed["__user"], "inner")
    return nest(walked, "job_id", "employer", value=F.col("__doc"), order_by=[F.col("employer_id")])


@dataclass
class JobSources:
    """Inputs of the jobs concept; link tables an export lacks may be ``None``."""
    jobs: DataFrame
    activities: DataFrame
    companies: DataFrame
    places: DataFrame
    users: DataFrame
    offers: DataFrame
    skills: DataFrame
    roles: DataFrame | None = None
    locales: DataFrame | None = None
    employer_jobs: DataFrame | None = None
    jobs_skills: DataFrame | None = None
    jobs_optional_skills: DataFrame | None = None
    normalized_skills: DataFrame | None = None

    @classmethod
    def from_export(cls, t: SourceTables) -> "JobSources":
        return cls(jobs=t.jobs, activities=t.activities, companies=t.companies, places=t.places, users=t.users,
                   offers=t.offers, skills=t.skills, roles=t.optional("roles"), locales=t.optional("locales"),
                   employer_jobs=t.optional("employer_jobs"), jobs_skills=t.optional("jobs_skills"),
                   jobs_optional_skills=t.optional("jobs_optional_skills"),
                   normalized_skills=t.optional("normalized_skills"))


_SKILL_DOC = T.StructType([T.StructField("id", T.LongType()), T.StructField("normalized_name", T.StringType()),
                           T.StructField("name", T.StringType())])


def concept_jobs(src: JobSources, as_of: dt.date, days: int = settings.JOB_LOOKBACK_DAYS,
                 allowed_roles=settings.ALLOWED_JOB_ROLES, denied_companies=settings.DENIED_JOB_COMPANIES,
                 fan_out: bool = False) -> DataFrame:
    """New or recently viewed jobs (see ``active_jobs``) with ``company``, ``bucket`` (the
    role), ``place``, ``employer`` (an array of linked users), every job column, and
    ``required_skills`` / ``optional_skills``.

    One row per job. ``fan_out=True`` repeats each job once per recent introduction of
    one of its offers, as a join on the non-unique introductions key would.
    """
    viewed = recently_viewed_jobs(src.activities, as_of, days)
    jobs = active_jobs(src.jobs, viewed, as_of, days, allowed_roles, denied_companies)
    if fan_out:
        jobs = job_introduction_fanout(jobs, introduced_offers(src.offers, src.activities, as_of, days))
    job_cols = jobs.columns
    doc = embed(jobs, src.companies, "company_id", "company")
    if src.roles is not None:
        doc = embed(doc, src.roles, "bucket_id", "bucket")
    else:
        doc = doc.withColumn("bucket", F.lit(None).cast(T.StructType([T.StructField(f.name, f.dataType) for f in schemas.ROLES.fields])))
    doc = embed(doc, src.places, "place_id", "place")

    if src.employer_jobs is not None:
        doc = attach(doc, "id", job_employer_documents(src.employer_jobs, src.users, src.places, src.locales), "employer",
                     grouped_key="job_id")
    else:
        user_doc = employer_documents(src.users, src.places, src.locales).schema
        doc = doc.withColumn("employer", typed_null_array(T.StructType([T.StructField(f.name, f.dataType) for f in user_doc.fields])))

    vocabulary = src.normalized_skills if src.normalized_skills is not None else src.skills.sparkSession.createDataFrame([], schemas.NORMALIZED_SKILLS)
    normalized = normalize_skills(src.skills, vocabulary)
    for alias, links in (("required_skills", src.jobs_skills), ("optional_skills", src.jobs_optional_skills)):
        if links is not None:
            doc = attach(doc, "id", nested_job_skills(links, normalized, alias), alias, grouped_key="job_id")
        else:
            doc = doc.withColumn(alias, typed_null_array(_SKILL_DOC))
    return doc.select("company", "bucket", "place", "employer", *job_cols, "required_skills", "optional_skills")


def active_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs worth publishing as of the run date."""
    t = SourceTables(spark, source_dir)
    as_of = settings.as_of_date(spark)
    return active_jobs(t.jobs, recently_viewed_jobs(t.activities, as_of), as_of)


def jobs_outside_denied_companies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs whose company is set and not denied."""
    return jobs_outside_denied_companies(SourceTables(spark, source_dir).jobs)


def skill_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lower-cased skill names."""
    return skill_vocabulary(SourceTables(spark, source_dir).skills)


def concept_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The jobs concept over an export, one row per job."""
    return concept_jobs(JobSources.from_export(SourceTables(spark, source_dir)), settings.as_of_date(spark))


def concept_jobs_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The jobs concept with each job repeated once per recent introduction of one of its
    offers, as a join on the non-unique introductions key produces."""
    return concept_jobs(JobSources.from_export(SourceTables(spark, source_dir)), settings.as_of_date(spark), fan_out=True)
