"""Candidate search documents: one projection over the candidate concept.

The document is derived column by column with built-in expressions (higher-order
functions over the nested arrays), so the job adds no shuffle and no Python to the
candidate concept's plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest import settings
from marketnest.functions import search_fields as sf
from marketnest.functions.ranges import bounds_from_range, years_from_range
from marketnest.operators.nesting import last_element
from marketnest.plans.candidates import RESUME_ADDRESS_PREFIX, CandidateSources, concept_candidates
from marketnest.session import new_run_folder
from marketnest.sinks.exports import write_bulk_files, write_json_lines
from marketnest.sources.tables import SourceTables

SEARCH_INDEX = "candidates"

# Candidate-document fields passed through unchanged (every field but ``favorites``).
PASSED_THROUGH = [
    "candidate_id", "slug", "name", "email", "signup_email", "approved", "created_at", "deleted_at", "approved_at",
    "rejected_at", "profile", "place", "market", "employments", "educations", "answers", "responses",
    "shortlistings_job_ids", "offers", "candidate_hidden_company_ids", "hidden_by_employer_ids", "memberships",
    "buckets", "place_selections", "skills",
]
# Names some producers use for two of them.
ALTERNATE_NAMES = {"roles": "buckets", "selected_places": "place_selections"}


def candidate_search_document(candidates: DataFrame, as_of: dt.date, with_example_fields: bool = False,
                              resume_address_prefix: str = RESUME_ADDRESS_PREFIX) -> DataFrame:
    """The 41-field search document of every candidate.

    ``candidates`` is the candidate concept (``plans.candidates.concept_candidates``) or a
    snapshot of it. Fields: the 25 passed-through document fields, four profile fields
    lifted to the top level (the document's own ``created_at`` wins over the profile's),
    and twelve derived fields. ``with_example_fields`` adds ``last_employment``,
    ``favorited_by_employer_ids``, ``work_auths``, ``resume`` and ``number_of_reports_range``.
    """
    for old, new in ALTERNATE_NAMES.items():
        if old in candidates.columns and new not in candidates.columns:
            candidates = candidates.withColumnRenamed(old, new)
    p = F.col("profile")
    lifted = [
        p["remote"].alias("remote"),
        p["preferred_contract_rate"].alias("preferred_contract_rate"),
        p["min_total_comp"].alias("min_total_comp"),
        p["us_dod_clearance"].alias("us_dod_clearance_display_name"),
    ]
    derived = [
        sf.recent_offers_count("offers", as_of).alias("recent_offers_count"),
        sf.job_type_preference(p["desired_job_types"], p["fulltime_contract_preference"]).alias("job_type_preference"),
        sf.id_list("favorites", "company_id").alias("favorited_by_company_ids"),
        years_from_range(p["primary_role_experience"]).alias("numeric_years_of_experience"),
        sf.work_summary(last_element("employments")).alias("work_summary"),
        sf.education_summary(last_element("educations")).alias("education_summary"),
        sf.rejected("approved").alias("rejected"),
        sf.open_to_consulting("answers").alias("open_to_consulting"),
        sf.coords(F.col("place")).alias("coords"),
        sf.coords_array(F.col("place")).alias("coords_array"),
        sf.skills_list("skills").alias("skills_list"),
        sf.top_skills("skills").alias("top_skills"),
    ]
    extra = []
    if with_example_fields:
        extra = [
            last_element("employments").alias("last_employment"),
            sf.id_list("favorites", "employer_id").alias("favorited_by_employer_ids"),
            sf.work_auths(p["work_authorizations"]).alias("work_auths"),
            sf.resume_metadata(p, resume_address_prefix).alias("resume"),
            bounds_from_range(p["number_of_reports"]).alias("number_of_reports_range"),
        ]
    return candidates.select(*[F.col(c) for c in PASSED_THROUGH], *lifted, *derived, *extra)


def search_documents_from_export(spark: SparkSession, source_dir: str, with_example_fields: bool = False) -> DataFrame:
    """Search documents over the candidate concept built from an export."""
    tables = SourceTables(spark, source_dir)
    concept = concept_candidates(CandidateSources.from_export(tables))
    return candidate_search_document(concept, settings.as_of_date(spark), with_example_fields)


def candidate_search_document_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 41-field search document of every candidate."""
    return search_documents_from_export(spark, source_dir)


def candidate_documents_json_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every search document as one JSON line; return the written lines."""
    path = write_json_lines(search_documents_from_export(spark, source_dir), new_run_folder(spark, "search-json"))
    return spark.read.text(path)


def candidate_search_bulk_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bulk-load files (action line, then document line, per candidate); return the
    written lines."""
    docs = search_documents_from_export(spark, source_dir).withColumn("id", F.col("candidate_id"))
    path = write_bulk_files(docs, new_run_folder(spark, "search-bulk"), SEARCH_INDEX, "id")
    return spark.read.text(path)


def candidate_document_refresh(spark: SparkSession, source_dir: str, output_root: str,
                               as_of: dt.date | None = None) -> dict[str, str]:
    """Nightly chain under one ``as_of``: build the candidate concept once, derive the
    search documents, and write the JSON-lines and bulk-load exports from them.

    The documents are written once as Parquet under ``output_root/documents`` and both
    exports read that table, so the concept is computed once and the exports cannot see
    different data. Returns the written paths.
    """
    as_of = settings.as_of_date(spark, as_of)
    tables = SourceTables(spark, source_dir)
    docs = candidate_search_document(concept_candidates(CandidateSources.from_export(tables)), as_of,
                                     with_example_fields=True)
    base = output_root.rstrip("/")
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    stored = spark.read.parquet(f"{base}/documents")
    json_path = write_json_lines(stored, f"{base}/json")
    bulk_path = write_bulk_files(stored.withColumn("id", F.col("candidate_id")), f"{base}/bulk", SEARCH_INDEX, "id")
    return {"documents": f"{base}/documents", "json": json_path, "bulk": bulk_path}


def candidate_document_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nightly chain into a fresh folder and return the written documents."""
    paths = candidate_document_refresh(spark, source_dir, new_run_folder(spark, "search-refresh"))
    return spark.read.parquet(paths["documents"])
