"""The catalog: concepts by name, and the publishing run that writes all of them.

A concept is a name bound to a builder over the source export. ``load_concept`` returns
a concept's rows (and can register them as a temporary view for SQL users);
``publish_concepts`` builds and writes each concept in turn under one ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest import settings
from marketnest.plans.activities import concept_activities
from marketnest.plans.candidates import CandidateSources, concept_candidates
from marketnest.plans.employers import EmployerSources, concept_employers
from marketnest.plans.jobs import JobSources, concept_jobs
from marketnest.plans.offers import concept_offers
from marketnest.session import new_run_folder
from marketnest.sinks.snapshots import read_snapshot, write_snapshot
from marketnest.sources.tables import SourceTables

ConceptBuilder = Callable[[SourceTables, dt.date], DataFrame]

CONCEPTS: dict[str, ConceptBuilder] = {
    "activities": lambda t, as_of: concept_activities(t.activities, as_of),
    "offers": lambda t, as_of: concept_offers(t.offers, t.companies, t.auction_memberships),
    "employers": lambda t, as_of: concept_employers(EmployerSources.from_export(t)),
    "jobs": lambda t, as_of: concept_jobs(JobSources.from_export(t), as_of),
    "candidates": lambda t, as_of: concept_candidates(CandidateSources.from_export(t)),
}

# Publishing order: the reference tables of later concepts are published first.
PUBLISH_ORDER = ("activities", "offers", "employers", "jobs", "candidates")


def load_concept(spark: SparkSession, name: str, source_dir: str, as_of: str | dt.date | None = None,
                 view: str | None = None) -> DataFrame:
    """A concept's rows by name; with ``view``, also registered as a temporary view."""
    try:
        builder = CONCEPTS[name]
    except KeyError:
        raise KeyError(f"unknown concept {name!r}; known: {sorted(CONCEPTS)}") from None
    df = builder(SourceTables(spark, source_dir), settings.as_of_date(spark, as_of))
    if view:
        df.createOrReplaceTempView(view)
    return df


def publish_concepts(spark: SparkSession, source_dir: str, catalog_root: str, as_of: str | dt.date | None = None,
                     names: Sequence[str] = PUBLISH_ORDER, activities_by_date: bool = False) -> dict[str, str]:
    """Build and write each named concept to ``<catalog_root>/<name>``, in order, all under
    one ``as_of``. The first failure stops the run; a rerun rewrites every concept.

    ``activities_by_date`` adds ``event_date`` (the event's creation date) to the activities
    snapshot and lays it out in one folder per date, so readers of a few days skip the rest.
    """
    run_date = settings.as_of_date(spark, as_of)
    tables = SourceTables(spark, source_dir)
    written = {}
    for name in names:
        concept = CONCEPTS[name](tables, run_date)
        partitions: tuple[str, ...] = ()
        if name == "activities" and activities_by_date:
            concept = concept.withColumn("event_date", F.to_date("created_at"))
            partitions = ("event_date",)
        written[name] = write_snapshot(concept, catalog_root, name, partitions)
    return written


def published_row_counts(spark: SparkSession, catalog_root: str, names: Sequence[str] = PUBLISH_ORDER) -> DataFrame:
    """``(concept, rows)`` of each published snapshot, read back from the catalog."""
    parts = [read_snapshot(spark, catalog_root, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("concept"), "rows") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_concepts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all five concepts to a fresh catalog folder; return their row counts."""
    root = new_run_folder(spark, "catalog")
    publish_concepts(spark, source_dir, root)
    return published_row_counts(spark, root)


def load_concept_by_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The offers concept looked up by name and queried through its SQL view."""
    load_concept(spark, "offers", source_dir, view="offers_concept")
    return spark.sql("SELECT * FROM offers_concept")
