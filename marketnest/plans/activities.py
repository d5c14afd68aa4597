"""Activity-event jobs: the activities concept and the job-view and introduction facts
that the jobs concept is built from.

Activity rows are the largest input. Every job here filters on bare columns first (time
cut-off and event type reach the Parquet scan), parses the JSON payload only for the
surviving rows, and removes repeated arrivals with one aggregate on ``id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest import settings
from marketnest.functions.json_fields import (
    integer_from_text,
    is_json_object,
    json_integer_field,
    json_text_field,
    once,
    row_to_payload,
)
from marketnest.operators.filters import in_list_filter, json_key_filter, trailing_days_filter
from marketnest.session import new_run_folder
from marketnest.sinks.snapshots import read_snapshot, write_snapshot
from marketnest.sources.tables import SourceTables, read_table

JOB_KEY = "job_id"


def distinct_events(activities: DataFrame) -> DataFrame:
    """One row per activity id. Repeated arrivals of an id are identical copies."""
    return activities.dropDuplicates(["id"])


def concept_activities(activities: DataFrame, as_of: dt.date, days: int = settings.ACTIVITY_LOOKBACK_DAYS,
                       event_types=settings.JOB_EVENT_TYPES) -> DataFrame:
    """Recent job-related events with ``job_id`` promoted from the JSON data.

    Keeps events from midnight ``days`` before ``as_of`` onward (no upper bound), of an
    exact allowed type, whose data is a JSON object with a top-level ``job_id`` key (even
    a JSON-null one). ``job_id`` is the key's last value as text. One row per id.
    """
    recent = in_list_filter(trailing_days_filter(activities, "created_at", as_of, days), "type", event_types)
    keyed = json_key_filter(recent, "data", JOB_KEY)
    return distinct_events(keyed).withColumn(JOB_KEY, json_text_field("data", JOB_KEY))


def typed_event_keys(activities: DataFrame) -> DataFrame:
    """Per distinct activity: type, integer ``job_id`` from the data, integer ``offer_id``
    from ``target_id``. Quoted and bare numbers agree; unreadable values give NULL.

    The keys are extracted before repeated arrivals are removed, so the de-duplication
    shuffles four narrow columns instead of the JSON text.
    """
    keyed = activities.select(
        "id",
        "type",
        json_integer_field("data", JOB_KEY).alias("job_id"),
        integer_from_text("target_id").alias("offer_id"),
    )
    return distinct_events(keyed)


def recently_viewed_jobs(activities: DataFrame, as_of: dt.date, days: int = settings.JOB_LOOKBACK_DAYS,
                         view_types=settings.VIEW_EVENT_TYPES) -> DataFrame:
    """Distinct integer job ids of candidate-view events since the cut-off.

    ``distinct`` runs as a map-side partial aggregate, so a hot job costs one row per task.
    """
    views = in_list_filter(trailing_days_filter(activities, "created_at", as_of, days), "type", view_types)
    return (
        views.select(once(json_integer_field("data", JOB_KEY)).alias("job_id"))
        .where(F.col("job_id").isNotNull())
        .distinct()
    )


def viewed_job_flag(jobs: DataFrame, viewed: DataFrame, flag: str = "viewed") -> DataFrame:
    """Every job with a never-null flag telling whether its id is among ``viewed.job_id``.

    A left join rather than a semi-join, because the flag is later used inside an OR.
    """
    marks = viewed.select(F.col("job_id").alias("__viewed_job"))
    return (
        jobs.join(marks, jobs["id"] == marks["__viewed_job"], "left")
        .withColumn(flag, F.col("__viewed_job").isNotNull())
        .drop("__viewed_job")
    )


def introduced_offers(offers: DataFrame, activities: DataFrame, as_of: dt.date,
                      days: int = settings.JOB_LOOKBACK_DAYS) -> DataFrame:
    """Pairs of recent offers and the recent introduction events that target them.

    Each side has its own cut-off; an event needs a top-level ``job_id`` key and targets
    the offer whose id equals its trimmed integer ``target_id``. Output: ``offer_id``,
    ``activity_id`` and the offer's ``job_id``, one row per distinct pair.
    """
    events = trailing_days_filter(activities, "created_at", as_of, days).where(
        F.col("type") == F.lit(settings.INTRODUCTION_EVENT_TYPE))
    events = json_key_filter(events.select("id", "target_id", "data"), "data", JOB_KEY)
    events = distinct_events(events.select("id", "target_id")).select(
        F.col("id").alias("activity_id"), integer_from_text("target_id").alias("__target"))
    recent = trailing_days_filter(offers, "created_at", as_of, days).select(
        F.col("id").alias("offer_id"), "job_id")
    pairs = recent.join(events.where(F.col("__target").isNotNull()), recent["offer_id"] == events["__target"], "inner")
    return pairs.select("offer_id", "activity_id", "job_id")


def job_introduction_fanout(jobs: DataFrame, introductions: DataFrame) -> DataFrame:
    """Each job repeated once per introduction of one of its offers, or once with none.

    Introductions are counted per job first and each job row is then repeated by a
    generator, which equals a left join on the non-unique key without shuffling the
    pairs against the jobs.
    """
    counts = introductions.where(F.col("job_id").isNotNull()).groupBy(
        F.col("job_id").alias("__job")).agg(F.count(F.lit(1)).alias("__n"))
    joined = jobs.join(counts, jobs["id"] == counts["__job"], "left")
    repeats = F.greatest(F.lit(1), F.coalesce(F.col("__n"), F.lit(0)))
    return (
        joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), repeats.cast("int"))))
        .drop("__job", "__n", "__copy")
    )


def job_view_reach_estimate(activities: DataFrame, as_of: dt.date, days: int = settings.ACTIVITY_LOOKBACK_DAYS,
                            method: str = "exact", relative_error: float = 0.01) -> DataFrame:
    """Per job, the number of distinct candidates viewed for it since the cut-off.

    ``method='exact'`` (default) counts in two stages: distinct ``(job, candidate)`` pairs
    are shuffled on both columns, then counted per job with map-side partial counts, so
    a hot job is spread over many tasks and the result is exact. ``method='sketch'``
    merges one HyperLogLog++ sketch per job instead (``relative_error`` 0.01 keeps every
    job within about 3%), which only pays off when single jobs reach millions of
    distinct candidates.
    """
    views = trailing_days_filter(activities, "created_at", as_of, days).where(F.col("type") == F.lit("CandidateViewed"))
    keyed = views.select(
        once(json_integer_field("data", JOB_KEY)).alias("job_id"),
        integer_from_text("target_id").alias("candidate_id"),
    ).where(F.col("job_id").isNotNull() & F.col("candidate_id").isNotNull())
    if method == "sketch":
        return keyed.groupBy("job_id").agg(
            F.approx_count_distinct("candidate_id", relative_error).cast("double").alias("viewed_candidates"))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    pairs = keyed.dropDuplicates(["job_id", "candidate_id"])
    return pairs.groupBy("job_id").agg(F.count(F.lit(1)).cast("double").alias("viewed_candidates"))


def split_raw_activities(activities: DataFrame) -> DataFrame:
    """Distinct raw rows with an ``ingest_status``: ``clean`` when the data is a JSON object,
    ``quarantine`` otherwise (NULL or not an object)."""
    status = F.when(is_json_object("data"), F.lit("clean")).otherwise(F.lit("quarantine"))
    return distinct_events(activities).withColumn("ingest_status", status)


def activity_payloads(concept: DataFrame) -> DataFrame:
    """Each activities-concept row as one JSON payload (nulls kept, microsecond times)."""
    return concept.select("id", row_to_payload(*concept.columns).alias("payload"))


# ---------------------------------------------------------------- jobs over a source export

def concept_activities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the activities concept, publish it as a Parquet snapshot, return the snapshot."""
    as_of = settings.as_of_date(spark)
    concept = concept_activities(read_table(spark, source_dir, "activities"), as_of)
    root = new_run_folder(spark, "catalog")
    write_snapshot(concept, root, "activities")
    return read_snapshot(spark, root, "activities")


def trailing_days_activities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activities from midnight 30 days before the run date onward; repeats kept."""
    return trailing_days_filter(read_table(spark, source_dir, "activities"), "created_at",
                                settings.as_of_date(spark), settings.ACTIVITY_LOOKBACK_DAYS)


def activity_type_allow_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activities of an exact job-related event type; repeats kept."""
    return in_list_filter(read_table(spark, source_dir, "activities"), "type", settings.JOB_EVENT_TYPES)


def activities_with_job_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activities whose JSON data has a top-level job_id key; repeats kept."""
    return json_key_filter(read_table(spark, source_dir, "activities"), "data", JOB_KEY)


def typed_event_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer job and offer keys of every distinct activity."""
    return typed_event_keys(read_table(spark, source_dir, "activities"))


def recently_viewed_jobs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct job ids with candidate-view events in the last 20 days."""
    return recently_viewed_jobs(read_table(spark, source_dir, "activities"), settings.as_of_date(spark))


def viewed_job_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job, flagged when it was viewed in the last 20 days."""
    t = SourceTables(spark, source_dir)
    return viewed_job_flag(t.jobs, recently_viewed_jobs(t.activities, settings.as_of_date(spark)))


def introduced_offers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent offers paired with the recent introduction events that target them."""
    t = SourceTables(spark, source_dir)
    return introduced_offers(t.offers, t.activities, settings.as_of_date(spark))


def job_introduction_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job, repeated once per recent introduction of one of its offers (at least once)."""
    t = SourceTables(spark, source_dir)
    return job_introduction_fanout(t.jobs, introduced_offers(t.offers, t.activities, settings.as_of_date(spark)))


def job_view_reach_estimate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct candidates viewed per job in the last 30 days."""
    return job_view_reach_estimate(read_table(spark, source_dir, "activities"), settings.as_of_date(spark))


def activity_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activities concept as one JSON payload per event."""
    concept = concept_activities(read_table(spark, source_dir, "activities"), settings.as_of_date(spark))
    return activity_payloads(concept)


def activities_raw_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw activities once each, in one pass: rows whose data is a JSON object go to
    ``<run>/ingest_status=clean``, the rest to ``<run>/ingest_status=quarantine``."""
    out = new_run_folder(spark, "activities-ingest")
    split = split_raw_activities(read_table(spark, source_dir, "activities"))
    split.write.mode("overwrite").partitionBy("ingest_status").parquet(out)
    # Reading the folder with the known schema works even when one side is empty; the
    # status filter prunes the other partition folder.
    stored = spark.read.schema(split.schema).parquet(out)
    return stored.where(F.col("ingest_status") == "clean").drop("ingest_status")


def published_concept_readback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the activities concept, then read the published folder back (not the source)
    with only the columns a downstream user needs."""
    as_of = settings.as_of_date(spark)
    root = new_run_folder(spark, "catalog")
    write_snapshot(concept_activities(read_table(spark, source_dir, "activities"), as_of), root, "activities")
    return read_snapshot(spark, root, "activities", ["id", "type", "job_id", "created_at"]).where(
        F.col("job_id").isNotNull())


def snapshot_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the activities concept twice to one folder, first as of 17 days earlier;
    only the second run's rows remain."""
    as_of = settings.as_of_date(spark)
    activities = read_table(spark, source_dir, "activities")
    root = new_run_folder(spark, "catalog")
    write_snapshot(concept_activities(activities, as_of - dt.timedelta(days=17)), root, "activities")
    write_snapshot(concept_activities(activities, as_of), root, "activities")
    return read_snapshot(spark, root, "activities")
