"""What employers did before and after they met a candidate: views, visits, bids and introductions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest import settings
from marketnest.functions.json_fields import integer_from_text, json_integer_field, once
from marketnest.operators.filters import in_list_filter, trailing_days_filter
from marketnest.operators.timelines import running
from marketnest.plans.activities import JOB_KEY, distinct_events
from marketnest.sources.tables import SourceTables, read_table

CANDIDATE_VIEW = "CandidateViewed"
LIST_VIEW = "CandidatesListViewed"
BID = "BidOnCandidate"
VISIT_GAP_MINUTES = 30


def candidate_views(activities: DataFrame) -> DataFrame:
    """Distinct candidate-view events: ``view_id``, ``employer_id``, ``candidate_id`` and ``created_at``, the last two set."""
    views = activities.where(F.col("type") == CANDIDATE_VIEW).select("id", "owner_id", "target_id", "created_at")
    return distinct_events(views).select(
        F.col("id").alias("view_id"), F.col("owner_id").alias("employer_id"), once(integer_from_text("target_id")).alias("candidate_id"),
        "created_at").dropna(subset=["candidate_id", "created_at"])


def offer_view_attribution(offers: DataFrame, activities: DataFrame) -> DataFrame:
    """For every offer, the views of its candidate by its employer up to the offer: their number and the latest.

    Columns: ``offer_id, views, last_view_id, last_viewed_at``. Views and offers of an employer
    and candidate are put in one order of time, views first at the same moment, and the number
    and the latest view are carried forward to each offer; views and offers are never paired.
    """
    pair = ["employer_id", "candidate_id"]
    asked = offers.select(F.col("id").alias("offer_id"), *pair, "created_at")
    known = F.col("employer_id").isNotNull() & F.col("candidate_id").isNotNull() & F.col("created_at").isNotNull()
    timeline = (candidate_views(activities).where("employer_id IS NOT NULL").select(*pair, "created_at", "view_id", F.lit(None).cast("bigint").alias("offer_id"))
                .unionByName(asked.where(known).withColumn("view_id", F.lit(None).cast("bigint"))))
    is_view = F.col("view_id").isNotNull()
    # Sorting by offer_id puts views, which have none, before offers of the same moment.
    seen = running(timeline, pair, "created_at", ["offer_id"], sums={"views": is_view.cast("bigint")},
                   latest={"last": F.when(is_view, F.struct("created_at", "view_id"))})
    found = seen.where("offer_id IS NOT NULL").select(
        "offer_id", "views", F.col("last.view_id").alias("last_view_id"), F.col("last.created_at").alias("last_viewed_at"))
    unmatched = asked.where(~known).select("offer_id", F.lit(0).cast("bigint").alias("views"), F.lit(None).cast("bigint").alias("last_view_id"),
                                           F.lit(None).cast("timestamp_ntz").alias("last_viewed_at"))
    return found.unionByName(unmatched)


def job_hiring_funnel(activities: DataFrame, offers: DataFrame, as_of: dt.date, days: int = settings.ACTIVITY_LOOKBACK_DAYS) -> DataFrame:
    """Per job, list views and the distinct candidates viewed, bid on and introduced since the cut-off.

    A view names its candidate; bids and introductions name an offer, whose candidate counts.
    One row per ``job_id`` that any event names. Events are read once. Repeated (job, type,
    candidate) facts are merged before they are counted per job, so a busy job is spread over
    many tasks.
    """
    recent = in_list_filter(trailing_days_filter(activities, "created_at", as_of, days), "type", settings.JOB_EVENT_TYPES)
    keyed = recent.select("id", "type", once(json_integer_field("data", JOB_KEY)).alias("job_id"), integer_from_text("target_id").alias("target"))
    events = distinct_events(keyed.where("job_id IS NOT NULL"))
    # Only bids and introductions look an offer up. The others carry a part number that no offer
    # has, which also spreads them over the join's tasks.
    by_offer = F.col("type").isin(BID, settings.INTRODUCTION_EVENT_TYPE)
    events = events.withColumn("part", F.when(by_offer, 0).otherwise(1 + F.pmod(F.xxhash64("id"), F.lit(4096))))
    offered = offers.select(F.col("id").alias("target"), F.lit(0).cast("bigint").alias("part"), F.col("candidate_id").alias("offered"))
    facts = events.join(offered, ["target", "part"], "left").select(
        "job_id", "type", F.when(by_offer, F.col("offered")).when(F.col("type") == CANDIDATE_VIEW, F.col("target")).alias("candidate"))
    merged = facts.groupBy("job_id", "type", "candidate").agg(F.count("*").alias("events"))
    candidates = lambda kind: F.count_if((F.col("type") == kind) & F.col("candidate").isNotNull())
    return merged.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(F.col("type") == LIST_VIEW, F.col("events"))), F.lit(0)).alias("list_views"),
        candidates(CANDIDATE_VIEW).alias("candidates_viewed"), candidates(BID).alias("candidates_bid_on"),
        candidates(settings.INTRODUCTION_EVENT_TYPE).alias("candidates_introduced"))


def employer_browsing_sessions(activities: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each employer's visits: runs of list views, candidate views and bids less than ``gap_minutes`` apart.

    Columns: ``employer_id, started_at, ended_at, list_views, candidate_views, bids,
    candidates_viewed`` (distinct). Events without an employer or a time don't count.
    """
    events = in_list_filter(activities, "type", (LIST_VIEW, CANDIDATE_VIEW, BID)).where("owner_id IS NOT NULL AND created_at IS NOT NULL")
    events = distinct_events(events.select("id", "type", "owner_id", "target_id", "created_at")).select(
        "id", "type", F.col("owner_id").alias("employer_id"), integer_from_text("target_id").alias("target"), "created_at")
    after = running(events, ["employer_id"], "created_at", ["id"], latest={"before": F.col("created_at")}, include_own=False)
    begins = F.col("before").isNull() | (F.col("created_at") >= F.col("before") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    placed = running(after, ["employer_id"], "created_at", ["id"], latest={"started_at": F.when(begins, F.col("created_at"))})
    merged = placed.groupBy("employer_id", "started_at", "type", "target").agg(F.count("*").alias("n"), F.max("created_at").alias("last"))
    events_of = lambda kind: F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("n"))), F.lit(0))
    return merged.groupBy("employer_id", "started_at").agg(
        F.max("last").alias("ended_at"), events_of(LIST_VIEW).alias("list_views"), events_of(CANDIDATE_VIEW).alias("candidate_views"),
        events_of(BID).alias("bids"), F.count_if((F.col("type") == CANDIDATE_VIEW) & F.col("target").isNotNull()).alias("candidates_viewed"))


def offer_view_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and when last each offer's employer had viewed the candidate."""
    t = SourceTables(spark, source_dir)
    return offer_view_attribution(t.offers, t.activities)


def job_hiring_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates viewed, bid on and introduced per job in the last 30 days."""
    t = SourceTables(spark, source_dir)
    return job_hiring_funnel(t.activities, t.offers, settings.as_of_date(spark))


def employer_browsing_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of all employers."""
    return employer_browsing_sessions(read_table(spark, source_dir, "activities"))
