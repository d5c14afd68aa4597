"""What was known about a candidate when an auction membership was created, for training without looking ahead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketnest.operators.timelines import HOUR, running
from marketnest.plans.employer_actions import candidate_views
from marketnest.sources.tables import SourceTables

DECISIONS = ("approved", "rejected")
OFFER_DAYS, VIEW_DAYS = 90, 30


def membership_training_features(memberships: DataFrame, offers: DataFrame, activities: DataFrame, employments: DataFrame,
                                 skill_selections: DataFrame) -> DataFrame:
    """One row per membership: its candidate's history strictly before it was created, and the decision on it.

    Columns: ``membership_id, candidate_id, earlier_memberships, earlier_approvals`` (of others, by
    response time), ``offers, offers_90_days, views_30_days, employments, skills`` (distinct) and
    ``decision``, NULL while there is none. A membership without a candidate or a time has no history.

    All facts about a candidate and the moments to look back from are put on one timeline, and
    running totals are read at those moments: at the membership's start, and 90 and 30 days
    before it for the counts of recent days. So no membership is paired with single facts.
    """
    def facts(kind: str, rows: DataFrame, candidate: str = "candidate_id", at: str = "created_at") -> DataFrame:
        return rows.select(F.col(candidate).alias("candidate_id"), F.col(at).alias("at"), F.lit(kind).alias("kind"),
                           F.lit(None).cast("bigint").alias("membership_id"), F.lit(None).cast("int").alias("days_back"))

    chosen = skill_selections.where("skill_id IS NOT NULL").groupBy("candidate_id", "skill_id").agg(F.min("created_at").alias("created_at"))
    known = {"memberships": facts("memberships", memberships),
             "approvals": facts("approvals", memberships.where("status = 'approved'"), at="responded_at"),
             "offers": facts("offers", offers), "views": facts("views", candidate_views(activities)),
             "employments": facts("employments", employments, "user_id"), "skills": facts("skills", chosen)}
    back = F.explode(F.array(*map(F.lit, (0, OFFER_DAYS, VIEW_DAYS))))
    moments = memberships.select("candidate_id", "created_at", F.col("id").alias("membership_id"), back.alias("days_back")).select(
        "candidate_id", (F.col("created_at") - F.make_dt_interval("days_back")).alias("at"), F.lit(None).cast("string").alias("kind"),
        "membership_id", "days_back")
    timeline = reduce(DataFrame.unionByName, known.values(), moments).where("candidate_id IS NOT NULL AND at IS NOT NULL")
    # Moments have no kind, which sorts them before facts of the same time: those don't count yet.
    totals = running(timeline, ["candidate_id"], "at", ["kind"], sums={f"n_{kind}": (F.col("kind") == kind).cast("bigint") for kind in known},
                     period_seconds=24 * HOUR)

    def total(kind: str, days_back: int = 0) -> Column:
        return F.max(F.when(F.col("days_back") == days_back, F.col(f"n_{kind}")))

    history = totals.where("membership_id IS NOT NULL").groupBy("membership_id").agg(
        total("memberships").alias("earlier_memberships"), total("approvals").alias("approvals"), total("offers").alias("offers"),
        (total("offers") - total("offers", OFFER_DAYS)).alias("offers_90_days"), (total("views") - total("views", VIEW_DAYS)).alias("views_30_days"),
        total("employments").alias("employments"), total("skills").alias("skills"))
    own_approval = F.coalesce(((F.col("status") == "approved") & (F.col("responded_at") < F.col("created_at"))).cast("bigint"), F.lit(0))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return memberships.withColumnRenamed("id", "membership_id").join(history, "membership_id", "left").select(
        "membership_id", "candidate_id", count("earlier_memberships"),
        F.coalesce(F.col("approvals") - own_approval, F.lit(0)).alias("earlier_approvals"),
        *map(count, ("offers", "offers_90_days", "views_30_days", "employments", "skills")),
        F.when(F.col("status").isin(*DECISIONS), F.col("status")).alias("decision"))


def membership_training_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training features of all auction memberships."""
    t = SourceTables(spark, source_dir)
    return membership_training_features(t.auction_memberships, t.offers, t.activities, t.employments, t.candidate_skill_selections)
