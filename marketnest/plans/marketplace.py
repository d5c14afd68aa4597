"""Marketplace reports: market fallback chains and membership curation scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketnest.session import shared_work_root
from marketnest.sources.tables import SourceTables


def resolve_fallback_chains(markets: DataFrame, key: str = "id", parent: str = "fallback_market_id") -> DataFrame:
    """For every market, the last market of its fallback chain and the number of steps.

    A chain ends at a market whose fallback is NULL or names no existing market; that
    market is the root (``hops`` 0 for a root itself). When a chain runs into a cycle,
    ``root_market_id`` and ``hops`` are NULL.

    Resolved by pointer jumping: every round replaces each market's pointer with its
    pointer's pointer and adds up the steps, so ``ceil(log2(n)) + 1`` rounds of one
    equi-join each resolve chains of any length, with no per-row loop and no driver-side
    walk. Each round is saved to the shared work folder, so it is one join whatever came before.
    """
    spark = markets.sparkSession
    edges = markets.select(F.col(key).alias("market_id"), F.col(parent).alias("__parent"))
    ids = markets.select(F.col(key).alias("__known"))
    step = edges.join(ids, edges["__parent"] == ids["__known"], "left").select(
        "market_id", F.when(F.col("__known").isNotNull(), F.col("__parent")).alias("next"))
    roots = step.where(F.col("next").isNull()).select(F.col("market_id").alias("__root"))

    state = step.select(
        "market_id",
        F.coalesce(F.col("next"), F.col("market_id")).alias("ptr"),
        F.when(F.col("next").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
    )
    shared_work_root(spark)
    for _ in range(math.ceil(math.log2(markets.count() + 2)) + 1):
        state = state.checkpoint()
        other = state.select(F.col("market_id").alias("__m"), F.col("ptr").alias("__ptr"), F.col("hops").alias("__hops"))
        state = state.join(other, state["ptr"] == other["__m"], "left").select(
            "market_id", F.coalesce(F.col("__ptr"), F.col("ptr")).alias("ptr"),
            (F.col("hops") + F.coalesce(F.col("__hops"), F.lit(0))).alias("hops"))
    resolved = state.join(roots, state["ptr"] == roots["__root"], "left")
    return resolved.select(
        "market_id",
        F.col("__root").alias("root_market_id"),
        F.when(F.col("__root").isNotNull(), F.col("hops")).alias("hops"),
    )


def membership_features(memberships: DataFrame, users: DataFrame, profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Numeric approval features per auction membership, as known when it was created.

    From the candidate: account age; from the profile: years of experience, remote preference,
    relocation, resume on file; from the membership: preferred, uncurated; from the candidate's
    history before that moment: memberships, approvals (by response time) and offers.
    """
    from marketnest.functions.ranges import years_from_range

    def moments(rows: DataFrame, time: str, kind: str) -> DataFrame:
        return rows.select("candidate_id", F.unix_micros(F.col(time).cast("timestamp")).alias("at"),
                           F.lit(kind).alias("kind"), (F.col("id") if kind == "membership" else F.lit(None).cast("long")).alias("id"))

    approved = memberships.where("status = 'approved' AND responded_at IS NOT NULL")
    events = (moments(memberships, "created_at", "membership").union(moments(approved, "responded_at", "approval"))
              .union(moments(offers, "created_at", "offer")).where("candidate_id IS NOT NULL AND at IS NOT NULL"))
    before = Window.partitionBy("candidate_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    history = events.select("id", "kind", *(
        F.coalesce(F.sum((F.col("kind") == kind).cast("double")).over(before), F.lit(0.0)).alias(f"__{kind}s")
        for kind in ("membership", "approval", "offer"))).where("kind = 'membership'").drop("kind").withColumnRenamed("id", "__own")
    u = users.select(F.col("id").alias("__user"), F.col("created_at").alias("user_created_at"), "profile_id")
    p = profiles.select(F.col("id").alias("__profile"), "primary_role_experience", "remote", "would_relocate",
                        "resume_file_name")
    m = memberships.join(u, memberships["candidate_id"] == u["__user"], "left")
    m = m.join(p, m["profile_id"] == p["__profile"], "left")
    m = m.join(history, m["id"] == history["__own"], "left")
    return m.select(
        "id", "candidate_id", "status", "ml_confidence_score",
        F.coalesce(F.datediff(F.col("created_at"), F.col("user_created_at")).cast("double"), F.lit(0.0)).alias("f_account_days"),
        F.coalesce(years_from_range(F.col("primary_role_experience")).cast("double"), F.lit(0.0)).alias("f_years"),
        F.coalesce(F.col("remote").isin("yes", "only").cast("double"), F.lit(0.0)).alias("f_remote"),
        F.coalesce(F.col("would_relocate").cast("double"), F.lit(0.0)).alias("f_relocate"),
        F.col("resume_file_name").isNotNull().cast("double").alias("f_resume"),
        F.col("__profile").isNotNull().cast("double").alias("f_has_profile"),
        F.coalesce(F.col("preferred").cast("double"), F.lit(0.0)).alias("f_preferred"),
        F.coalesce(F.col("uncurated").cast("double"), F.lit(0.0)).alias("f_uncurated"),
        F.coalesce("__memberships", F.lit(0.0)).alias("f_earlier_memberships"),
        F.coalesce("__approvals", F.lit(0.0)).alias("f_earlier_approvals"),
        F.coalesce("__offers", F.lit(0.0)).alias("f_earlier_offers"),
    )


FEATURES = ["f_account_days", "f_years", "f_remote", "f_relocate", "f_resume", "f_has_profile", "f_preferred",
            "f_uncurated", "f_earlier_memberships", "f_earlier_approvals", "f_earlier_offers"]
DECIDED = ("approved", "rejected")


def train_curation_model(features: DataFrame, training_filter=None):
    """Fit a logistic regression of ``approved`` vs ``rejected`` on decided memberships."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    decided = features.where(F.col("status").isin(*DECIDED)).withColumn("label", (F.col("status") == "approved").cast("double"))
    if training_filter is not None:
        decided = decided.where(training_filter)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(decided)


def score_memberships(model, features: DataFrame) -> DataFrame:
    """``(membership_id, candidate_id, status, ml_confidence_score, approval_score)`` for
    every membership, the score being the model's probability of approval."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        F.col("id").alias("membership_id"), "candidate_id", "status", "ml_confidence_score",
        vector_to_array(F.col("probability"))[1].alias("approval_score"),
    )


def membership_curation_score(memberships: DataFrame, users: DataFrame, profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Fit the curation model on decided memberships and score every membership.

    The fit persists its own training rows for its iterations and releases them after, so
    nothing stays cached in the session once the scores are returned.
    """
    features = membership_features(memberships, users, profiles, offers)
    return score_memberships(train_curation_model(features), features)


def market_fallback_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each market's final fallback market and the steps to it."""
    return resolve_fallback_chains(SourceTables(spark, source_dir).markets)


def membership_curation_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """An approval score for every auction membership."""
    t = SourceTables(spark, source_dir)
    return membership_curation_score(t.auction_memberships, t.users, t.candidate_profiles, t.offers)
