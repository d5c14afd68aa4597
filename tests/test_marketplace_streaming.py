import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketnest.plans import candidates as C
from marketnest.plans import marketplace as M
from marketnest.plans import activities as A
from marketnest.plans import reference_sql
from marketnest.sources.tables import read_table
from marketnest.streaming import activities as S
from tests.helpers import assert_same_rows


def test_fallback_resolution_matches_reference_sql(spark, sf001):
    assert_same_rows(M.market_fallback_resolution_job(spark, sf001), sf001, reference_sql("market_fallback_resolution"))


def test_fallback_resolution_long_chain_and_cycle(spark):
    # Made-up markets: a chain 1 <- 2 <- ... <- 40, a dangling fallback, and a 3-cycle.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)] + [(50, 999), (60, 61), (61, 62), (62, 60), (63, 60)]
    markets = spark.createDataFrame(rows, "id bigint, fallback_market_id bigint")
    got = {r.market_id: (r.root_market_id, r.hops) for r in M.resolve_fallback_chains(markets).collect()}
    assert got[1] == (1, 0) and got[40] == (1, 39) and got[50] == (50, 0)
    assert got[60] == (None, None) and got[63] == (None, None)


def test_curation_score_beats_majority_on_held_out_memberships(spark, sf001):
    t_users = read_table(spark, sf001, "users")
    features = M.membership_features(read_table(spark, sf001, "auction_memberships"), t_users,
                                     read_table(spark, sf001, "candidate_profiles"), read_table(spark, sf001, "offers")).cache()
    decided = features.where(F.col("status").isin("approved", "rejected"))
    split = F.col("id") % 5 != 0
    model = M.train_curation_model(features, training_filter=split)
    held = M.score_memberships(model, decided.where(~split))
    rows = held.select((F.col("status") == "approved").alias("y"), (F.col("approval_score") >= 0.5).alias("p")).collect()
    accuracy = sum(r.y == r.p for r in rows) / len(rows)
    majority = max(sum(r.y for r in rows), sum(not r.y for r in rows)) / len(rows)
    assert accuracy >= majority - 0.02
    scores = M.membership_curation_score_job(spark, sf001)
    assert scores.count() == read_table(spark, sf001, "auction_memberships").count()
    assert scores.where(F.col("approval_score").isNull()).count() == 0


def test_candidate_card_for_all_and_for_a_subset(spark, sf001):
    every = C.candidate_card_job(spark, sf001)
    n = read_table(spark, sf001, "users").where(F.col("type") == "Candidate").count()
    assert every.count() == n
    ids = every.select("candidate_id").limit(3)
    t = read_table
    some = C.candidate_card(t(spark, sf001, "users"), t(spark, sf001, "candidate_profiles"),
                            t(spark, sf001, "candidate_skill_selections"), t(spark, sf001, "skills"),
                            t(spark, sf001, "places"), candidate_ids=ids)
    assert some.count() == 3
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, every.join(ids, "candidate_id", "left_semi").collect()))


def test_curation_history_ends_before_the_membership(spark, sf001):
    # Made-up candidates: one half was approved before and is approved again, the other half never.
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = [(i * 10 + k, i, "approved" if i % 2 else "rejected", day(k * 10), day(k * 10 + 1)) for i in range(1, 61) for k in range(4)]
    kinds = read_table(spark, sf001, "auction_memberships").schema
    names = ("id", "candidate_id", "status", "created_at", "responded_at")
    table = lambda rows: spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in kinds) for r in rows], kinds)
    others = [read_table(spark, sf001, t).limit(0) for t in ("users", "candidate_profiles", "offers")]
    features = M.membership_features(table(rows), *others)
    own = {r.id: r for r in features.collect()}
    assert (own[12].f_earlier_memberships, own[12].f_earlier_approvals) == (2, 2) and own[22].f_earlier_approvals == 0
    model = M.train_curation_model(features, F.col("candidate_id") <= 40)
    held = M.score_memberships(model, features.where("candidate_id > 40")).collect()
    assert sum((r.approval_score >= 0.5) == (r.status == "approved") for r in held) / len(held) > 0.8
    changed = M.membership_features(table([(*r[:2], "rejected", *r[3:]) if r[0] % 10 == 3 else r for r in rows]), *others)
    assert all(own[r.id][4:] == r[4:] for r in changed.collect())


def test_stream_restart_neither_loses_nor_repeats(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    raw = read_table(spark, odd, "activities")
    first = raw.where(F.col("id") % 2 == 0)
    # The second delivery repeats some ids of the first and brings the rest, late rows included.
    second = raw.where((F.col("id") % 2 == 1) | (F.col("id") % 7 == 0))
    as_of = dt.date(2027, 1, 1)
    first.repartition(3).write.mode("append").parquet(landing)
    q = S.start_parquet_sink(S.concept_activities_stream(S.activity_stream(spark, landing, 1), as_of), out, ckpt)
    q.awaitTermination()
    second.repartition(4).write.mode("append").parquet(landing)
    q = S.start_parquet_sink(S.concept_activities_stream(S.activity_stream(spark, landing, 1), as_of), out, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(out)
    want = A.concept_activities(raw, as_of)
    assert got.count() == want.count() == got.select("id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
