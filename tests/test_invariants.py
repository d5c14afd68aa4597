"""Invariants: results independent of partitioning; plan shapes; documents of bare candidates."""

import datetime as dt

from pyspark.sql import functions as F

from marketnest.plans import activities as A
from marketnest.plans import candidates as C
from marketnest.plans import search as S
from marketnest.sources.tables import SourceTables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_candidate_concept_does_not_depend_on_partitioning(spark, sf001):
    src = C.CandidateSources.from_export(SourceTables(spark, sf001))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(C.concept_candidates(src))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        reshuffled = C.CandidateSources.from_export(SourceTables(spark, sf001))
        reshuffled.employments = reshuffled.employments.repartition(5).orderBy(F.rand(3))
        reshuffled.offers = reshuffled.offers.repartition(7)
        many = _rows(C.concept_candidates(reshuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_search_document_over_a_snapshot_adds_no_exchange(spark, sf001, tmp_path):
    concept = C.concept_candidates_job(spark, sf001)
    path = str(tmp_path / "candidates")
    concept.write.parquet(path)
    docs = S.candidate_search_document(spark.read.parquet(path), dt.date(2027, 1, 1))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_activities_concept_adds_one_exchange_only(spark, sf001):
    df = A.concept_activities(SourceTables(spark, sf001).activities, dt.date(2027, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_bare_candidate_gets_documented_defaults(spark):
    users = spark.createDataFrame(
        [(1, "Candidate", None, None, None, None, None, None, None, None, None, None, None, None, None, None)],
        "id bigint, type string, slug string, name string, email string, signup_email string, approved boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz, approved_at timestamp_ntz, "
        "rejected_at timestamp_ntz, profile_id bigint, place_id bigint, company_id bigint, locale_id bigint")
    from marketnest.sources import schemas
    def empty(schema):
        return spark.createDataFrame([], schema)

    src = C.CandidateSources(
        users=users, profiles=empty(schemas.CANDIDATE_PROFILES), places=empty(schemas.PLACES), markets=empty(schemas.MARKETS),
        employments=empty(schemas.EMPLOYMENTS), offers=empty(schemas.OFFERS), memberships=empty(schemas.AUCTION_MEMBERSHIPS),
        skill_selections=empty(schemas.CANDIDATE_SKILL_SELECTIONS), skills=empty(schemas.SKILLS))
    doc = S.candidate_search_document(C.concept_candidates(src), dt.date(2027, 1, 1), with_example_fields=True).first()
    assert doc.recent_offers_count == 0 and doc.job_type_preference == "both_equally"
    assert doc.numeric_years_of_experience is None and doc.work_summary is None and doc.education_summary is None
    assert doc.rejected is True and doc.open_to_consulting is False
    assert doc.coords is None and doc.coords_array is None
    assert doc.skills == [None] and doc.skills_list == "" and doc.top_skills == []
    assert doc.favorited_by_company_ids == [] and doc.favorited_by_employer_ids == []
    assert doc.employments is None and doc.buckets == [None] and doc.place_selections == [None]
    assert doc.last_employment is None and doc.work_auths is None and doc.resume is None
    assert tuple(doc.number_of_reports_range) == (0, 0)


def test_hot_keys_keep_whole_results(spark):
    from marketnest.plans import employers as E
    # Made-up offers: employer 1 makes a third of them.
    offers = spark.range(0, 3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).cast("bigint").alias("employer_id"))
    employers = spark.range(1, 100).select(F.col("id").alias("employer_id"))
    got = {r.employer_id: r.offer_ids for r in E.employer_offer_ids(employers, offers.repartition(7)).collect()}
    assert got[1] == list(range(0, 3000, 3))
    assert sum(len(v) for v in got.values() if v) == 3000
    events = spark.range(0, 5000).select(
        F.col("id"), F.lit("CandidateViewed").alias("type"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).cast("string").alias("target_id"),
        F.concat(F.lit('{"job_id": '), F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 10).cast("string"),
                 F.lit("}")).alias("data"),
        F.lit("2026-12-20 00:00:00").cast("timestamp_ntz").alias("created_at"))
    reach = {r.job_id: r.viewed_candidates for r in A.job_view_reach_estimate(events, dt.date(2027, 1, 1)).collect()}
    exact = {r.j: r.n for r in events.groupBy(F.get_json_object("data", "$.job_id").cast("bigint").alias("j"))
             .agg(F.countDistinct("target_id").alias("n")).collect()}
    assert reach == {k: float(v) for k, v in exact.items()}


def test_candidate_concept_can_leave_profile_fields_out(spark, sf001):
    src = C.CandidateSources.from_export(SourceTables(spark, sf001))
    doc = C.concept_candidates(src, profile_columns=["id", "headline", "remote"])
    assert [f.name for f in doc.schema["profile"].dataType.fields] == ["id", "headline", "remote"]
