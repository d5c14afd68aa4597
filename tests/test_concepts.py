import pytest
from pyspark.sql import functions as F

from marketnest.plans import candidates as C
from marketnest.plans import employers as E
from marketnest.plans import jobs as J
from marketnest.plans import offers as O
from marketnest.plans import reference_sql
from marketnest.sources.tables import read_table
from tests.helpers import assert_same_rows

JOBS = {
    "jobs_outside_denied_companies": J.jobs_outside_denied_companies_job,
    "active_jobs": J.active_jobs_job,
    "skill_vocabulary": J.skill_vocabulary_job,
    "employers_with_company": E.employers_with_company_job,
    "employer_offer_ids": E.employer_offer_ids_job,
    "concept_offers": O.concept_offers_job,
}


@pytest.mark.parametrize("name", ["active_jobs", "concept_offers", "employer_offer_ids"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))


def test_candidate_concept_has_one_row_per_candidate(spark, sf001):
    doc = C.concept_candidates_job(spark, sf001)
    users = read_table(spark, sf001, "users")
    n = users.where(F.col("type") == "Candidate").count()
    assert doc.count() == n
    assert doc.select("candidate_id").distinct().count() == n
    assert len(doc.columns) == 26


def test_candidate_concept_arrays_explode_back_to_children(spark, sf001):
    doc = C.concept_candidates_job(spark, sf001)
    users = read_table(spark, sf001, "users").where(F.col("type") == "Candidate").select("id")
    emp = read_table(spark, sf001, "employments")
    expected = emp.join(users, emp["user_id"] == users["id"], "left_semi").count()
    assert doc.select(F.explode("employments")).count() == expected
    offers = read_table(spark, sf001, "offers")
    expected = offers.join(users, offers["candidate_id"] == users["id"], "left_semi").count()
    assert doc.select(F.explode("offers")).count() == expected


def test_employer_concept_one_row_per_employer_with_company(spark, sf001):
    doc = E.concept_employers_job(spark, sf001)
    expected = E.employers_with_company_job(spark, sf001).count()
    assert doc.count() == expected == doc.select("employer_id").distinct().count()
    assert doc.where(F.size("places") != 1).count() == 0


def test_jobs_concept_matches_active_jobs(spark, sf001):
    doc = J.concept_jobs_job(spark, sf001)
    active = J.active_jobs_job(spark, sf001)
    assert doc.count() == active.count()
    assert set(doc.columns[:4]) == {"company", "bucket", "place", "employer"}


def test_payload_ingest_round_trip(spark, sf001):
    parsed = O.concept_payload_ingest_job(spark, sf001)
    flat = O.concept_offers_job(spark, sf001)
    assert parsed.count() == flat.count()
    assert "company" in parsed.columns and "membership" in parsed.columns
    got = {(r.offer_id, r.company.name) for r in parsed.select("offer_id", "company").collect()}
    want = {(r.offer_id, r.company_name) for r in flat.select("offer_id", "company_name").collect()}
    assert got == want


def test_jobs_concept_fanout_repeats_per_introduction(spark, sf001):
    from marketnest.plans import activities as A
    plain = J.concept_jobs_job(spark, sf001)
    fanned = J.concept_jobs_fanout_job(spark, sf001)
    intro = A.introduced_offers_job(spark, sf001).where(F.col("job_id").isNotNull()).groupBy("job_id").count()
    kept = plain.select("id")
    extra = intro.join(kept, intro["job_id"] == kept["id"], "left_semi").select(F.sum(F.col("count") - 1)).first()[0] or 0
    assert fanned.count() == plain.count() + extra
    assert fanned.select("id").distinct().count() == plain.count()


def test_known_schema_payload_round_trip_is_exact(spark, sf001):
    from marketnest.sources.payloads import parse_known
    from marketnest.sources.tables import SourceTables
    t = SourceTables(spark, sf001)
    nested = O.concept_offers_nested(t.offers, t.companies, t.auction_memberships)
    parsed = parse_known(O.offer_payloads(t.offers, t.companies, t.auction_memberships), nested.schema)
    assert parsed.schema.simpleString() == nested.schema.simpleString()
    assert parsed.exceptAll(nested).count() == 0 and nested.exceptAll(parsed).count() == 0
