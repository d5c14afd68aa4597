import pytest

from marketnest.plans import candidates as C
from marketnest.plans import employers as E
from marketnest.plans import jobs as J
from marketnest.plans import publish as P
from marketnest.plans import search as S
from marketnest.plans import reference_sql
from tests.helpers import assert_same_rows

JOBS = {
    "candidate_profile_embed": C.candidate_profile_embed_job,
    "candidate_offers_and_employments": C.candidate_offers_and_employments_job,
    "candidate_memberships_nested": C.candidate_memberships_nested_job,
    "concept_employers": E.concept_employers_job,
    "concept_candidates": C.concept_candidates_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))


MORE = {
    "concept_jobs": J.concept_jobs_job,
    "candidate_card": C.candidate_card_job,
    "candidate_search_document": S.candidate_search_document_job,
}


CATALOG = {
    "load_concept_by_name": P.load_concept_by_name_job,
    "concept_jobs_fanout": J.concept_jobs_fanout_job,
    "publish_concepts": P.publish_concepts_job,
}


def test_refresh_documents_match_reference_sql(spark, sf001):
    from marketnest.plans import search
    assert_same_rows(search.candidate_document_refresh_job(spark, sf001), sf001, reference_sql("candidate_document_refresh"))
