import pytest

from marketnest.plans import candidates as C
from marketnest.plans import reference_sql
from tests.helpers import assert_same_rows

JOBS = {
    "candidate_users": C.candidate_users_job,
    "candidate_point_lookup": C.candidate_point_lookup_job,
    "candidate_profile_flat": C.candidate_profile_flat_job,
    "place_market_join": C.place_market_join_job,
    "enrich_users_with_place": C.enrich_users_with_place_job,
    "geo_point": C.geo_point_job,
    "latest_employment": C.latest_employment_job,
    "work_summary": C.work_summary_job,
    "hoist_profile_fields": C.hoist_profile_fields_job,
    "recent_offers_count": C.recent_offers_count_job,
    "job_type_preference": C.job_type_preference_job,
    "numeric_years_of_experience": C.numeric_years_of_experience_job,
    "number_of_reports_range": C.number_of_reports_range_job,
    "work_auths": C.work_auths_job,
    "resume_metadata": C.resume_metadata_job,
    "rejected_flag": C.rejected_flag_job,
    "index_metadata": C.index_metadata_job,
    "candidate_skills_ordered": C.candidate_skills_ordered_job,
    "candidate_skill_pairs": C.candidate_skill_pairs_job,
    "top_skills": C.top_skills_job,
    "skills_list": C.skills_list_job,
    "place_candidate_counts": C.place_candidate_counts_job,
}


@pytest.mark.parametrize("name", ["latest_employment", "candidate_skills_ordered", "job_type_preference", "place_market_join"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))
