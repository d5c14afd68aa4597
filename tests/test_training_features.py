import datetime as dt
import os

import pytest

from marketnest.plans import reference_sql
from marketnest.plans.training_features import membership_training_features, membership_training_features_job
from tests.conftest import data_root
from tests.helpers import assert_same_rows

START = dt.datetime(2026, 12, 1)


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, export):
    root = os.path.join(data_root(), export)
    assert_same_rows(membership_training_features_job(spark, root), root, reference_sql("membership_training_features"))


def test_only_earlier_facts_count(spark):
    """Made-up history around one moment: facts of the same moment don't count, those just 90 and 30 days old do."""
    day = lambda n, seconds=0: START + dt.timedelta(days=n, seconds=seconds)
    memberships = spark.createDataFrame(
        [(1, 7, "approved", day(0), day(-1)), (2, 7, "approved", day(-5), day(0, -1)), (3, 7, "pending", day(0), day(-9)), (4, None, "rejected", day(0), None)],
        "id bigint, candidate_id bigint, status string, created_at timestamp_ntz, responded_at timestamp_ntz")
    offers = spark.createDataFrame([(7, day(-90)), (7, day(-90, -1)), (7, day(0)), (7, None), (8, day(-1))], "candidate_id bigint, created_at timestamp_ntz")
    views = spark.createDataFrame([(k, "CandidateViewed", None, " 7", at) for k, at in enumerate([day(-30), day(-30, -1), day(0, -1), day(0)])],
                                  "id bigint, type string, owner_id bigint, target_id string, created_at timestamp_ntz")
    jobs = spark.createDataFrame([(7, day(-400))], "user_id bigint, created_at timestamp_ntz")
    skills = spark.createDataFrame([(7, 1, day(-2)), (7, 1, day(-3)), (7, 2, day(1)), (7, None, day(-3))], "candidate_id bigint, skill_id bigint, created_at timestamp_ntz")
    found = {r.membership_id: tuple(r)[2:] for r in membership_training_features(memberships, offers, views, jobs, skills).collect()}
    assert found[1] == (1, 1, 2, 1, 2, 1, 1, "approved")
    assert found[3] == (1, 2, 2, 1, 2, 1, 1, None)
    assert found[4] == (0, 0, 0, 0, 0, 0, 0, "rejected")
