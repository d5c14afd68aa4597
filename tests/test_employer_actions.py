import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from marketnest.operators.timelines import running
from marketnest.plans import employer_actions as actions
from marketnest.plans import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows

NOON = dt.datetime(2026, 12, 20, 12)
EVENT = "id bigint, type string, owner_id bigint, target_type string, target_id string, data string, created_at timestamp_ntz, updated_at timestamp_ntz"


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def events(spark, rows):
    """Made-up events from (id, type, employer, target, data, minute)."""
    return spark.createDataFrame([(i, kind, owner, "User", target, data, None if m is None else at(m), None) for i, kind, owner, target, data, m in rows], EVENT)


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["offer_view_attribution", "job_hiring_funnel", "employer_browsing_sessions"])
def test_matches_reference_sql(spark, export, name):
    root = os.path.join(data_root(), export)
    assert_same_rows(getattr(actions, f"{name}_job")(spark, root), root, reference_sql(name))


@pytest.mark.parametrize("own", [True, False])
def test_running_totals_cross_periods(spark, own):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), at(rng.randint(0, 300)), k, rng.choice([None, 1, 2, 5])) for k in range(200)]
    found = running(spark.createDataFrame(rows, "k string, t timestamp_ntz, id int, v long"), ["k"], "t", ["id"], sums={"total": F.col("v")},
                    latest={"top": F.col("v")}, include_own=own).collect()
    for r in found:
        before = [v for k, t, i, v in rows if k == r.k and ((t, i) < (r.t, r.id) or own and i == r.id) and v is not None]
        assert (r.total, r.top) == (sum(before), max(before, default=None))
    assert len(found) == 200


def test_views_count_up_to_the_offer(spark):
    view = lambda i, minute, target="7", kind="CandidateViewed": (i, kind, 1, target, None, minute)
    seen = events(spark, [view(1, 0), view(1, 0), view(3, 60), view(2, 60, " 7 "), view(4, 61), view(5, 5, "x"), view(6, 5, None),
                          view(7, 5, kind="candidateviewed"), view(8, None), (9, "CandidateViewed", None, "7", None, 1)])
    offers = spark.createDataFrame([(1, 1, 7, at(60)), (2, 1, 7, at(-1)), (3, 1, None, at(60)), (4, None, 7, at(60)), (5, 1, 7, None), (6, 2, 7, at(90))],
                                   "id bigint, employer_id bigint, candidate_id bigint, created_at timestamp_ntz")
    found = {r.offer_id: (r.views, r.last_view_id, r.last_viewed_at) for r in actions.offer_view_attribution(offers, seen).collect()}
    assert found == {1: (3, 3, at(60))} | {k: (0, None, None) for k in range(2, 7)}


def test_visits_end_after_half_an_hour(spark):
    kinds = {"l": "CandidatesListViewed", "v": "CandidateViewed", "b": "BidOnCandidate"}
    rows = [(k, kinds[kind], 1, target, None, minute) for k, (kind, target, minute) in enumerate(
        [("l", None, 0), ("v", "5", 29), ("v", " 5", 58), ("b", "9", 58), ("v", "x", 88), ("l", None, 117), ("v", "6", 400)])]
    found = actions.employer_browsing_sessions(events(spark, rows + rows[:3] + [(99, kinds["l"], None, None, None, 0)])).orderBy("started_at").collect()
    assert [tuple(r) for r in found] == [(1, at(0), at(58), 1, 2, 1, 1), (1, at(88), at(117), 1, 1, 0, 0), (1, at(400), at(400), 0, 1, 0, 1)]


def test_funnel_finds_candidates_by_event_type(spark):
    data = '{"job_id": 3}'
    rows = [(1, "CandidateViewed", 1, "7", data, 0), (2, "CandidateViewed", 1, "7", data, 1), (3, "BidOnCandidate", 1, "7", data, 2),
            (4, "BidOnCandidate", 1, "8", data, 2), (5, "IntroducedToEmployer", 1, "404", data, 3), (6, "CandidatesListViewed", 1, "1", data, 4),
            (7, "CandidatesListViewed", 1, "1", '{"job_id": "4"}', 4), (8, "CandidateViewed", 1, "7", '{"job_id": null}', 4)]
    offers = spark.createDataFrame([(7, 70), (8, 70), (9, None)], "id bigint, candidate_id bigint")
    found = actions.job_hiring_funnel(events(spark, rows), offers, dt.date(2027, 1, 1)).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 1, 1, 0), (4, 1, 0, 0, 0)]


def test_running_totals_sort_rows_once_without_a_join(spark):
    rows = spark.range(10).selectExpr("id % 2 AS k", "timestamp_ntz'2027-01-01 00:00:00' + make_dt_interval(0, CAST(id AS int)) AS t", "id")
    totals = running(rows, ["k"], "t", ["id"], sums={"total": F.col("id")})
    assert "Join" not in totals._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.total for r in totals.collect()} == {k: sum(range(k % 2, k + 1, 2)) for k in range(10)}
