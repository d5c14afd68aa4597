import math
import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from marketnest.plans import matching
from marketnest.plans.jobs import active_jobs_job
from marketnest.sources.tables import SourceTables
from tests.conftest import data_root


def people(t):
    return {r.id: r for r in matching.available_candidates(t.users).collect()}


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [50_000, 300])
def test_matches_equal_a_comparison_of_all_pairs(spark, monkeypatch, export, block):
    monkeypatch.setattr(matching, "CANDIDATES_AT_ONCE", block)
    monkeypatch.setattr(matching, "JOBS_AT_ONCE", block)
    root = os.path.join(data_root(), export)
    t = SourceTables(spark, root)
    names = {r.id: r.name.lower() for r in t.skills.collect() if r.name is not None}

    def sets(table, key, value, convert=lambda x: x):
        found = defaultdict(set)
        for r in t.optional(table).collect():
            if convert(r[value]) is not None:
                found[r[key]].add(convert(r[value]))
        return found

    held, required = sets("candidate_skill_selections", "candidate_id", "skill_id", names.get), sets("jobs_skills", "job_id", "skill_id", names.get)
    staff, hides = sets("employer_jobs", "job_id", "employer_id"), sets("employer_hides", "candidate_id", "employer_id")
    companies = sets("candidate_hidden_companies", "candidate_id", "company_id")
    candidates, expected = people(t), []
    for job in active_jobs_job(spark, root).collect():
        scored = [(-len(held[c] & required[job.id]), c) for c in candidates if job.company_id not in companies[c] and not staff[job.id] & hides[c]] \
            if job.id in required else []
        best = sorted(s for s in scored if s[0])[:10]
        expected += [(job.id, rank, c, -n, len(required[job.id])) for rank, (n, c) in enumerate(best, 1)]
    assert sorted(map(tuple, matching.job_candidate_matches_job(spark, root).collect())) == sorted(expected)


@pytest.mark.parametrize("start", [2_000, 3])
def test_best_of_one_block(monkeypatch, start):
    """Made-up candidates: a skill that most have, repeated ids, lists that are missing or empty, and jobs without a company."""
    monkeypatch.setattr(matching, "START", start)
    rng = random.Random(8)
    some = lambda most, n: rng.choice([None, [], rng.sample(range(most), n)])
    people = [{"id": rng.randrange(150), "skills": rng.sample(range(1, 40), rng.randrange(6)) + [0] * (rng.random() < 0.7),
               "companies": some(9, 2), "employers": some(9, 2)} for _ in range(200)]
    jobs = [{"id": k, "skills": rng.sample(range(45), rng.randrange(1, 9)), "companies": [rng.choice([None, *range(9)])], "employers": some(12, 3)} for k in range(60)]
    lists = [(c, pa.list_(pa.int64())) for c in ("skills", "companies", "employers")]
    schema = pa.schema([("id", pa.int64()), *lists])
    expected = []
    for job in jobs:
        meet = lambda person, column: set(person[column] or ()) & set(job[column] or ())
        scored = sorted((-len(meet(p, "skills")), p["id"]) for p in people if meet(p, "skills") and not meet(p, "companies") and not meet(p, "employers"))
        expected += [(job["id"], person, -n, len(job["skills"])) for n, person in scored[:7]]
    index = matching.CandidateIndex(pa.Table.from_pylist(people, schema))
    found = matching.best_matches(pa.RecordBatch.from_pylist(jobs, schema), index, 7)
    assert list(zip(*found.to_pydict().values())) == expected
    nobody = matching.CandidateIndex(schema.empty_table())
    assert len(matching.best_matches(pa.RecordBatch.from_pylist(jobs, schema), nobody, 7)) == 0


def test_each_candidate_goes_to_one_task(spark, monkeypatch):
    """However many jobs there are, only they are sent to every block."""
    monkeypatch.setattr(matching, "CANDIDATES_AT_ONCE", 300)
    monkeypatch.setattr(matching, "JOBS_AT_ONCE", 50)
    plan = matching.job_candidate_matches_job(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode(") - active_jobs_job(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().optimizedPlan().toString().count("Generate explode(") == 1


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearby_points_everywhere_on_the_globe(spark):
    """Made-up points: crowded at both sides of 180 degrees and at the poles, sparse elsewhere."""
    rng = random.Random(5)
    points = {(rng.uniform(-2, 2), rng.choice([-180, 180]) + rng.uniform(-1, 1)) for _ in range(60)}
    points |= {(rng.choice([-1, 1]) * rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(60)}
    points |= {(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)} | {(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)}
    points = [(lat, (lon + 180) % 360 - 180) for lat, lon in points]
    found = {((r.lat, r.lon), (r.near_lat, r.near_lon)) for r in matching.nearby_points(spark.createDataFrame(points, "lat double, lon double")).collect()}
    assert found == {(a, b) for a in points for b in points if km(a, b) <= 100}


@pytest.mark.parametrize("export", ["sf0.01", "odd"])
def test_candidates_near_jobs_equal_a_comparison_of_all_pairs(spark, export):
    root = os.path.join(data_root(), export)
    t = SourceTables(spark, root)
    places = {r.id: (r.latitude, r.longitude) for r in t.places.collect()
              if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    roles = {r.id: r.primary_role_id for r in t.candidate_profiles.collect()}
    living = defaultdict(list)
    for c in people(t).values():
        if c.place_id in places:
            living[places[c.place_id]].append(roles.get(c.profile_id))
    expected = {}
    for job in active_jobs_job(spark, root).collect():
        if job.place_id in places:
            near = [role for point, own in living.items() if km(point, places[job.place_id]) <= 100 for role in own]
            expected[job.id] = (len(near), sum(role == job.primary_role_id is not None for role in near))
    found = matching.candidates_near_job_job(spark, root).collect()
    assert {r.job_id: (r.candidates, r.same_role_candidates) for r in found} == expected and len(found) == len(expected)
