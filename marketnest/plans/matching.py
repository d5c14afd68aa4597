"""Which candidates fit a job: by required skills, and by distance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketnest import settings
from marketnest.plans.activities import recently_viewed_jobs
from marketnest.plans.jobs import active_jobs
from marketnest.sources.tables import SourceTables

MATCHES = 10
# Candidates and jobs that one task compares at a time.
CANDIDATES_AT_ONCE = 50_000
JOBS_AT_ONCE = 20_000
# Candidates of a block that are looked at before the others.
START = 2_000
EARTH_RADIUS_KM = 6371.0
NEARBY_KM = 100.0


def available_candidates(users: DataFrame) -> DataFrame:
    """Approved candidates that are not deleted."""
    return users.where((F.col("type") == "Candidate") & F.col("approved") & F.col("deleted_at").isNull())


def skill_numbers(skills: DataFrame) -> DataFrame:
    """``(skill_id, skill)``: skills whose lower-cased names are equal share a number; those without a name are left out."""
    same = Window.partitionBy(F.lower("name"))
    return skills.where("name IS NOT NULL").select(F.col("id").alias("skill_id"), F.min("id").over(same).alias("skill"))


def _lists(rows: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """The distinct non-null values of ``column`` for each ``key``."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.collect_set(column).alias(name))


class _Postings:
    """Places of the rows whose list holds a value."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        lists = lists.combine_chunks()
        values = lists.flatten().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        order = np.argsort(values, kind="stable")
        self.rows = rows[order]
        found, starts = np.unique(values[order], return_index=True)
        self.places = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(values)])))

    def of(self, values: list | None) -> np.ndarray:
        parts = [self.rows[slice(*self.places[v])] for v in values or () if v in self.places]
        return np.concatenate(parts) if parts else self.rows[:0]


class CandidateIndex:
    """One block of candidates, in the order of their ids, with postings of their lists."""

    def __init__(self, candidates: pa.Table) -> None:
        candidates = candidates.sort_by("id")
        self.ids = candidates["id"].to_numpy()
        self.skills, self.companies, self.employers = (_Postings(candidates[c]) for c in ("skills", "companies", "employers"))
        # The smallest type that holds as many skills as any candidate has.
        self.count_type = np.min_scalar_type(pc.max(pc.list_value_length(candidates["skills"])).as_py() or 0)
        # Skills that more than an eighth of the candidates have, as one flag per candidate: adding these up is faster.
        self.common = {}
        for skill, (start, end) in self.skills.places.items():
            if (end - start) * 8 > len(self.ids):
                self.common[skill] = flags = np.zeros(len(self.ids), self.count_type)
                flags[self.skills.rows[start:end]] = 1

    def matched(self, required: list[int]) -> np.ndarray:
        """How many of the required skills each candidate has."""
        counts = np.zeros(len(self.ids), self.count_type)
        for skill in required:
            if skill in self.common:
                counts += self.common[skill]
            else:
                counts[self.skills.of([skill])] += 1
        return counts


def first_places(flags: np.ndarray, limit: int) -> np.ndarray:
    """Where the first ``limit`` flags are set, at most. Mostly the start of the flags is enough."""
    rows = np.flatnonzero(flags[:START])
    return (rows if len(rows) >= limit else np.flatnonzero(flags))[:limit]


def best_matches(jobs: pa.RecordBatch, candidates: CandidateIndex, limit: int) -> pa.RecordBatch:
    """For each of some jobs, the best of one block of candidates, ties to the lower id."""
    places, found = [np.zeros(0, np.int64)], [(0, 0, 0, 0)]
    for job, companies, staff, required in zip(*(jobs[c].to_pylist() for c in ("id", "companies", "employers", "skills"))):
        matched = candidates.matched(required)
        matched[candidates.companies.of(companies)] = 0
        matched[candidates.employers.of(staff)] = 0
        left = limit
        for count in range(int(matched.max(initial=0)), 0, -1):
            rows = first_places(matched == count, left)
            places.append(rows)
            found.append((len(rows), job, count, len(required)))
            left -= len(rows)
            if not left:
                break
    rows, job_ids, matched, required = np.array(found, np.int64).T
    columns = [np.repeat(job_ids, rows), candidates.ids[np.concatenate(places)], np.repeat(matched, rows), np.repeat(required, rows)]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["job_id", "candidate_id", "matched_skills", "required_skills"])


def job_candidate_matches(jobs: DataFrame, candidates: DataFrame, job_skills: DataFrame, candidate_skills: DataFrame, skills: DataFrame,
                          employer_jobs: DataFrame, hidden_companies: DataFrame, employer_hides: DataFrame, limit: int = MATCHES) -> DataFrame:
    """Per job, the candidates who have most of its required skills.

    Columns: ``job_id, rank, candidate_id, matched_skills, required_skills``. A candidate that
    hides the job's company, or that an employer linked to the job hides, is left out. Ties go to
    the lower candidate id; a job without matches has no row.

    Each block of candidates is indexed by skill, and all jobs are looked up in it as they stream
    past. A block keeps its best candidates per job, and the best of these are the result. So
    pairs of jobs and candidates that share a skill are never written out, a skill that most
    candidates have is spread over all blocks, and each candidate is sent to one task only.
    """
    numbers = skill_numbers(skills)
    required = _lists(job_skills.join(numbers, "skill_id"), "job_id", "skill", "skills")
    staff = _lists(employer_jobs, "job_id", "employer_id", "employers")
    asked = jobs.select("id", "company_id").join(required, "id").join(staff, "id", "left")
    held = _lists(candidate_skills.join(numbers, "skill_id"), "candidate_id", "skill", "skills")
    offered = (candidates.select("id").join(held, "id").join(_lists(hidden_companies, "candidate_id", "company_id", "hidden_companies"), "id", "left")
               .join(_lists(employer_hides, "candidate_id", "employer_id", "hidden_by"), "id", "left"))

    blocks = max(1, math.ceil(candidates.count() / CANDIDATES_AT_ONCE))
    own, every = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = offered.select(own.alias("block"), F.lit(False).alias("is_job"), "id", "skills", F.col("hidden_companies").alias("companies"),
                          F.col("hidden_by").alias("employers"))
    rows = rows.unionByName(asked.select(every.alias("block"), F.lit(True).alias("is_job"), "id", "skills", F.array("company_id").alias("companies"), "employers"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = [], None
        for batch in batches:
            wanted = batch.filter(batch["is_job"])
            if index is None:  # the block's candidates come first
                held.append(batch.filter(pc.invert(batch["is_job"])))
                if len(wanted):
                    index = CandidateIndex(pa.Table.from_batches(held))
                    held.clear()
            for first in range(0, len(wanted), JOBS_AT_ONCE):
                yield best_matches(wanted.slice(first, JOBS_AT_ONCE), index, limit)

    found = rows.repartitionById(blocks, "block").sortWithinPartitions("is_job").mapInArrow(
        search, "job_id long, candidate_id long, matched_skills long, required_skills long")
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy(F.desc("matched_skills"), "candidate_id"))
    return found.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= limit).select(
        "job_id", "rank", "candidate_id", "matched_skills", "required_skills")


def distance_km(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Great-circle distance of two points, each a latitude and a longitude in degrees."""
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(F.radians, point)) for point in (a, b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearby_points(points: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Pairs ``(lat, lon, near_lat, near_lon)`` of distinct points at most ``km`` apart, each with itself too.

    Points are put into cubes of ``km`` a side around the globe, which have no edge at 180
    degrees and don't narrow at the poles. Points that near each other lie in the same or
    in touching cubes, so only those are compared.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = points.select("lat", "lon", *(F.floor(value * (EARTH_RADIUS_KM / km)).alias(axis) for axis, value in axes.items()))
    around = placed.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "x", "y", "z")
    for axis in axes:
        around = around.withColumn("__step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("__step")).drop("__step")
    near = distance_km((F.col("lat"), F.col("lon")), (F.col("near_lat"), F.col("near_lon"))) <= km
    return placed.join(around, list(axes)).where(near).select("lat", "lon", "near_lat", "near_lon")


def candidates_near_job(jobs: DataFrame, candidates: DataFrame, profiles: DataFrame, places: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Per located job, the candidates within ``km``: ``job_id, candidates, same_role_candidates``.

    Jobs and candidates lie where their place does. Candidates are counted by point and role
    first; distances are worked out between points only, however many people live there.
    """
    located = places.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        F.col("id").alias("place_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    roles = profiles.select(F.col("id").alias("profile_id"), F.col("primary_role_id").alias("role"))
    # Counting by place and profile role before the lookup of the point keeps busy places small.
    people = candidates.select("place_id", "profile_id").where("place_id IS NOT NULL").join(roles, "profile_id", "left")
    people = people.groupBy("place_id", "role").agg(F.count("*").alias("n")).join(located, "place_id")
    people = people.groupBy(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "role").agg(F.sum("n").alias("n"))
    reached = nearby_points(located.select("lat", "lon").distinct(), km).join(people, ["near_lat", "near_lon"])
    by_role = reached.groupBy("lat", "lon", "role").agg(F.sum("n").alias("n"))
    everyone = by_role.groupBy("lat", "lon").agg(F.sum("n").alias("candidates"))
    asked = jobs.select(F.col("id").alias("job_id"), "place_id", F.col("primary_role_id").alias("role")).join(located, "place_id")
    return (asked.join(everyone, ["lat", "lon"], "left").join(by_role, ["lat", "lon", "role"], "left")
            .select("job_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.coalesce("n", F.lit(0)).alias("same_role_candidates")))


def _active_jobs(t: SourceTables, as_of: dt.date) -> DataFrame:
    return active_jobs(t.jobs, recently_viewed_jobs(t.activities, as_of), as_of)


def job_candidate_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best candidates for each active job."""
    t = SourceTables(spark, source_dir)
    return job_candidate_matches(
        _active_jobs(t, settings.as_of_date(spark)), available_candidates(t.users), t.optional("jobs_skills"), t.candidate_skill_selections,
        t.skills, t.optional("employer_jobs"), t.optional("candidate_hidden_companies"), t.optional("employer_hides"))


def candidates_near_job_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Available candidates within 100 km of each active job."""
    t = SourceTables(spark, source_dir)
    return candidates_near_job(_active_jobs(t, settings.as_of_date(spark)), available_candidates(t.users), t.candidate_profiles, t.places)
