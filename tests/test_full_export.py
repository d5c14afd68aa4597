"""Concepts over an export that carries every child and link table."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketnest.plans import candidates, jobs
from marketnest.sources.tables import SourceTables, read_table


def rows(root, table, source=None):
    found = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
    return [r for r in found if source is None or r["source"] == source]


def test_jobs_hold_their_linked_skills_and_employers(spark, full_export):
    skills = {r["id"] for r in rows(full_export, "skills")}
    expected = defaultdict(list)
    for link in rows(full_export, "job_links", "jobs_skills"):
        if link["skill_id"] in skills:
            expected[link["job_id"]].append(link["skill_id"])
    concept = jobs.concept_jobs_job(spark, full_export)
    got = concept.select("id", "required_skills.id", "optional_skills", "employer").toDF("job", "skills", "optional", "employers").collect()
    assert any(r.skills for r in got) and any(r.optional for r in got) and any(r.employers for r in got)
    assert all(sorted(r.skills or []) == sorted(expected[r.job]) for r in got)


def test_candidates_hold_their_children(spark, full_export):
    expected = defaultdict(int)
    for record in rows(full_export, "candidate_records", "educations"):
        expected[record["candidate_id"]] += 1
    got = candidates.concept_candidates_job(spark, full_export).select(F.col("candidate_id").alias("id"), F.coalesce(F.size("educations"), F.lit(0)).alias("n")).collect()
    assert all(r.n == expected[r.id] for r in got) and any(r.n for r in got)


def test_tables_can_come_from_a_reader_function(spark, full_export):
    asked = []
    tables = SourceTables(spark, full_export, read=lambda name: asked.append(name) or read_table(spark, full_export, name))
    assert tables.markets.count() == len(rows(full_export, "markets")) and asked == ["markets"]
