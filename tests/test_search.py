import json
import os

import pytest
from pyspark.sql import functions as F

from marketnest.plans import publish as P
from marketnest.plans import search as S
from marketnest.plans import offers as O
from marketnest.session import new_run_folder
from marketnest.sinks.exports import write_bulk_files, write_json_lines


def test_search_document_has_41_fields_and_no_python(spark, sf001):
    docs = S.candidate_search_document_job(spark, sf001)
    assert len(docs.columns) == 41
    assert docs.count() == docs.select("candidate_id").distinct().count()
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    row = docs.where(F.col("skills_list") != "").first()
    assert row.top_skills == [s for s in row.skills if s is not None][:5]
    assert row.skills_list == ",".join(s for s in row.skills if s is not None)


def test_search_fields_agree_with_single_field_jobs(spark, sf001):
    from marketnest.plans import candidates as C
    docs = S.candidate_search_document_job(spark, sf001).select(
        "candidate_id", "work_summary", "numeric_years_of_experience", "job_type_preference", "recent_offers_count",
        "rejected", "top_skills", "skills_list", "coords", "coords_array")
    parts = [C.work_summary_job, C.numeric_years_of_experience_job, C.job_type_preference_job, C.recent_offers_count_job,
             C.rejected_flag_job, C.top_skills_job, C.skills_list_job, C.geo_point_job]
    joined = parts[0](spark, sf001)
    for job in parts[1:]:
        joined = joined.join(job(spark, sf001), "candidate_id")
    assert docs.exceptAll(joined.select(*docs.columns)).count() == 0
    assert joined.select(*docs.columns).exceptAll(docs).count() == 0


def test_json_export_keeps_nulls_and_microseconds(spark, sf001):
    lines = S.candidate_documents_json_export_job(spark, sf001)
    first = json.loads(lines.first().value)
    assert "deleted_at" in first and len(first) == 41
    stamps = [json.loads(r.value)["created_at"] for r in lines.limit(50).collect()]
    assert all(s is None or len(s) == 26 for s in stamps)


def test_bulk_export_pairs_stay_together(spark, sf001):
    lines = [r.value for r in S.candidate_search_bulk_export_job(spark, sf001).collect()]
    assert len(lines) % 2 == 0
    # Within every written file, actions and documents alternate.
    for action, doc in zip(lines[0::2], lines[1::2]):
        a, d = json.loads(action), json.loads(doc)
        assert a["index"]["_id"] == str(d["candidate_id"])


def test_publish_then_rerun_rewrites(spark, sf001):
    root = new_run_folder(spark, "catalog-test")
    P.publish_concepts(spark, sf001, root, names=["activities", "offers"])
    P.publish_concepts(spark, sf001, root, names=["activities", "offers"])
    counts = {r.concept: r.rows for r in P.published_row_counts(spark, root, ["activities", "offers"]).collect()}
    assert counts["offers"] == O.concept_offers_job(spark, sf001).count()


def test_load_concept_unknown_name(spark, sf001):
    with pytest.raises(KeyError):
        P.load_concept(spark, "nope", sf001)


def test_first_failure_stops_the_publishing_run(spark, sf001, monkeypatch):
    root = new_run_folder(spark, "catalog-fail")

    def broken(tables, as_of):
        raise RuntimeError("source unavailable")

    monkeypatch.setitem(P.CONCEPTS, "offers", broken)
    with pytest.raises(RuntimeError):
        P.publish_concepts(spark, sf001, root, names=["activities", "offers", "employers"])
    assert os.path.isdir(os.path.join(root.replace("file:", ""), "activities"))
    assert not os.path.exists(os.path.join(root.replace("file:", ""), "employers"))


def test_load_concept_registers_a_view(spark, sf001):
    df = P.load_concept(spark, "activities", sf001, view="activities_concept_view")
    assert spark.sql("SELECT count(*) AS n FROM activities_concept_view").first().n == df.count()


def test_partitioned_jdbc_read_needs_bounds(spark):
    from marketnest.sources.jdbc import jdbc_scan
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:example://unused", "users", partition_column="id", num_partitions=4)


def test_refresh_chain_writes_consistent_outputs(spark, sf001):
    root = new_run_folder(spark, "refresh-test")
    paths = S.candidate_document_refresh(spark, sf001, root)
    docs = spark.read.parquet(paths["documents"])
    n = docs.count()
    assert spark.read.text(paths["json"]).count() == n
    assert spark.read.text(paths["bulk"]).count() == 2 * n
    assert {"last_employment", "work_auths", "resume", "number_of_reports_range"} <= set(docs.columns)


def test_command_line_publish(spark, sf001, capsys):
    from marketnest.__main__ import main
    root = new_run_folder(spark, "cli-catalog")
    written = main(["publish", "--source", sf001, "--catalog", root, "--concepts", "activities,offers",
                    "--as-of", "2027-01-01"], spark=spark)
    assert set(written) == {"activities", "offers"}
    assert '"as_of": "2027-01-01"' in capsys.readouterr().out


def test_publishing_activities_by_date(spark, sf001):
    root = new_run_folder(spark, "catalog-dated")
    P.publish_concepts(spark, sf001, root, names=["activities"], activities_by_date=True)
    dated = spark.read.parquet(f"{root}/activities")
    assert "event_date" in dated.columns
    assert dated.count() == P.load_concept(spark, "activities", sf001).count()


def test_bulk_lines_name_the_index_and_keep_every_field(spark, sf001):
    lines = [r.value for r in S.candidate_search_bulk_export_job(spark, sf001).limit(40).collect()]
    for action, doc in zip(lines[0::2], lines[1::2]):
        assert json.loads(action)["index"]["_index"] == S.SEARCH_INDEX
        assert len(json.loads(doc)) == 42


def test_exports_are_compressed_and_read_back_whole(spark, tmp_path):
    docs = spark.range(2000).selectExpr("id", "'a field that every document repeats' AS name")
    for path in (write_json_lines(docs, str(tmp_path / "json")), write_bulk_files(docs, str(tmp_path / "bulk"), "candidates", "id")):
        lines = [r.value for r in spark.read.text(path).collect()]
        assert {json.loads(line)["id"] for line in lines if '"id"' in line} == set(range(2000))
        assert sum(f.stat().st_size for f in (tmp_path / path).glob("part-*")) * 4 < sum(map(len, lines))
