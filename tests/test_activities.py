import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketnest.plans import activities as A
from marketnest.plans import reference_sql
from tests.helpers import assert_same_rows

JOBS = {
    "concept_activities": A.concept_activities_job,
    "trailing_days_activities": A.trailing_days_activities_job,
    "activity_type_allow_list": A.activity_type_allow_list_job,
    "activities_with_job_key": A.activities_with_job_key_job,
    "typed_event_keys": A.typed_event_keys_job,
    "recently_viewed_jobs": A.recently_viewed_jobs_job,
    "viewed_job_flag": A.viewed_job_flag_job,
    "introduced_offers": A.introduced_offers_job,
    "job_introduction_fanout": A.job_introduction_fanout_job,
    "published_concept_readback": A.published_concept_readback_job,
    "snapshot_overwrite": A.snapshot_overwrite_job,
    "activities_raw_ingest": A.activities_raw_ingest_job,
}


@pytest.mark.parametrize("name", ["concept_activities", "typed_event_keys", "introduced_offers", "activities_raw_ingest"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, reference_sql(name))


def test_reach_estimate_within_five_percent(spark, sf001):
    from tests.helpers import duckdb_rows
    got = {r.job_id: r.viewed_candidates for r in A.job_view_reach_estimate_job(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, reference_sql("job_view_reach_estimate"))
    exact = dict(exact)
    assert got.keys() == exact.keys()
    for job, n in exact.items():
        assert abs(got[job] - n) <= 0.05 * n


def _events(spark, rows):
    schema = "id bigint, type string, owner_id bigint, target_type string, target_id string, data string, created_at timestamp_ntz, updated_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_json_job_id_cases(spark):
    # Made-up event rows, including deliberately odd payloads.
    t = dt.datetime(2026, 12, 20)
    rows = [
        (1, "CandidateViewed", 1, "User", "5", '{"job_id": 7}', t, t),
        (2, "CandidateViewed", 1, "User", "5", '{"job_id": "7"}', t, t),
        (3, "CandidateViewed", 1, "User", "5", '{"job_id": null}', t, t),
        (4, "CandidateViewed", 1, "User", "5", '{"job_id": ""}', t, t),
        (5, "CandidateViewed", 1, "User", "5", '{}', t, t),
        (6, "CandidateViewed", 1, "User", "5", '{"job_id": 1, "job_id": 2}', t, t),
        (7, "CandidateViewed", 1, "User", "5", '{"x": {"job_id": 3}}', t, t),
        (8, "CandidateViewed", 1, "User", "5", '{"job_id": 7.0}', t, t),
        (9, "CandidateViewed", 1, "User", "5", None, t, t),
        (9, "CandidateViewed", 1, "User", "5", None, t, t),
    ]
    concept = A.concept_activities(_events(spark, rows), dt.date(2027, 1, 1))
    got = {r.id: r.job_id for r in concept.collect()}
    assert got == {1: "7", 2: "7", 3: None, 4: "", 6: "2", 8: "7.0"}
    typed = {r.id: r.job_id for r in A.typed_event_keys(_events(spark, rows)).collect()}
    assert typed == {1: 7, 2: 7, 3: None, 4: None, 5: None, 6: 2, 7: None, 8: None, 9: None}


def test_cutoff_is_inclusive_and_unbounded(spark):
    edge = dt.datetime(2026, 12, 2)
    rows = [
        (1, "BidOnCandidate", 1, "Offer", "1", '{"job_id": 1}', edge, edge),
        (2, "BidOnCandidate", 1, "Offer", "1", '{"job_id": 1}', edge - dt.timedelta(microseconds=1), edge),
        (3, "BidOnCandidate", 1, "Offer", "1", '{"job_id": 1}', dt.datetime(2027, 3, 1), edge),
        (4, "bidoncandidate", 1, "Offer", "1", '{"job_id": 1}', edge, edge),
        (5, "BidOnCandidate ", 1, "Offer", "1", '{"job_id": 1}', edge, edge),
    ]
    got = sorted(r.id for r in A.concept_activities(_events(spark, rows), dt.date(2027, 1, 1)).collect())
    assert got == [1, 3]


def test_filters_reach_the_scan(spark, sf001):
    from marketnest.sources.tables import read_table
    df = A.concept_activities(read_table(spark, sf001, "activities"), dt.date(2027, 1, 1))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "In(type" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fanout_repeats_jobs(spark):
    jobs = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, title string")
    intro = spark.createDataFrame([(10, 100, 1), (11, 101, 1), (12, 102, 1), (13, 103, None)],
                                  "offer_id bigint, activity_id bigint, job_id bigint")
    got = sorted(r.id for r in A.job_introduction_fanout(jobs, intro).collect())
    assert got == [1, 1, 1, 2]


def test_payload_round_trip_is_exact(spark, sf001):
    import json
    payloads = A.activity_payloads_job(spark, sf001)
    concept = A.concept_activities(read_table_for(spark, sf001), dt.date(2027, 1, 1))
    want = {r.id: r for r in concept.collect()}
    rows = payloads.collect()
    assert len(rows) == len(want)
    for r in rows[:500]:
        doc = json.loads(r.payload)
        src = want[r.id]
        assert set(doc) == set(concept.columns)
        assert doc["id"] == src.id and doc["owner_id"] == src.owner_id and doc["job_id"] == src.job_id
        assert doc["data"] == src.data and doc["target_id"] == src.target_id
        for c in ("created_at", "updated_at"):
            assert (doc[c] is None and src[c] is None) or dt.datetime.fromisoformat(doc[c]) == src[c]
            assert doc[c] is None or len(doc[c]) == 26


def read_table_for(spark, root):
    from marketnest.sources.tables import read_table
    return read_table(spark, root, "activities")


def test_inferred_payload_schema_widens_mixed_values(spark, tmp_path):
    from marketnest.sources.payloads import parse_inferred
    # Made-up payloads: one field is a number in one row and text in another, one is always null.
    rows = [('{"a": 7, "b": null, "t": "2027-01-01T00:00:00.000001"}',), ('{"a": "8", "b": null}',)]
    parsed = parse_inferred(spark.createDataFrame(rows, "payload string"), str(tmp_path / "stage"))
    types = {f.name: f.dataType.simpleString() for f in parsed.schema.fields}
    assert types["a"] == "string" and types["b"] == "string"
    assert sorted(r.a for r in parsed.collect()) == ["7", "8"]


def test_snapshot_rewrite_keeps_only_second_run(spark, tmp_path):
    from marketnest.sinks.snapshots import read_snapshot, write_snapshot
    root = str(tmp_path / "catalog")
    write_snapshot(spark.range(3), root, "c")
    write_snapshot(spark.range(2), root, "c")
    assert sorted(r.id for r in read_snapshot(spark, root, "c").collect()) == [0, 1]


def test_failed_rewrite_keeps_the_earlier_snapshot(spark, tmp_path):
    from marketnest.sinks.snapshots import read_snapshot, write_snapshot
    root = str(tmp_path / "catalog")
    write_snapshot(spark.range(3), root, "c")
    with pytest.raises(Exception):
        write_snapshot(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise("x").alias("id")), root, "c")
    assert read_snapshot(spark, root, "c").count() == 3


def test_readers_find_a_whole_snapshot_while_the_next_is_written(spark, tmp_path):
    from marketnest.sinks.snapshots import read_snapshot, snapshot_path, write_snapshot
    root = str(tmp_path / "catalog")
    with pytest.raises(FileNotFoundError):
        snapshot_path(spark, root, "c")
    before = write_snapshot(spark.range(3), root, "c")
    spark.range(9).write.parquet(f"{root}/c/version-00000002-unfinished")
    assert snapshot_path(spark, root, "c") == before and read_snapshot(spark, root, "c").count() == 3
    write_snapshot(spark.range(4), root, "c")
    assert read_snapshot(spark, root, "c").count() == 4


def test_every_payload_gives_one_row(spark, tmp_path):
    from marketnest.sources.payloads import parse_inferred
    # Made-up payloads: one over several lines, a null one, a blank one and arrays.
    rows = [('{\n  "a": 7,\n  "b": "x"\n}',), (None,), ('[{"a": 1}, {"a": 2}]',)]
    parsed = parse_inferred(spark.createDataFrame(rows, "payload string"), str(tmp_path / "stage"))
    assert sorted((r.a or 0, r.b or "") for r in parsed.collect()) == [(0, ""), (0, ""), (7, "x")]


def test_only_whole_json_objects_count(spark):
    from marketnest.functions.json_fields import has_top_level_key, is_json_object, json_text_field
    # Made-up event data, deliberately broken in places.
    cases = [('{"job_id": 7}] junk', False, None), ('{"job_id": 7},{"end": "1"}] junk', False, None), ('{"job_id": 7}, {"job_id": 8}', False, None),
             ('{"job_id": {"job_id": 7.50}}', True, '{"job_id":7.50}'), ('{"job_id": [{"job_id": 7}]}', True, '[{"job_id":7}]'),
             ('{"job_id": "{\\"job_id\\": 7}"}', True, '{"job_id": 7}'), ('{"job_id": 7} trailing', False, None),
             ('{"job_id": 7} {"job_id": 8}', False, None), ("{'job_id': 7}", False, None),
             ('{"job_id": NaN}', False, None), ('{"job_id": 7.50}', True, "7.50"), ('{"job_id": 1E3, "x": 1}', True, "1E3"),
             ('{"job_id": 1, "job_id": "2"}', True, "2"), ('{"job_id": null}', True, None), ('{"x": {"job_id": 7}}', False, None),
             ("[1]", False, None), ("", False, None), (None, False, None), ('{"job_id": 1e400}', True, "1e400")]
    df = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "k int, data string")
    got = df.orderBy("k").select("data", has_top_level_key("data", "job_id").alias("has"), json_text_field("data", "job_id").alias("text")).collect()
    assert [tuple(r) for r in got] == cases
    assert [r[0] for r in df.where(is_json_object("data")).orderBy("k").select("k").collect()] == [3, 4, 5, 10, 11, 12, 13, 14, 18]


def test_viewed_jobs_parse_the_data_once(spark, sf001):
    plan = A.recently_viewed_jobs_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") == 1


def test_partitioned_snapshot_prunes_by_event_date(spark, sf001, tmp_path):
    from marketnest.sinks.snapshots import read_snapshot, write_snapshot
    from marketnest.sources.tables import read_table
    concept = A.concept_activities(read_table(spark, sf001, "activities"), dt.date(2027, 1, 1))
    dated = concept.withColumn("event_date", F.to_date("created_at"))
    root = str(tmp_path / "catalog")
    write_snapshot(dated, root, "activities", partition_columns=["event_date"])
    back = read_snapshot(spark, root, "activities").where(F.col("event_date") == "2026-12-20")
    assert "PartitionFilters: [isnotnull(event_date" in back._jdf.queryExecution().executedPlan().toString()
    assert back.count() == dated.where(F.col("event_date") == "2026-12-20").count()


def test_raw_ingest_quarantines_the_rest(spark, odd):
    from marketnest.functions.json_fields import is_json_object
    from marketnest.sources.tables import read_table
    raw = read_table(spark, odd, "activities")
    split = A.split_raw_activities(raw)
    bad = split.where(F.col("ingest_status") == "quarantine")
    assert bad.count() == raw.where(~is_json_object("data")).select("id").distinct().count() > 0
    assert split.count() == raw.select("id").distinct().count()


def test_raw_ingest_with_every_row_quarantined(spark, tmp_path):
    # Made-up rows whose data is missing or not a JSON object.
    t = dt.datetime(2026, 12, 20)
    rows = [(1, "CandidateViewed", 1, "User", "5", None, t, t), (2, "CandidateViewed", 1, "User", "5", "[1]", t, t)]
    root = tmp_path / "export"
    _events(spark, rows).write.parquet(str(root / "activities.parquet"))
    assert A.activities_raw_ingest_job(spark, str(root)).count() == 0


def test_readback_reads_only_the_selected_columns(spark, sf001):
    df = A.published_concept_readback_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,type:string,created_at:timestamp_ntz,job_id:string>" in plan
    assert "IsNotNull(job_id)" in plan
