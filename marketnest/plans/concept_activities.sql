-- Recent job-related events with job_id (last top-level value, as text); one row per id.
SELECT DISTINCT id, type, owner_id, target_type, target_id, data, created_at, updated_at, job_id
FROM (
  SELECT a.*,
         (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') AS job_id,
         (SELECT count(*) FROM json_each(a.data) e WHERE e.key = 'job_id') AS job_keys
  FROM activities a
  WHERE a.created_at >= TIMESTAMP '2026-12-02 00:00:00'
    AND a.type IN ('CandidatesListViewed', 'CandidateViewed', 'BidOnCandidate', 'IntroducedToEmployer')
    AND json_valid(a.data) AND json_type(a.data) = 'OBJECT'
) t
WHERE job_keys > 0
