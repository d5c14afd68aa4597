-- Exact distinct viewed candidates per job since 2026-12-02 (the estimate must be within 5%).
SELECT job_id, count(DISTINCT candidate_id)::DOUBLE AS viewed_candidates FROM (
  SELECT CASE WHEN regexp_matches(jt, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(jt, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id,
         CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS candidate_id
  FROM (
    SELECT a.target_id, CASE WHEN json_valid(a.data) AND json_type(a.data) = 'OBJECT' THEN (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') END AS jt
    FROM activities a
    WHERE a.created_at >= TIMESTAMP '2026-12-02 00:00:00' AND a.type = 'CandidateViewed'
  ) t
) v WHERE job_id IS NOT NULL AND candidate_id IS NOT NULL
GROUP BY job_id
