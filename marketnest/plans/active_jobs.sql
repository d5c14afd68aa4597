-- Jobs created since 2026-12-12, or viewed since then with an allowed role and a company not denied.
WITH viewed AS (
  SELECT DISTINCT job_id FROM (
    SELECT CASE WHEN regexp_matches(jt, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(jt, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id
    FROM (
      SELECT CASE WHEN json_valid(a.data) AND json_type(a.data) = 'OBJECT' THEN (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') END AS jt
      FROM activities a
      WHERE a.created_at >= TIMESTAMP '2026-12-12 00:00:00'
        AND a.type IN ('CandidatesListViewed', 'CandidateViewed')
    ) t
  ) v WHERE job_id IS NOT NULL
)
SELECT j.* FROM jobs j LEFT JOIN viewed v ON v.job_id = j.id
WHERE j.created_at >= TIMESTAMP '2026-12-12 00:00:00'
   OR (v.job_id IS NOT NULL AND j.primary_role_id IN (1, 2, 3, 4, 11, 12, 13, 20)
       AND j.company_id IS NOT NULL AND j.company_id NOT IN (257, 258, 7480, 11342))
