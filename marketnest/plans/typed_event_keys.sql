-- Per distinct activity: type, integer job_id from the data, integer offer_id from target_id.
SELECT DISTINCT id, type,
       CASE WHEN regexp_matches(jt, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(jt, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id,
       CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS offer_id
FROM (
  SELECT a.*, CASE WHEN json_valid(a.data) AND json_type(a.data) = 'OBJECT' THEN (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') END AS jt
  FROM activities a
) t
