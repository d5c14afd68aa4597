-- Per job, list views and distinct candidates viewed, bid on and introduced since 2026-12-02.
WITH events AS (
  SELECT DISTINCT id, type,
         CASE WHEN regexp_matches(jt, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(jt, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id,
         CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS target
  FROM (
    SELECT a.*, CASE WHEN json_valid(a.data) AND json_type(a.data) = 'OBJECT' THEN (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') END AS jt
    FROM activities a
    WHERE a.created_at >= TIMESTAMP '2026-12-02 00:00:00'
      AND a.type IN ('CandidatesListViewed', 'CandidateViewed', 'BidOnCandidate', 'IntroducedToEmployer')
  ) t
)
SELECT e.job_id, count(*) FILTER (e.type = 'CandidatesListViewed') AS list_views,
       count(DISTINCT e.target) FILTER (e.type = 'CandidateViewed') AS candidates_viewed,
       count(DISTINCT o.candidate_id) FILTER (e.type = 'BidOnCandidate') AS candidates_bid_on,
       count(DISTINCT o.candidate_id) FILTER (e.type = 'IntroducedToEmployer') AS candidates_introduced
FROM events e LEFT JOIN offers o ON o.id = e.target
WHERE e.job_id IS NOT NULL
GROUP BY e.job_id
