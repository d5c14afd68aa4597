-- Views of an offer's candidate by its employer up to the offer: their number and the latest.
WITH views AS (
  SELECT DISTINCT id, owner_id, created_at,
         CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS candidate_id
  FROM activities WHERE type = 'CandidateViewed'
)
SELECT o.id AS offer_id, count(v.id) AS views, arg_max(v.id, (v.created_at, v.id)) AS last_view_id, max(v.created_at) AS last_viewed_at
FROM offers o LEFT JOIN views v ON v.owner_id = o.employer_id AND v.candidate_id = o.candidate_id AND v.created_at <= o.created_at
GROUP BY o.id
