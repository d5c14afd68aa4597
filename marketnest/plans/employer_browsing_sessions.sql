-- Runs of an employer's browsing events less than 30 minutes apart.
WITH events AS (
  SELECT DISTINCT id, type, owner_id, created_at,
         CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS target
  FROM activities
  WHERE type IN ('CandidatesListViewed', 'CandidateViewed', 'BidOnCandidate') AND owner_id IS NOT NULL AND created_at IS NOT NULL
), gaps AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY owner_id ORDER BY created_at, id) >= INTERVAL 30 MINUTES, true) AS begins
  FROM events
), visits AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY owner_id ORDER BY created_at, id) AS visit FROM gaps
)
SELECT owner_id AS employer_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) FILTER (type = 'CandidatesListViewed') AS list_views, count(*) FILTER (type = 'CandidateViewed') AS candidate_views,
       count(*) FILTER (type = 'BidOnCandidate') AS bids, count(DISTINCT target) FILTER (type = 'CandidateViewed') AS candidates_viewed
FROM visits GROUP BY owner_id, visit
