-- A candidate's history strictly before each of its auction memberships was created.
WITH views AS (
  SELECT DISTINCT id, created_at,
         CASE WHEN regexp_matches(target_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS candidate_id
  FROM activities WHERE type = 'CandidateViewed'
)
SELECT m.id AS membership_id, m.candidate_id,
  (SELECT count(*) FROM auction_memberships x WHERE x.candidate_id = m.candidate_id AND x.created_at < m.created_at) AS earlier_memberships,
  (SELECT count(*) FROM auction_memberships x
   WHERE x.candidate_id = m.candidate_id AND x.id <> m.id AND x.status = 'approved' AND x.responded_at < m.created_at) AS earlier_approvals,
  (SELECT count(*) FROM offers x WHERE x.candidate_id = m.candidate_id AND x.created_at < m.created_at) AS offers,
  (SELECT count(*) FROM offers x WHERE x.candidate_id = m.candidate_id AND x.created_at < m.created_at
   AND x.created_at >= m.created_at - INTERVAL 90 DAY) AS offers_90_days,
  (SELECT count(*) FROM views x WHERE x.candidate_id = m.candidate_id AND x.created_at < m.created_at
   AND x.created_at >= m.created_at - INTERVAL 30 DAY) AS views_30_days,
  (SELECT count(*) FROM employments x WHERE x.user_id = m.candidate_id AND x.created_at < m.created_at) AS employments,
  (SELECT count(DISTINCT x.skill_id) FROM candidate_skill_selections x WHERE x.candidate_id = m.candidate_id AND x.created_at < m.created_at) AS skills,
  CASE WHEN m.status IN ('approved', 'rejected') THEN m.status END AS decision
FROM auction_memberships m
