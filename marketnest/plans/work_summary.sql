-- '<position> at <company>' of each candidate's latest employment.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY user_id ORDER BY started DESC NULLS LAST, id DESC) AS rn
  FROM employments e WHERE user_id IS NOT NULL
)
SELECT u.id AS candidate_id, CASE WHEN r.id IS NOT NULL THEN concat_ws(' at ', r.position, r.company) END AS work_summary
FROM users u LEFT JOIN ranked r ON r.user_id = u.id AND r.rn = 1
WHERE u.type = 'Candidate'
