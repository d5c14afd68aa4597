-- Employments (by start date, NULLs first, then id) and offers (by id) as arrays of whole rows.
WITH e AS (
  SELECT user_id AS candidate_id, list(e ORDER BY started ASC NULLS FIRST, id) AS employments
  FROM employments e WHERE user_id IS NOT NULL GROUP BY user_id
), o AS (
  SELECT candidate_id, list(o ORDER BY id) AS offers FROM offers o WHERE candidate_id IS NOT NULL GROUP BY candidate_id
)
SELECT u.id AS candidate_id, e.employments, o.offers
FROM users u LEFT JOIN e ON e.candidate_id = u.id LEFT JOIN o ON o.candidate_id = u.id
WHERE u.type = 'Candidate'
