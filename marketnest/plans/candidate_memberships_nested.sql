-- Auction memberships (by id) as an array of whole rows; NULL without any.
WITH m AS (
  SELECT candidate_id, list(m ORDER BY id) AS memberships FROM auction_memberships m
  WHERE candidate_id IS NOT NULL GROUP BY candidate_id
)
SELECT u.id AS candidate_id, m.memberships FROM users u LEFT JOIN m ON m.candidate_id = u.id
WHERE u.type = 'Candidate'
