-- Offers per candidate dated strictly after 2026-10-01.
WITH c AS (SELECT candidate_id, count(*) AS n FROM offers WHERE CAST(created_at AS DATE) > DATE '2026-10-01' GROUP BY candidate_id)
SELECT u.id AS candidate_id, coalesce(c.n, 0)::BIGINT AS recent_offers_count
FROM users u LEFT JOIN c ON c.candidate_id = u.id
WHERE u.type = 'Candidate'
