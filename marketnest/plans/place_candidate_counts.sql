-- Candidates per place, 0 when none.
WITH c AS (SELECT place_id, count(*) AS n FROM users WHERE type = 'Candidate' AND place_id IS NOT NULL GROUP BY place_id)
SELECT p.id AS place_id, coalesce(c.n, 0)::BIGINT AS candidates FROM places p LEFT JOIN c ON c.place_id = p.id
