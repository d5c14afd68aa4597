-- Candidates not approved (NULL counts as not approved) are rejected.
SELECT id AS candidate_id, NOT coalesce(approved, false) AS rejected FROM users WHERE type = 'Candidate'
