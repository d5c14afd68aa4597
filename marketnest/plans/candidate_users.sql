-- Users of type exactly Candidate.
SELECT * FROM users WHERE type = 'Candidate'
