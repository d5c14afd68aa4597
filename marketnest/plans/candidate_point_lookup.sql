-- The candidate user row with id 1, if any.
SELECT * FROM users WHERE type = 'Candidate' AND id = 1
