-- candidate_id followed by every profile column.
SELECT u.id AS candidate_id, p.* FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
