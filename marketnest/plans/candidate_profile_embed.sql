-- Each candidate's profile row as one struct; NULL without a matching profile.
SELECT u.id AS candidate_id, CASE WHEN p.id IS NOT NULL THEN p END AS profile
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
