-- Profile fields lifted to the top level; the user's created_at wins.
SELECT u.id AS candidate_id, u.created_at, p.remote, p.preferred_contract_rate, p.min_total_comp,
       p.us_dod_clearance AS us_dod_clearance_display_name
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
