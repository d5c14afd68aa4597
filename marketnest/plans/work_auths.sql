-- US work authorization flags from the profile's authorizations.
SELECT u.id AS candidate_id,
  CASE WHEN p.work_authorizations IS NOT NULL THEN {
    'us_qualified': coalesce(map_extract_value(p.work_authorizations, 'US') IN ('citizen', 'green_card'), false),
    'us_need_sponsorship': coalesce(map_extract_value(p.work_authorizations, 'US') IN ('visa_required'), false)} END AS work_auths
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
