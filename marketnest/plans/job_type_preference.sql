-- One label for desired job types and the full-time/contract preference.
SELECT u.id AS candidate_id,
  CASE WHEN coalesce(list_bool_or(list_transform(p.desired_job_types, lambda x: ends_with(x, 'only'))), false)
         THEN array_to_string(list_filter(p.desired_job_types, lambda x: x IS NOT NULL), ',')
       WHEN len(p.desired_job_types) = 2 AND list_contains(p.desired_job_types, 'full_time')
            AND list_contains(p.desired_job_types, 'contract')
         THEN CASE p.fulltime_contract_preference WHEN 'full_time' THEN 'full_time_preferred'
                   WHEN 'contract' THEN 'contract_preferred' ELSE 'both_equally' END
       ELSE 'both_equally' END AS job_type_preference
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
