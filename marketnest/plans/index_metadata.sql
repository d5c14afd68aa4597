-- Search-index metadata: run time 2027-01-01 06:00 UTC, timestamps at offset -05:00.
SELECT u.id, 1798783200::BIGINT AS indexed_at,
  strftime(u.created_at - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS created_at,
  strftime(u.approved_at - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS approved_at,
  strftime(u.rejected_at - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS rejected_at,
  strftime(u.deleted_at - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS deleted_at,
  strftime(p.submitted_at - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '-05:00' AS submitted_at
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
