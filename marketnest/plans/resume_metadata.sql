-- Resume file details with a download address.
SELECT u.id AS candidate_id,
  CASE WHEN p.id IS NOT NULL AND p.resume_file_name IS NOT NULL THEN {
    'original': 'https://files.example/resumes/' || p.id::VARCHAR || '/' || p.resume_file_name,
    'file_name': p.resume_file_name, 'content_type': p.resume_content_type, 'size': p.resume_file_size} END AS resume
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
