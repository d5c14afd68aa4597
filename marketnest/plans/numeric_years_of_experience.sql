-- Whole years from the experience range text.
SELECT candidate_id,
  CASE WHEN regexp_matches(pick, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(pick, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END
    AS numeric_years_of_experience
FROM (
  SELECT candidate_id, CASE WHEN len(parts) = 2 THEN parts[2] ELSE parts[1] END AS pick
  FROM (SELECT u.id AS candidate_id, string_split(replace(p.primary_role_experience, '+', ''), '-') AS parts
  FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
  WHERE u.type = 'Candidate'
  ) s
) t
