-- Bounds of the number-of-reports range text.
SELECT u.id AS candidate_id, {
  'gte': CASE WHEN p.number_of_reports IS NULL THEN 0
              WHEN regexp_matches(p.number_of_reports, '^\s*[0-9]+\s*-\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(p.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT)
              WHEN regexp_matches(p.number_of_reports, '^\s*[0-9]+\s*\+\s*$') THEN TRY_CAST(regexp_extract(p.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT)
              WHEN regexp_matches(p.number_of_reports, '^\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(p.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT) END::BIGINT,
  'lte': CASE WHEN p.number_of_reports IS NULL THEN 0
              WHEN regexp_matches(p.number_of_reports, '^\s*[0-9]+\s*-\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(p.number_of_reports, '([0-9]+)\s*$', 1) AS BIGINT)
              WHEN regexp_matches(p.number_of_reports, '^\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(p.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT) END::BIGINT
} AS number_of_reports_range
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
WHERE u.type = 'Candidate'
