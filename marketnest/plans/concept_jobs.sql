-- New or recently viewed jobs with company, role, place, employers and skills; link tables absent from the export give NULL.
WITH viewed AS (
  SELECT DISTINCT job_id FROM (
    SELECT CASE WHEN regexp_matches(jt, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(jt, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS job_id
    FROM (
      SELECT CASE WHEN json_valid(a.data) AND json_type(a.data) = 'OBJECT' THEN (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') END AS jt
      FROM activities a
      WHERE a.created_at >= TIMESTAMP '2026-12-12 00:00:00'
        AND a.type IN ('CandidatesListViewed', 'CandidateViewed')
    ) t
  ) v WHERE job_id IS NOT NULL
), active AS (
  SELECT j.* FROM jobs j LEFT JOIN viewed v ON v.job_id = j.id
  WHERE j.created_at >= TIMESTAMP '2026-12-12 00:00:00'
     OR (v.job_id IS NOT NULL AND j.primary_role_id IN (1, 2, 3, 4, 11, 12, 13, 20)
         AND j.company_id IS NOT NULL AND j.company_id NOT IN (257, 258, 7480, 11342))
)
SELECT CASE WHEN c.id IS NOT NULL THEN c END AS company,
       NULL::STRUCT(id BIGINT, name VARCHAR, primary_role_id BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP, slug VARCHAR) AS bucket,
       CASE WHEN p.id IS NOT NULL THEN p END AS place,
       NULL::STRUCT(id BIGINT, type VARCHAR, slug VARCHAR, name VARCHAR, email VARCHAR, signup_email VARCHAR, approved BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP, deleted_at TIMESTAMP, approved_at TIMESTAMP, rejected_at TIMESTAMP, profile_id BIGINT, place_id BIGINT, company_id BIGINT, locale_id BIGINT, place STRUCT(id BIGINT, uuid VARCHAR, address_type VARCHAR, address VARCHAR, city VARCHAR, state VARCHAR, state_code VARCHAR, country VARCHAR, country_code VARCHAR, latitude DOUBLE, longitude DOUBLE, market_id BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP, candidates_count BIGINT), locale STRUCT(id BIGINT, code VARCHAR, name VARCHAR))[] AS employer,
       a.*,
       NULL::STRUCT(id BIGINT, normalized_name VARCHAR, name VARCHAR)[] AS required_skills,
       NULL::STRUCT(id BIGINT, normalized_name VARCHAR, name VARCHAR)[] AS optional_skills
FROM active a LEFT JOIN companies c ON c.id = a.company_id LEFT JOIN places p ON p.id = a.place_id
