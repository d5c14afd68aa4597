-- Rows of each published concept.
SELECT 'activities' AS concept, count(*) AS rows FROM (
SELECT DISTINCT id, type, owner_id, target_type, target_id, data, created_at, updated_at, job_id
FROM (
  SELECT a.*,
         (SELECT last(CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END ORDER BY e.id) FROM json_each(a.data) e WHERE e.key = 'job_id') AS job_id,
         (SELECT count(*) FROM json_each(a.data) e WHERE e.key = 'job_id') AS job_keys
  FROM activities a
  WHERE a.created_at >= TIMESTAMP '2026-12-02 00:00:00'
    AND a.type IN ('CandidatesListViewed', 'CandidateViewed', 'BidOnCandidate', 'IntroducedToEmployer')
    AND json_valid(a.data) AND json_type(a.data) = 'OBJECT'
) t
WHERE job_keys > 0
) t_activities
UNION ALL
SELECT 'offers' AS concept, count(*) AS rows FROM (
SELECT o.id AS offer_id, o.*, c.name AS company_name, c.slug AS company_slug, c.industry AS company_industry, c.size_range AS company_size_range, c.website AS company_website, c.created_at AS company_created_at, c.updated_at AS company_updated_at,
       m.id AS membership_id, m.candidate_id AS membership_candidate_id, m.status AS membership_status, m.created_at AS membership_created_at, m.updated_at AS membership_updated_at, m.responded_at AS membership_responded_at, m.preferred AS membership_preferred, m.start_at AS membership_start_at, m.close_at AS membership_close_at, m.uncurated AS membership_uncurated, m.ml_model_id AS membership_ml_model_id, m.ml_confidence_score AS membership_ml_confidence_score, m.approval_type AS membership_approval_type, m.vertical_id AS membership_vertical_id, m.region_id AS membership_region_id, m.offers_count AS membership_offers_count, m.auto_reactivation AS membership_auto_reactivation
FROM offers o
JOIN companies c ON c.id = o.company_id
JOIN auction_memberships m ON m.id = o.auction_membership_id
) t_offers
UNION ALL
SELECT 'employers' AS concept, count(*) AS rows FROM (
WITH o AS (SELECT employer_id, list(id ORDER BY id) AS offer_ids FROM offers WHERE employer_id IS NOT NULL GROUP BY employer_id)
SELECT u.id AS employer_id, c AS company,
       NULL::STRUCT(id BIGINT, title VARCHAR, created_at TIMESTAMP, updated_at TIMESTAMP) AS profiles,
       NULL::BIGINT[] AS hidden_candidates,
       NULL::STRUCT(sender_id BIGINT, candidate_id BIGINT, message VARCHAR, status VARCHAR, type VARCHAR,
                    response_message VARCHAR, response_status VARCHAR)[] AS responses,
       [CASE WHEN p.id IS NOT NULL THEN p END] AS places,
       o.offer_ids
FROM users u JOIN companies c ON c.id = u.company_id
LEFT JOIN places p ON p.id = u.place_id
LEFT JOIN o ON o.employer_id = u.id
WHERE u.type = 'Employer'
) t_employers
UNION ALL
SELECT 'jobs' AS concept, count(*) AS rows FROM (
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
) t_jobs
UNION ALL
SELECT 'candidates' AS concept, count(*) AS rows FROM (
WITH e AS (
  SELECT user_id AS candidate_id, list(e ORDER BY started ASC NULLS FIRST, id) AS employments
  FROM employments e WHERE user_id IS NOT NULL GROUP BY user_id
), o AS (
  SELECT candidate_id, list(o ORDER BY id) AS offers FROM offers o WHERE candidate_id IS NOT NULL GROUP BY candidate_id
), m AS (
  SELECT candidate_id, list(m ORDER BY id) AS memberships FROM auction_memberships m
  WHERE candidate_id IS NOT NULL GROUP BY candidate_id
), s AS (
  SELECT s.candidate_id, list(k.name ORDER BY s.created_at ASC NULLS LAST, k.name ASC NULLS LAST, s.id) AS skills
  FROM candidate_skill_selections s LEFT JOIN skills k ON k.id = s.skill_id
  WHERE s.candidate_id IS NOT NULL GROUP BY s.candidate_id
), anchored AS (
  SELECT a AS place, mk AS market, a.id AS place_key FROM places a JOIN markets mk ON mk.place_id = a.id
)
SELECT u.id AS candidate_id, u.slug, u.name, u.email, u.signup_email, u.approved, u.created_at, u.deleted_at,
       u.approved_at, u.rejected_at,
       CASE WHEN p.id IS NOT NULL THEN p END AS profile,
       an.place, an.market,
       e.employments,
       NULL::STRUCT(id BIGINT, university VARCHAR, degree VARCHAR, graduation_year BIGINT, candidate_id BIGINT,
                    created_at TIMESTAMP, updated_at TIMESTAMP, study_field VARCHAR, import_source VARCHAR)[] AS educations,
       NULL::STRUCT(id BIGINT, candidate_id BIGINT, question_key VARCHAR, answer_key VARCHAR, created_at TIMESTAMP,
                    updated_at TIMESTAMP)[] AS answers,
       NULL::STRUCT(candidate_id BIGINT, message VARCHAR, status VARCHAR, type VARCHAR, response_message VARCHAR,
                    response_status VARCHAR)[] AS responses,
       NULL::STRUCT(candidate_id BIGINT, employer_id BIGINT, company_id BIGINT)[] AS favorites,
       NULL::BIGINT[] AS shortlistings_job_ids,
       o.offers,
       NULL::BIGINT[] AS candidate_hidden_company_ids,
       NULL::BIGINT[] AS hidden_by_employer_ids,
       m.memberships,
       [NULL::STRUCT(bucket_id BIGINT, id BIGINT, name VARCHAR, primary_role_id BIGINT, created_at TIMESTAMP,
                     updated_at TIMESTAMP, slug VARCHAR)] AS buckets,
       [NULL::STRUCT(id BIGINT, candidate_id BIGINT, place_id BIGINT, market_id BIGINT, created_at TIMESTAMP,
                     updated_at TIMESTAMP)] AS place_selections,
       coalesce(s.skills, [NULL::VARCHAR]) AS skills
FROM users u
LEFT JOIN candidate_profiles p ON p.id = u.profile_id
LEFT JOIN anchored an ON an.place_key = u.place_id
LEFT JOIN e ON e.candidate_id = u.id
LEFT JOIN o ON o.candidate_id = u.id
LEFT JOIN m ON m.candidate_id = u.id
LEFT JOIN s ON s.candidate_id = u.id
WHERE u.type = 'Candidate'
) t_candidates
