-- The full candidate document; child tables absent from the export give NULL or [NULL].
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
