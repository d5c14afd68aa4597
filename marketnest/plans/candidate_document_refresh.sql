-- The search documents written by the nightly chain: the 41 fields plus the example-only fields.
WITH d AS (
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
)
SELECT d.candidate_id, d.slug, d.name, d.email, d.signup_email, d.approved, d.created_at, d.deleted_at, d.approved_at, d.rejected_at, d.profile, d.place, d.market, d.employments, d.educations, d.answers, d.responses, d.shortlistings_job_ids, d.offers, d.candidate_hidden_company_ids, d.hidden_by_employer_ids, d.memberships, d.buckets, d.place_selections, d.skills,
  d.profile.remote AS remote, d.profile.preferred_contract_rate AS preferred_contract_rate,
  d.profile.min_total_comp AS min_total_comp, d.profile.us_dod_clearance AS us_dod_clearance_display_name,
  coalesce(len(list_filter(d.offers, lambda o: CAST(o.created_at AS DATE) > DATE '2026-10-01')), 0)::BIGINT AS recent_offers_count,
  CASE WHEN coalesce(list_bool_or(list_transform(d.profile.desired_job_types, lambda x: ends_with(x, 'only'))), false)
         THEN array_to_string(list_filter(d.profile.desired_job_types, lambda x: x IS NOT NULL), ',')
       WHEN len(d.profile.desired_job_types) = 2 AND list_contains(d.profile.desired_job_types, 'full_time') AND list_contains(d.profile.desired_job_types, 'contract')
         THEN CASE d.profile.fulltime_contract_preference WHEN 'full_time' THEN 'full_time_preferred'
                   WHEN 'contract' THEN 'contract_preferred' ELSE 'both_equally' END
       ELSE 'both_equally' END AS job_type_preference,
  coalesce(list_transform(d.favorites, lambda f: f.company_id), []::BIGINT[]) AS favorited_by_company_ids,
  CASE WHEN regexp_matches(CASE WHEN len(string_split(replace(d.profile.primary_role_experience, '+', ''), '-')) = 2 THEN string_split(replace(d.profile.primary_role_experience, '+', ''), '-')[2] ELSE string_split(replace(d.profile.primary_role_experience, '+', ''), '-')[1] END, '^\s*[+-]?[0-9]+\s*$')
       THEN TRY_CAST(regexp_extract(CASE WHEN len(string_split(replace(d.profile.primary_role_experience, '+', ''), '-')) = 2 THEN string_split(replace(d.profile.primary_role_experience, '+', ''), '-')[2] ELSE string_split(replace(d.profile.primary_role_experience, '+', ''), '-')[1] END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS numeric_years_of_experience,
  CASE WHEN len(d.employments) > 0 THEN concat_ws(' at ', d.employments[-1].position, d.employments[-1].company) END AS work_summary,
  CASE WHEN len(d.educations) > 0 THEN concat_ws(',', d.educations[-1].university, d.educations[-1].degree) END AS education_summary,
  NOT coalesce(d.approved, false) AS rejected,
  coalesce(list_bool_or(list_transform(d.answers, lambda a: a.question_key = 'consulting' AND a.answer_key = 'y')), false) AS open_to_consulting,
  CASE WHEN d.place IS NOT NULL THEN {'lat': d.place.latitude, 'lng': d.place.longitude} END AS coords,
  CASE WHEN d.place IS NOT NULL THEN [d.place.longitude, d.place.latitude] END AS coords_array,
  coalesce(array_to_string(list_filter(d.skills, lambda x: x IS NOT NULL), ','), '') AS skills_list,
  coalesce(list_slice(list_filter(d.skills, lambda x: x IS NOT NULL), 1, 5), []::VARCHAR[]) AS top_skills,
  CASE WHEN len(d.employments) > 0 THEN d.employments[-1] END AS last_employment,
  coalesce(list_transform(d.favorites, lambda f: f.employer_id), []::BIGINT[]) AS favorited_by_employer_ids,
  CASE WHEN d.profile.work_authorizations IS NOT NULL THEN {
    'us_qualified': coalesce(map_extract_value(d.profile.work_authorizations, 'US') IN ('citizen', 'green_card'), false),
    'us_need_sponsorship': coalesce(map_extract_value(d.profile.work_authorizations, 'US') IN ('visa_required'), false)} END AS work_auths,
  CASE WHEN d.profile IS NOT NULL AND d.profile.resume_file_name IS NOT NULL THEN {
    'original': 'https://files.example/resumes/' || d.profile.id::VARCHAR || '/' || d.profile.resume_file_name,
    'file_name': d.profile.resume_file_name, 'content_type': d.profile.resume_content_type,
    'size': d.profile.resume_file_size} END AS resume,
  {
  'gte': CASE WHEN d.profile.number_of_reports IS NULL THEN 0
              WHEN regexp_matches(d.profile.number_of_reports, '^\s*[0-9]+\s*-\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(d.profile.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT)
              WHEN regexp_matches(d.profile.number_of_reports, '^\s*[0-9]+\s*\+\s*$') THEN TRY_CAST(regexp_extract(d.profile.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT)
              WHEN regexp_matches(d.profile.number_of_reports, '^\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(d.profile.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT) END::BIGINT,
  'lte': CASE WHEN d.profile.number_of_reports IS NULL THEN 0
              WHEN regexp_matches(d.profile.number_of_reports, '^\s*[0-9]+\s*-\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(d.profile.number_of_reports, '([0-9]+)\s*$', 1) AS BIGINT)
              WHEN regexp_matches(d.profile.number_of_reports, '^\s*[0-9]+\s*$') THEN TRY_CAST(regexp_extract(d.profile.number_of_reports, '^\s*([0-9]+)', 1) AS BIGINT) END::BIGINT
} AS number_of_reports_range
FROM d
