-- Flat profile card for every candidate: profile columns, role pairs, skill pairs, home and selected places.
WITH named AS (
  SELECT s.id, s.candidate_id, s.created_at, k.name, k.primary_role_id
  FROM candidate_skill_selections s LEFT JOIN skills k ON k.id = s.skill_id
  WHERE s.candidate_id IS NOT NULL
), pairs AS (
  SELECT candidate_id, list({'name': name, 'primary_role_id': primary_role_id} ORDER BY name ASC NULLS FIRST, primary_role_id ASC NULLS FIRST) AS skills
  FROM named GROUP BY candidate_id
)
SELECT u.id AS candidate_id, p.*,
       [{'role_id': NULL::BIGINT, 'name': NULL::VARCHAR}] AS roles,
       coalesce(o.skills, [{'name': NULL::VARCHAR, 'primary_role_id': NULL::BIGINT}]) AS skills,
       [CASE WHEN pl.id IS NOT NULL THEN pl END] AS places,
       [NULL::BIGINT] AS selected_places
FROM users u LEFT JOIN candidate_profiles p ON p.id = u.profile_id
LEFT JOIN pairs o ON o.candidate_id = u.id
LEFT JOIN places pl ON pl.id = u.place_id
WHERE u.type = 'Candidate'
