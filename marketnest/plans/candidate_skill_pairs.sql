-- (name, primary_role_id) per selection, sorted; one pair of NULLs without selections.
WITH named AS (
  SELECT s.id, s.candidate_id, s.created_at, k.name, k.primary_role_id
  FROM candidate_skill_selections s LEFT JOIN skills k ON k.id = s.skill_id
  WHERE s.candidate_id IS NOT NULL
), pairs AS (
  SELECT candidate_id, list({'name': name, 'primary_role_id': primary_role_id} ORDER BY name ASC NULLS FIRST, primary_role_id ASC NULLS FIRST) AS skills
  FROM named GROUP BY candidate_id
)
SELECT u.id AS candidate_id, coalesce(o.skills, [{'name': NULL::VARCHAR, 'primary_role_id': NULL::BIGINT}]) AS skills
FROM users u LEFT JOIN pairs o ON o.candidate_id = u.id
WHERE u.type = 'Candidate'
