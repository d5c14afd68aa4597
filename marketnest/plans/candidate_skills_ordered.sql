-- Skill names in selection order; [NULL] without selections.
WITH named AS (
  SELECT s.id, s.candidate_id, s.created_at, k.name, k.primary_role_id
  FROM candidate_skill_selections s LEFT JOIN skills k ON k.id = s.skill_id
  WHERE s.candidate_id IS NOT NULL
), ordered AS (
  SELECT candidate_id, list(name ORDER BY created_at ASC NULLS LAST, name ASC NULLS LAST, id) AS skills
  FROM named GROUP BY candidate_id
)
SELECT u.id AS candidate_id, coalesce(o.skills, [NULL]::VARCHAR[]) AS skills
FROM users u LEFT JOIN ordered o ON o.candidate_id = u.id
WHERE u.type = 'Candidate'
