-- Columns of each candidate's latest employment (latest start, NULL starts first, then id).
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY user_id ORDER BY started DESC NULLS LAST, id DESC) AS rn
  FROM employments e WHERE user_id IS NOT NULL
)
SELECT u.id AS candidate_id, r.id AS last_id, r.user_id AS last_user_id, r.company AS last_company, r.position AS last_position, r.started AS last_started, r.ended AS last_ended, r.created_at AS last_created_at, r.updated_at AS last_updated_at, r.normalized_company AS last_normalized_company, r.current AS last_current, r.summary AS last_summary, r.import_source AS last_import_source
FROM users u LEFT JOIN ranked r ON r.user_id = u.id AND r.rn = 1
WHERE u.type = 'Candidate'
