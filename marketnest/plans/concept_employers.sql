-- One document per employer whose company exists; child tables absent from the export are NULL.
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
