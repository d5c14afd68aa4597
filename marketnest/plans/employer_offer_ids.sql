-- Per employer, the ids of all its offers ascending; NULL when none.
WITH o AS (SELECT employer_id, list(id ORDER BY id) AS offer_ids FROM offers WHERE employer_id IS NOT NULL GROUP BY employer_id)
SELECT u.id AS employer_id, o.offer_ids FROM users u LEFT JOIN o ON o.employer_id = u.id WHERE u.type = 'Employer'
