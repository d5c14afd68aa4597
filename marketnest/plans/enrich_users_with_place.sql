-- Every user with home_X for every column of its home place.
SELECT u.*, p.id AS home_id, p.uuid AS home_uuid, p.address_type AS home_address_type, p.address AS home_address, p.city AS home_city, p.state AS home_state, p.state_code AS home_state_code, p.country AS home_country, p.country_code AS home_country_code, p.latitude AS home_latitude, p.longitude AS home_longitude, p.market_id AS home_market_id, p.created_at AS home_created_at, p.updated_at AS home_updated_at, p.candidates_count AS home_candidates_count
FROM users u LEFT JOIN places p ON p.id = u.place_id
