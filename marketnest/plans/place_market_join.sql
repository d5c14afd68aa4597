-- Home place and market columns where the place anchors a market.
SELECT u.id AS candidate_id, a.id AS place_id, a.uuid AS place_uuid, a.address_type AS place_address_type, a.address AS place_address, a.city AS place_city, a.state AS place_state, a.state_code AS place_state_code, a.country AS place_country, a.country_code AS place_country_code, a.latitude AS place_latitude, a.longitude AS place_longitude, a.market_id AS place_market_id, a.created_at AS place_created_at, a.updated_at AS place_updated_at, a.candidates_count AS place_candidates_count,
       m.id AS market_id, m.name AS market_name, m.lat AS market_lat, m.lng AS market_lng, m.region_code AS market_region_code, m.time_zone AS market_time_zone, m.launch_status AS market_launch_status, m.default_duration AS market_default_duration, m.fallback_market_id AS market_fallback_market_id, m.place_id AS market_place_id, m.slug AS market_slug
FROM users u
LEFT JOIN (places a JOIN markets m ON m.place_id = a.id) ON a.id = u.place_id
WHERE u.type = 'Candidate'
