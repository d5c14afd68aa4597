-- Distinct raw activities whose data is a JSON object.
SELECT DISTINCT * FROM activities WHERE json_valid(data) AND json_type(data) = 'OBJECT'
