-- Home-place coordinates as {lat, lng} and [lng, lat], for anchored places only.
SELECT u.id AS candidate_id,
       CASE WHEN a.id IS NOT NULL THEN {'lat': a.latitude, 'lng': a.longitude} END AS coords,
       CASE WHEN a.id IS NOT NULL THEN [a.longitude, a.latitude] END AS coords_array
FROM users u
LEFT JOIN (SELECT p.* FROM places p JOIN markets m ON m.place_id = p.id) a ON a.id = u.place_id
WHERE u.type = 'Candidate'
