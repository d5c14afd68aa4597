-- Activities whose data is a JSON object with a top-level job_id key; repeats stay.
SELECT a.* FROM activities a
WHERE json_valid(a.data) AND json_type(a.data) = 'OBJECT'
  AND (SELECT count(*) FROM json_each(a.data) e WHERE e.key = 'job_id') > 0
