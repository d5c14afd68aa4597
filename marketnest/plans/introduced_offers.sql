-- Distinct (offer, introduction event) pairs, both since 2026-12-12, with the offer's job_id.
SELECT DISTINCT o.id AS offer_id, ev.id AS activity_id, o.job_id
  FROM offers o
  JOIN (
    SELECT a.id,
           CASE WHEN regexp_matches(a.target_id, '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_extract(a.target_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS target
    FROM activities a
    WHERE a.type = 'IntroducedToEmployer' AND a.created_at >= TIMESTAMP '2026-12-12 00:00:00'
      AND json_valid(a.data) AND json_type(a.data) = 'OBJECT'
      AND (SELECT count(*) FROM json_each(a.data) e WHERE e.key = 'job_id') > 0
  ) ev ON ev.target = o.id
  WHERE o.created_at >= TIMESTAMP '2026-12-12 00:00:00'
