-- Root market and number of steps of every market's fallback chain (NULL on a cycle).
WITH RECURSIVE nxt AS (
  SELECT m.id AS market_id, CASE WHEN f.id IS NOT NULL THEN m.fallback_market_id END AS next FROM markets m
  LEFT JOIN markets f ON f.id = m.fallback_market_id
), walk(start, cur, hops, seen) AS (
  SELECT market_id, market_id, 0, [market_id] FROM nxt
  UNION ALL
  SELECT w.start, n.next, w.hops + 1, list_append(w.seen, n.next)
  FROM walk w JOIN nxt n ON n.market_id = w.cur
  WHERE n.next IS NOT NULL AND NOT list_contains(w.seen, n.next)
), ends AS (
  SELECT w.start, w.cur, w.hops, n.next FROM walk w JOIN nxt n ON n.market_id = w.cur
  QUALIFY row_number() OVER (PARTITION BY w.start ORDER BY w.hops DESC) = 1
)
SELECT start AS market_id,
       CASE WHEN next IS NULL THEN cur END::BIGINT AS root_market_id,
       CASE WHEN next IS NULL THEN hops END::BIGINT AS hops
FROM ends
