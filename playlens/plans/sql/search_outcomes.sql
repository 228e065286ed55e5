-- Every event is paired with all searches that it may come from; the latest one gets it.
WITH s AS (
  SELECT DISTINCT search_id, session_id, "timestamp" AS t,
    nullif(trim(regexp_replace(lower(search_query), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS term
  FROM portal_searches
), v AS (
  SELECT event_id, session_id, resource_id, "timestamp" AS t,
    trim(regexp_replace(lower(search_query), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS term
  FROM (@portal_event_ingest@) p
), pairs AS (
  SELECT s.search_id, v.event_id, v.resource_id, v.t AS opened, epoch_us(v.t) - epoch_us(s.t) AS took
  FROM v JOIN s ON s.session_id = v.session_id AND s.term = v.term AND s.t <= v.t AND s.t >= v.t - INTERVAL 30 MINUTE
  QUALIFY ROW_NUMBER() OVER (PARTITION BY v.event_id ORDER BY s.t DESC, s.search_id DESC) = 1
), best AS (
  SELECT * FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY search_id ORDER BY opened, event_id) = 1
)
SELECT s.search_id, s.term,
  CASE WHEN b.search_id IS NOT NULL THEN 'opened'
    WHEN EXISTS (SELECT 1 FROM s n WHERE n.session_id = s.session_id AND (n.t > s.t OR n.t = s.t AND n.search_id > s.search_id) AND n.t <= s.t + INTERVAL 30 MINUTE)
      THEN 'retried' ELSE 'abandoned' END AS outcome,
  b.resource_id AS resourceId, b.took / 1e6 AS secondsToOpen
FROM s LEFT JOIN best b ON b.search_id = s.search_id
