-- Rows checked and rows in breach for each privacy rule, at the default instant.
WITH v AS (@portal_event_ingest@), s AS (SELECT DISTINCT ON (search_id) * FROM portal_searches), r AS (
  SELECT "timestamp", session_id, visitor_id, search_query FROM v
  UNION ALL SELECT "timestamp", session_id, visitor_id, search_query FROM s
), found AS (
  SELECT 'session_not_hashed' AS rule, COUNT(*) AS rowsChecked, COUNT(*) FILTER (WHERE NOT regexp_full_match(session_id, '[0-9a-f]{64}')) AS violations FROM r
  UNION ALL SELECT 'visitor_not_hashed', COUNT(*), COUNT(*) FILTER (WHERE NOT regexp_full_match(visitor_id, '[0-9a-f]{64}')) FROM r
  UNION ALL SELECT 'email_in_search', COUNT(*), COUNT(*) FILTER (WHERE regexp_matches(search_query, '[^\s\x{A0}\x{3000}]@[^\s\x{A0}\x{3000}]*\.')) FROM r
  UNION ALL SELECT 'past_retention', COUNT(*), COUNT(*) FILTER (WHERE epoch_us("timestamp") < epoch_us(TIMESTAMPTZ '2026-05-07 06:00:00+00') - 730 * 86400000000) FROM r
  UNION ALL SELECT 'small_department', COUNT(*), COUNT(*) FILTER (WHERE user_department IN (
    SELECT user_department FROM v GROUP BY 1 HAVING COUNT(DISTINCT visitor_id) < 5)) FROM v
  UNION ALL SELECT 'small_role', COUNT(*), COUNT(*) FILTER (WHERE user_role IN (
    SELECT user_role FROM v GROUP BY 1 HAVING COUNT(DISTINCT visitor_id) < 5)) FROM v
)
SELECT rule, rowsChecked, violations, violations = 0 AS passed FROM found
