-- Cards for the UTC day of the latest event.
WITH v AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS DATE) AS d FROM (@portal_event_ingest@) x),
day AS (SELECT MAX(d) AS d FROM v),
today AS (SELECT * FROM v WHERE d = (SELECT d FROM day))
SELECT (SELECT d FROM day) AS day, CAST(COUNT(*) AS BIGINT) AS totalEvents, CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS activeUsers,
  (SELECT resource_id FROM today GROUP BY resource_id ORDER BY COUNT(*) DESC, resource_id LIMIT 1) AS topResource,
  (SELECT resource_category FROM today GROUP BY resource_category ORDER BY COUNT(*) DESC, resource_category LIMIT 1) AS topCategory
FROM today
