-- Mean of consecutive gaps, listed one by one.
SELECT session_id, CAST(COUNT(*) AS BIGINT) AS eventCount, AVG(gap) AS avgGapSeconds FROM (
  SELECT session_id, (epoch_us("timestamp") - epoch_us(LAG("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp", event_id))) / 1000000.0 AS gap
  FROM (@portal_event_ingest@) v
) GROUP BY session_id HAVING COUNT(*) >= 2
