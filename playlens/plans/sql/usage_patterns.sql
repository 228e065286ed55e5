WITH v AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS DATE) AS d FROM (@portal_event_ingest@) x),
cells AS (
  SELECT 'hour' AS dimension, CAST(CAST(floor(epoch_us("timestamp") / 3600000000) % 24 AS INTEGER) AS VARCHAR) AS value FROM v
  UNION ALL SELECT 'weekday', CAST(isodow(d) AS VARCHAR) FROM v
  UNION ALL SELECT 'month', strftime(d, '%Y-%m') FROM v
)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS events,
  CAST(RANK() OVER (PARTITION BY dimension ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
FROM cells GROUP BY dimension, value
