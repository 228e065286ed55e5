-- Weekly calendar (Monday start, UTC) from the first to the last event's week, zero-filled.
WITH v AS (
  SELECT resource_id, d - CAST(isodow(d) - 1 AS INTEGER) AS wk
  FROM (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS DATE) AS d FROM (@portal_event_ingest@) x)
), cal AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(wk) AS TIMESTAMP), CAST(MAX(wk) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS wk FROM v
), grid AS (
  SELECT r.resource_id, cal.wk FROM (SELECT DISTINCT resource_id FROM v) r, cal
), counted AS (
  SELECT grid.resource_id, grid.wk, CAST(COUNT(v.resource_id) AS BIGINT) AS events
  FROM grid LEFT JOIN v ON grid.resource_id = v.resource_id AND grid.wk = v.wk GROUP BY ALL
)
SELECT resource_id, to_timestamp(epoch(wk)) AS periodStart, events,
  LAG(events) OVER (PARTITION BY resource_id ORDER BY wk) AS prevEvents,
  events - LAG(events) OVER (PARTITION BY resource_id ORDER BY wk) AS change,
  CASE WHEN LAG(events) OVER (PARTITION BY resource_id ORDER BY wk) > 0
       THEN (events - LAG(events) OVER (PARTITION BY resource_id ORDER BY wk)) / LAG(events) OVER (PARTITION BY resource_id ORDER BY wk) * 100 END AS growthPct
FROM counted
