-- Stages at 2026-05-07 06:00 UTC.
WITH v AS (@portal_event_ingest@),
t AS (SELECT TIMESTAMPTZ '2026-05-07 06:00:00+00' AS t0),
c AS (SELECT resource_id, MIN(created_at) AS created FROM portal_resources WHERE resource_id IS NOT NULL GROUP BY resource_id),
e AS (
  SELECT resource_id, MIN("timestamp") AS firstEvent,
    CAST(COUNT(*) FILTER (WHERE "timestamp" >= t0 - INTERVAL 28 DAY AND "timestamp" < t0) AS BIGINT) AS recentEvents,
    CAST(COUNT(*) FILTER (WHERE "timestamp" >= t0 - INTERVAL 56 DAY AND "timestamp" < t0 - INTERVAL 28 DAY) AS BIGINT) AS previousEvents
  FROM v, t GROUP BY resource_id
), j AS (
  SELECT COALESCE(c.resource_id, e.resource_id) AS resource_id,
    CASE WHEN c.created IS NULL THEN e.firstEvent WHEN e.firstEvent IS NULL THEN c.created ELSE LEAST(c.created, e.firstEvent) END AS firstSeen,
    COALESCE(recentEvents, 0) AS recentEvents, COALESCE(previousEvents, 0) AS previousEvents
  FROM c FULL OUTER JOIN e ON c.resource_id = e.resource_id
)
SELECT resource_id, firstSeen, recentEvents, previousEvents,
  CASE WHEN firstSeen >= t0 - INTERVAL 28 DAY THEN 'new' WHEN recentEvents < 0.8 * previousEvents THEN 'declining' ELSE 'stable' END AS stage
FROM j, t
