WITH v AS (@portal_event_ingest@),
g AS (
  SELECT 'resource' AS level, resource_id AS groupValue, event_type FROM v
  UNION ALL SELECT 'category', resource_category, event_type FROM v
  UNION ALL SELECT 'language', language, event_type FROM v
  UNION ALL SELECT 'all', NULL, event_type FROM v
)
SELECT level, groupValue,
  CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
  CAST(COUNT(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
  CAST(COUNT(*) FILTER (WHERE event_type = 'download') AS BIGINT) AS downloads,
  CAST(COUNT(*) AS BIGINT) AS events,
  CASE WHEN COUNT(*) FILTER (WHERE event_type = 'click') > 0
       THEN COUNT(*) FILTER (WHERE event_type = 'download') / COUNT(*) FILTER (WHERE event_type = 'click') END AS downloadToClickRatio
FROM g GROUP BY level, groupValue
