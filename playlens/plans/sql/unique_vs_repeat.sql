SELECT resource_id, interactions, uniqueVisitors, interactions - uniqueVisitors AS repeatInteractions, repeatVisitors FROM (
  SELECT resource_id, CAST(SUM(n) AS BIGINT) AS interactions, CAST(COUNT(visitor_id) AS BIGINT) AS uniqueVisitors,
    CAST(COUNT(*) FILTER (WHERE visitor_id IS NOT NULL AND n >= 2) AS BIGINT) AS repeatVisitors
  FROM (SELECT resource_id, visitor_id, COUNT(*) AS n FROM (@portal_event_ingest@) v GROUP BY ALL) GROUP BY resource_id
)
