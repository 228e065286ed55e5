SELECT session_id, CAST(visitSeq AS INTEGER) AS visitSeq, MIN("timestamp") AS visitStart, MAX("timestamp") AS visitEnd,
  CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT resource_id) AS BIGINT) AS resources
FROM (
  SELECT *, SUM(newVisit) OVER (PARTITION BY session_id ORDER BY "timestamp", event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitSeq
  FROM (
    SELECT *, CASE WHEN LAG("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp", event_id) IS NULL
                     OR epoch_us("timestamp") - epoch_us(LAG("timestamp") OVER (PARTITION BY session_id ORDER BY "timestamp", event_id)) > 1800000000
                   THEN 1 ELSE 0 END AS newVisit
    FROM (@portal_event_ingest@) v
  )
) GROUP BY session_id, visitSeq
