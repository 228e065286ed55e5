SELECT to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS intervalStart, CAST(COUNT(*) AS BIGINT) AS events,
  COUNT(*) / 300.0 AS eventsPerSecond, CAST(COUNT(*) FILTER (WHERE event_status = 'failure') AS BIGINT) AS failures,
  COUNT(*) FILTER (WHERE event_status = 'failure') * 100.0 / COUNT(*) AS failureShare,
  COUNT(*) FILTER (WHERE event_status = 'failure') * 100.0 / COUNT(*) > 10 AS alert
FROM (@portal_event_ingest@) v GROUP BY 1
