SELECT event_id, event_type, "timestamp", session_id, resource_id, resource_type, resource_category, device_type, event_status, visitor_id, received_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM portal_events
  WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL AND session_id IS NOT NULL AND resource_id IS NOT NULL
    AND event_type IN ('click', 'download', 'view') AND resource_type IN ('document', 'link', 'video', 'image')
    AND device_type IN ('desktop', 'mobile', 'tablet') AND event_status IN ('success', 'failure', 'partial')
    AND epoch_us(received_at) - epoch_us("timestamp") <= 600000000
) WHERE rn = 1
