-- Rejected portal rows per reason: first failed field or enum rule, or a conflicting event id; repeats count.
WITH r AS (
  SELECT *, CASE
    WHEN event_id IS NULL THEN 'missing_event_id' WHEN event_type IS NULL THEN 'missing_event_type'
    WHEN "timestamp" IS NULL THEN 'missing_timestamp' WHEN session_id IS NULL THEN 'missing_session_id'
    WHEN resource_id IS NULL THEN 'missing_resource_id' WHEN resource_type IS NULL THEN 'missing_resource_type'
    WHEN device_type IS NULL THEN 'missing_device_type' WHEN event_status IS NULL THEN 'missing_event_status'
    WHEN event_type NOT IN ('click', 'download', 'view') THEN 'invalid_event_type'
    WHEN resource_type NOT IN ('document', 'link', 'video', 'image') THEN 'invalid_resource_type'
    WHEN device_type NOT IN ('desktop', 'mobile', 'tablet') THEN 'invalid_device_type'
    WHEN event_status NOT IN ('success', 'failure', 'partial') THEN 'invalid_event_status'
  END AS reason
  FROM portal_events
), ambiguous AS (
  SELECT event_id FROM (
    SELECT DISTINCT event_id, event_type, "timestamp", session_id, resource_id, resource_name, resource_type, resource_category,
      device_type, device_os, browser, user_department, user_role, referrer_url, search_query, event_status, error_message,
      file_size, download_duration, visitor_id, language
    FROM r WHERE reason IS NULL
  ) GROUP BY event_id HAVING COUNT(*) > 1
), rejected AS (
  SELECT reason, event_id FROM r WHERE reason IS NOT NULL
  UNION ALL SELECT 'conflicting_event_id', event_id FROM r WHERE reason IS NULL AND event_id IN (SELECT event_id FROM ambiguous)
)
SELECT reason, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS eventIds FROM rejected GROUP BY reason
