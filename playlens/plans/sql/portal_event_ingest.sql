-- Validated portal events: required fields and enums, repeats collapsed to the earliest arrival, conflicting ids rejected.
WITH valid AS (
  SELECT * FROM portal_events
  WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL AND session_id IS NOT NULL AND resource_id IS NOT NULL
    AND event_type IN ('click', 'download', 'view') AND resource_type IN ('document', 'link', 'video', 'image')
    AND device_type IN ('desktop', 'mobile', 'tablet') AND event_status IN ('success', 'failure', 'partial')
), dedup AS (
  SELECT event_id, event_type, "timestamp", session_id, resource_id, resource_name, resource_type, resource_category,
    device_type, device_os, browser, user_department, user_role, referrer_url, search_query, event_status, error_message,
    file_size, download_duration, visitor_id, language, MIN(received_at) AS received_at
  FROM valid
  GROUP BY event_id, event_type, "timestamp", session_id, resource_id, resource_name, resource_type, resource_category,
    device_type, device_os, browser, user_department, user_role, referrer_url, search_query, event_status, error_message,
    file_size, download_duration, visitor_id, language
)
SELECT * EXCLUDE (n) FROM (SELECT *, COUNT(*) OVER (PARTITION BY event_id) AS n FROM dedup) WHERE n = 1
