SELECT event_id, event_type, "timestamp", sha256('playlens-default-salt' || session_id) AS session_id,
  sha256('playlens-default-salt' || visitor_id) AS visitor_id, resource_id, resource_type, resource_category, device_type,
  user_department, user_role, referrer_url, event_status, file_size, download_duration, language
FROM (@portal_event_ingest@) v
