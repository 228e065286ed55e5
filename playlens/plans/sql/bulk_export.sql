SELECT event_id, event_type, "timestamp", session_id, resource_id, resource_name, resource_type, resource_category,
  search_query, event_status, file_size, visitor_id
FROM (@portal_event_ingest@) v
