SELECT event_id, "timestamp", event_type, resource_id, resource_name, resource_category, event_status
FROM (@portal_event_ingest@) v ORDER BY "timestamp" DESC, event_id DESC LIMIT 50
