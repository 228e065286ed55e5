-- Timeline around the event with the smallest id.
WITH v AS (@portal_event_ingest@), e AS (SELECT * FROM v ORDER BY event_id LIMIT 1)
SELECT v.event_id, v."timestamp", v.event_type, v.session_id, v.resource_id,
  CASE WHEN v.event_id = e.event_id THEN 'self'
       WHEN v.session_id = e.session_id AND v.resource_id = e.resource_id THEN 'both'
       WHEN v.session_id = e.session_id THEN 'session' ELSE 'resource' END AS relation
FROM v, e WHERE v.session_id = e.session_id OR v.resource_id = e.resource_id
ORDER BY v."timestamp", v.event_id
