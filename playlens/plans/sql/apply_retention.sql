SELECT event_id, "timestamp",
  CASE WHEN "timestamp" >= TIMESTAMPTZ '2026-05-07 06:00:00+00' - INTERVAL 365 DAY THEN 'live'
       WHEN "timestamp" >= TIMESTAMPTZ '2026-05-07 06:00:00+00' - INTERVAL 730 DAY THEN 'archived' ELSE 'expired' END AS tier
FROM (@portal_event_ingest@) v
