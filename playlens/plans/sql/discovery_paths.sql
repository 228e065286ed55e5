SELECT CAST(ROW_NUMBER() OVER (ORDER BY uses DESC, referrer_url, resource_id) AS INTEGER) AS rank, referrer_url, resource_id, uses FROM (
  SELECT referrer_url, resource_id, CAST(COUNT(*) AS BIGINT) AS uses FROM (@portal_event_ingest@) v WHERE referrer_url IS NOT NULL GROUP BY ALL
) ORDER BY uses DESC, referrer_url, resource_id LIMIT 20
