WITH d AS (
  SELECT *, string_split(resource_id, '/')[-1] AS seg FROM (@portal_event_ingest@) v WHERE event_type = 'download'
)
SELECT CASE WHEN contains(seg, '.') THEN lower(string_split(seg, '.')[-1]) ELSE '' END AS fileType, resource_category,
  CAST(COUNT(*) AS BIGINT) AS downloads, CAST(COUNT(*) FILTER (WHERE event_status = 'success') AS BIGINT) AS successful,
  COUNT(*) FILTER (WHERE event_status = 'success') * 100.0 / COUNT(*) AS successRate,
  CAST(COALESCE(SUM(file_size) FILTER (WHERE file_size >= 0), 0) AS BIGINT) AS totalBytes,
  AVG(download_duration) AS avgDurationMs
FROM d GROUP BY 1, 2
