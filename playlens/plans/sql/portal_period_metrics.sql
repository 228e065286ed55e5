-- Daily metric rows per category with the change against the previous day.
WITH v AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 86400000000) * 86400) AS period_start FROM (@portal_event_ingest@) x),
per AS (
  SELECT period_start, resource_category, COUNT(*) AS events, COUNT(DISTINCT visitor_id) AS unique_visitors,
    COUNT(*) FILTER (WHERE event_type = 'download') AS downloads, COUNT(*) FILTER (WHERE event_status = 'failure') AS failures
  FROM v GROUP BY ALL
), long AS (
  SELECT period_start, resource_category, 'events' AS metric_name, events AS metric_value FROM per
  UNION ALL SELECT period_start, resource_category, 'unique_visitors', unique_visitors FROM per
  UNION ALL SELECT period_start, resource_category, 'downloads', downloads FROM per
  UNION ALL SELECT period_start, resource_category, 'failures', failures FROM per
), first_period AS (SELECT MIN(period_start) AS p FROM per)
SELECT 'day' AS time_period, l.period_start, l.resource_category, l.metric_name,
  CAST(l.metric_value AS DECIMAL(20, 2)) AS metric_value,
  CASE WHEN l.period_start <> (SELECT p FROM first_period) THEN CAST(l.metric_value - COALESCE(prev.metric_value, 0) AS DECIMAL(20, 2)) END AS metric_change
FROM long l LEFT JOIN long prev
  ON prev.resource_category = l.resource_category AND prev.metric_name = l.metric_name AND prev.period_start = l.period_start - INTERVAL 1 DAY
