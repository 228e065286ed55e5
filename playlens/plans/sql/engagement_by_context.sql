WITH ctx AS (SELECT sessionId, ANY_VALUE(deviceType) AS deviceType, ANY_VALUE(autoplayEnabled) AS autoplayEnabled FROM viewer_sessions GROUP BY sessionId),
s AS (
  SELECT s.*, CASE WHEN lower(trim(c.deviceType)) IN ('desktop', 'mobile', 'tablet') THEN lower(trim(c.deviceType)) ELSE 'unknown' END AS device,
    CASE WHEN c.autoplayEnabled IS NULL THEN 'unknown' WHEN c.autoplayEnabled THEN 'true' ELSE 'false' END AS autoplay
  FROM (@session_metrics@) s LEFT JOIN ctx c ON s.sessionId = c.sessionId
), d AS (
  SELECT 'device' AS dimension, device AS value, watchTime, completed, pauseCount FROM s
  UNION ALL SELECT 'autoplay', autoplay, watchTime, completed, pauseCount FROM s
)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS sessions,
  CAST(SUM(CAST(watchTime AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchTime) AS avgWatchTime,
  COUNT(*) FILTER (WHERE completed = 1) * 100.0 / COUNT(*) AS completionRate, AVG(pauseCount) AS avgPauses
FROM d GROUP BY dimension, value
