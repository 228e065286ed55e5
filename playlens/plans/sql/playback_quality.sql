WITH t AS (
  SELECT DISTINCT timestamp, userId, sessionId, videoId, eventName, currentTime FROM playback_events
  WHERE eventName IN ('video_buffering', 'video_error')
    AND timestamp IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
),
keys AS (
  SELECT userId, videoId, sessionId FROM (@session_metrics@) s UNION SELECT userId, videoId, sessionId FROM t
),
views AS (
  SELECT k.sessionId, coalesce(s.watchTime, 0) AS watched, coalesce(s.completed, 0) = 1 AS completed,
    (SELECT count(*) FROM t WHERE t.userId = k.userId AND t.videoId = k.videoId AND t.sessionId = k.sessionId AND eventName = 'video_buffering') AS stalls,
    (SELECT count(*) FROM t WHERE t.userId = k.userId AND t.videoId = k.videoId AND t.sessionId = k.sessionId AND eventName = 'video_error') AS errors
  FROM keys k LEFT JOIN (@session_metrics@) s ON s.userId = k.userId AND s.videoId = k.videoId AND s.sessionId = k.sessionId
),
placed AS (
  SELECT v.*, c.playerVersion, c.browser, c.deviceOs
  FROM views v LEFT JOIN (SELECT DISTINCT sessionId, playerVersion, browser, deviceOs FROM viewer_sessions) c USING (sessionId)
),
stacked AS (
  SELECT 'playerVersion' AS dimension, coalesce(playerVersion, 'unknown') AS value, * FROM placed
  UNION ALL SELECT 'browser', coalesce(browser, 'unknown'), * FROM placed
  UNION ALL SELECT 'deviceOs', coalesce(deviceOs, 'unknown'), * FROM placed
)
SELECT dimension, value, count(*) AS views, count(*) FILTER (stalls > 0) AS stalledViews, count(*) FILTER (errors > 0) AS failedViews,
  sum(stalls) * 3600.0::DOUBLE / nullif(sum(watched), 0) AS stallsPerHour,
  100.0::DOUBLE * count(*) FILTER (stalls > 0 AND completed) / nullif(count(*) FILTER (stalls > 0), 0) AS completionRateStalled,
  100.0::DOUBLE * count(*) FILTER (stalls + errors = 0 AND completed) / nullif(count(*) FILTER (stalls + errors = 0), 0) AS completionRateSmooth
FROM stacked GROUP BY dimension, value
