-- Raw beacons accounted for: accepted events, exact repeats, and rejected rows per reason.
WITH t AS (
  SELECT *, CASE
    WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    WHEN userId IS NULL THEN 'missing_userId'
    WHEN sessionId IS NULL THEN 'missing_sessionId'
    WHEN videoId IS NULL THEN 'missing_videoId'
    WHEN currentTime IS NULL THEN 'missing_currentTime'
    WHEN isnan(currentTime) OR currentTime < 0 OR currentTime = 'infinity'::DOUBLE THEN 'invalid_currentTime'
    WHEN eventName IS NULL OR eventName NOT IN ('video_play', 'video_pause', 'video_resume', 'video_ended') THEN 'unknown_eventName'
  END AS reason
  FROM playback_events
), distinct_ok AS (
  SELECT DISTINCT "timestamp", userId, sessionId, videoId, eventName, currentTime FROM t WHERE reason IS NULL
), o AS (
  SELECT reason AS outcome, COUNT(*) AS n FROM t WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'accepted', COUNT(*) FROM distinct_ok
  UNION ALL SELECT 'exact_repeat', (SELECT COUNT(*) FROM t WHERE reason IS NULL) - (SELECT COUNT(*) FROM distinct_ok)
)
SELECT outcome, CAST(n AS BIGINT) AS rows, n * 100.0 / SUM(n) OVER () AS share FROM o
