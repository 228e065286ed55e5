-- Sessions by the highest playback speed their valid beacons report, in quarter steps.
WITH s AS (@session_metrics@),
r AS (
  SELECT userId, videoId, sessionId, MAX(playbackRate) FILTER (WHERE NOT isnan(playbackRate)) AS rate FROM playback_events
  WHERE "timestamp" IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
    AND currentTime IS NOT NULL AND NOT isnan(currentTime) AND currentTime >= 0 AND currentTime < 'infinity'::DOUBLE
    AND eventName IN ('video_play', 'video_pause', 'video_resume', 'video_ended')
  GROUP BY userId, videoId, sessionId
), j AS (
  SELECT s.*, CASE WHEN r.rate IS NULL THEN 'unreported' ELSE printf('%.2f', round(r.rate * 4) / 4) END AS speedBand
  FROM s LEFT JOIN r ON s.userId = r.userId AND s.videoId = r.videoId AND s.sessionId = r.sessionId
)
SELECT speedBand, CAST(COUNT(*) AS BIGINT) AS sessions,
  CAST(SUM(CAST(watchTime AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchTime) AS avgWatchTime,
  COUNT(*) FILTER (WHERE completed = 1) * 100.0 / COUNT(*) AS completionRate, AVG(pauseCount) AS avgPauses
FROM j GROUP BY speedBand
