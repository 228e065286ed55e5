-- The last seven days of arrivals are the batch; touched pairs carry the run's stamp, the rest the earlier one.
WITH hi AS (SELECT MAX(receivedAt) + INTERVAL 1 MICROSECOND AS t FROM playback_events),
touched AS (
  SELECT DISTINCT userId, videoId FROM playback_events
  WHERE receivedAt >= (SELECT t FROM hi) - INTERVAL 7 DAY
    AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND videoId IS NOT NULL
    AND currentTime IS NOT NULL AND NOT isnan(currentTime) AND currentTime >= 0 AND currentTime < 'infinity'::DOUBLE
    AND eventName IN ('video_play', 'video_pause', 'video_resume', 'video_ended')
)
SELECT f.userId, f.videoId, totalWatchTime, totalUniqueSecondsWatched, watchPercentage, sessionCount, completionCount,
  firstWatchDate, lastWatchDate, engagementScore, engagementTier, dataQualityFlag,
  CASE WHEN t.userId IS NOT NULL THEN TIMESTAMPTZ '2026-05-06 00:00:00+00' ELSE TIMESTAMPTZ '2026-05-05 00:00:00+00' END AS processedAt
FROM (@user_video_engagement@) f LEFT JOIN touched t ON f.userId = t.userId AND f.videoId = t.videoId
