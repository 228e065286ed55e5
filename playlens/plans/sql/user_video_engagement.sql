-- The engagement fact: one row per user and video with percentages, score, tier and quality flag.
WITH m AS (@user_video_metrics@), c AS (@video_catalog_current@),
j AS (
  SELECT m.*, c.duration AS videoDuration, c.title AS videoTitle
  FROM m LEFT JOIN c ON m.videoId = c.videoId
), p AS (
  SELECT *,
    CASE WHEN videoDuration <> 0 THEN round((totalWatchTime / videoDuration * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS watchPercentage,
    CASE WHEN videoDuration <> 0 THEN round((maxPositionReached / videoDuration * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS completionPercentage,
    CASE WHEN videoDuration <> 0 THEN round((totalUniqueSecondsWatched / videoDuration * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS uniqueWatchPercentage,
    round((totalWatchTime / 60.0 + 50.0 * completionCount + 5.0 * sessionCount - 2.0 * (totalForwardSkips + totalBackwardSkips))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS engagementScore
  FROM j
)
SELECT userId, videoId, videoTitle, videoDuration, totalWatchTime, totalUniqueSecondsWatched, maxPositionReached,
  watchPercentage, completionPercentage, uniqueWatchPercentage, sessionCount, completionCount,
  isCompletedAtLeastOnce, isReplay, avgWatchTimePerSession, avgSessionDuration, avgPausesPerSession,
  totalPauses, totalForwardSkips, totalBackwardSkips, firstWatchDate, lastWatchDate, engagementScore,
  CASE WHEN engagementScore > 100 THEN 'High' WHEN engagementScore > 50 THEN 'Medium' WHEN engagementScore > 10 THEN 'Low' ELSE 'Minimal' END AS engagementTier,
  CASE WHEN COALESCE(totalWatchTime > 1.2 * videoDuration, false) THEN 'excessive_watch_time'
       WHEN totalWatchTime < 5 THEN 'very_short_watch'
       WHEN COALESCE(isCompletedAtLeastOnce AND watchPercentage < 75, false) THEN 'completed_without_sufficient_watch'
       ELSE 'ok' END AS dataQualityFlag,
  TIMESTAMPTZ '2026-05-06 00:00:00+00' AS processedAt
FROM p
