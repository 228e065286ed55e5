-- Rows of the viewer with the most rows (ties by smallest id).
WITH f AS (@user_video_engagement@),
u AS (SELECT userId FROM f WHERE userId IS NOT NULL GROUP BY userId ORDER BY COUNT(*) DESC, userId LIMIT 1)
SELECT userId, videoId, videoTitle, totalWatchTime, totalUniqueSecondsWatched, videoDuration, maxPositionReached, watchPercentage,
  completionPercentage, uniqueWatchPercentage, sessionCount, avgPausesPerSession, totalForwardSkips, totalBackwardSkips, engagementScore, engagementTier
FROM f WHERE userId IN (SELECT userId FROM u)
