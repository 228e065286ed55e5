SELECT userId, sessions, pauses, rewinds, completions, avgWatchPercentage, shortWatches,
  COALESCE(anyHigh AND sessions > 3 AND avgWatchPercentage > 75, false) AS isPowerUser,
  rewinds > 0 AND pauses > 2 AND completions > 0 AS isEngagedLearner,
  COALESCE(sessions = 1 AND avgWatchPercentage < 50 AND completions = 0, false) AS isCasualBrowser,
  COALESCE(avgWatchPercentage < 15 AND shortWatches >= 2, false) AS isAtRisk
FROM (
  SELECT userId, CAST(SUM(sessionCount) AS BIGINT) AS sessions, CAST(SUM(totalPauses) AS BIGINT) AS pauses,
    CAST(SUM(totalBackwardSkips) AS BIGINT) AS rewinds, CAST(SUM(completionCount) AS BIGINT) AS completions,
    CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage,
    CAST(COUNT(*) FILTER (WHERE dataQualityFlag = 'very_short_watch') AS BIGINT) AS shortWatches,
    bool_or(engagementTier = 'High') AS anyHigh
  FROM (@user_video_engagement@) f GROUP BY userId
)
