SELECT userId, CAST(COUNT(*) AS BIGINT) AS videosWatched,
  CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage
FROM (@user_video_engagement@) f WHERE engagementTier = 'High' GROUP BY userId
