SELECT videoId, MAX(videoTitle) AS videoTitle, MAX(videoDuration) AS videoDuration, CAST(COUNT(DISTINCT userId) AS BIGINT) AS uniqueViewers,
  CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE) AS totalWatchTime,
  CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage,
  CAST(SUM(CAST(completionPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(completionPercentage) AS avgCompletionPercentage,
  CAST(SUM(completionCount) AS BIGINT) AS totalCompletions, CAST(COUNT(*) AS BIGINT) AS totalUserVideoRecords,
  AVG(sessionCount) AS avgSessionsPerUser,
  round((SUM(completionCount) / COUNT(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS completionRate
FROM (@user_video_engagement@) f GROUP BY videoId
