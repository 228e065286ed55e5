SELECT videoId, MAX(videoTitle) AS videoTitle, CAST(COUNT(DISTINCT userId) AS BIGINT) AS uniqueViewers,
  CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPct,
  CAST(SUM(CAST(completionPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(completionPercentage) AS avgCompletionPct,
  CAST(SUM(completionCount) AS BIGINT) AS totalCompletions,
  CAST(SUM(CAST(engagementScore AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(engagementScore) AS avgEngagement
FROM (@user_video_engagement@) f WHERE dataQualityFlag = 'ok' GROUP BY videoId
ORDER BY avgEngagement DESC, videoId
