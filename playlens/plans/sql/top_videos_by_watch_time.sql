SELECT CAST(ROW_NUMBER() OVER (ORDER BY totalWatchHours DESC, videoId) AS INTEGER) AS rank, * FROM (
  SELECT videoId, MAX(videoTitle) AS videoTitle,
    CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE) / 3600 AS totalWatchHours,
    CAST(COUNT(DISTINCT userId) AS BIGINT) AS uniqueViewers,
    CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage,
    CAST(SUM(completionCount) AS BIGINT) AS totalCompletions
  FROM (@user_video_engagement@) f GROUP BY videoId
) ORDER BY totalWatchHours DESC, videoId LIMIT 10
