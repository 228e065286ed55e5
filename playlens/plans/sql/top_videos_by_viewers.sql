SELECT CAST(ROW_NUMBER() OVER (ORDER BY uniqueViewers DESC, videoId) AS INTEGER) AS rank, * FROM (
  SELECT videoId, CAST(COUNT(DISTINCT userId) AS BIGINT) AS uniqueViewers,
    CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage
  FROM (@user_video_engagement@) f GROUP BY videoId
) ORDER BY uniqueViewers DESC, videoId LIMIT 10
