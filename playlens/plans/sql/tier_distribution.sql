SELECT engagementTier, CAST(COUNT(*) AS BIGINT) AS userVideoCount,
  COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS percentage,
  CAST(SUM(CAST(watchPercentage AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(watchPercentage) AS avgWatchPercentage,
  CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(totalWatchTime) AS avgWatchTime
FROM (@user_video_engagement@) f GROUP BY engagementTier
ORDER BY CASE engagementTier WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2 ELSE 3 END
