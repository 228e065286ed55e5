SELECT *, CASE WHEN avgEngagementScore > 100 THEN 'High' WHEN avgEngagementScore > 50 THEN 'Medium' WHEN avgEngagementScore > 10 THEN 'Low' ELSE 'Minimal' END AS engagementTier
FROM (
  SELECT userId, CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE) AS totalWatchTime, CAST(COUNT(*) AS BIGINT) AS videosStarted,
    CAST(COUNT(*) FILTER (WHERE isCompletedAtLeastOnce) AS BIGINT) AS videosCompleted,
    round((CAST(SUM(CAST(engagementScore AS DECIMAL(38, 6))) AS DOUBLE) / COUNT(engagementScore))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avgEngagementScore
  FROM (@user_video_engagement@) f GROUP BY userId
)
