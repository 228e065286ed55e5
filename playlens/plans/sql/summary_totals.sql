SELECT CAST(COUNT(DISTINCT userId) AS BIGINT) AS totalUsers, CAST(COUNT(DISTINCT videoId) AS BIGINT) AS totalVideos,
  CAST(COUNT(*) AS BIGINT) AS totalRows, CAST(COUNT(*) FILTER (WHERE isCompletedAtLeastOnce) AS BIGINT) AS completedRows,
  CASE WHEN COUNT(*) > 0 THEN round((COUNT(*) FILTER (WHERE isCompletedAtLeastOnce) / COUNT(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS completionRate,
  COALESCE(CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE), 0.0) / 3600 AS totalWatchHours
FROM (@user_video_engagement@) f
