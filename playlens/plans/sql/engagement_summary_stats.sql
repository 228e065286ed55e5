WITH f AS (@user_video_engagement@)
SELECT 'totals' AS section, 'users' AS label, CAST(COUNT(DISTINCT userId) AS DOUBLE) AS value FROM f
UNION ALL SELECT 'totals', 'videos', CAST(COUNT(DISTINCT videoId) AS DOUBLE) FROM f
UNION ALL SELECT 'totals', 'rows', CAST(COUNT(*) AS DOUBLE) FROM f
UNION ALL SELECT 'totals', 'completion_rate', CASE WHEN COUNT(*) > 0 THEN round((COUNT(*) FILTER (WHERE isCompletedAtLeastOnce) / COUNT(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END FROM f
UNION ALL SELECT 'tier', engagementTier, CAST(COUNT(*) AS DOUBLE) FROM f GROUP BY engagementTier
UNION ALL SELECT 'flag', dataQualityFlag, CAST(COUNT(*) AS DOUBLE) FROM f GROUP BY dataQualityFlag
UNION ALL SELECT 'watch_percentage', 'count', CAST(COUNT(watchPercentage) AS DOUBLE) FROM f
UNION ALL SELECT 'watch_percentage', 'mean', AVG(watchPercentage) FROM f
UNION ALL SELECT 'watch_percentage', 'stddev', STDDEV_SAMP(watchPercentage) FROM f
UNION ALL SELECT 'watch_percentage', 'min', MIN(watchPercentage) FROM f
UNION ALL SELECT 'watch_percentage', 'max', MAX(watchPercentage) FROM f
UNION ALL SELECT * FROM (
  SELECT 'top_video', videoId, CAST(SUM(CAST(totalWatchTime AS DECIMAL(38, 6))) AS DOUBLE) AS v FROM f GROUP BY videoId ORDER BY v DESC, videoId LIMIT 10
)
