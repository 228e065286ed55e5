SELECT 'Excessive watch time' AS issue, CAST(COUNT(*) FILTER (WHERE totalWatchTime > 1.2 * videoDuration) AS BIGINT) AS count FROM (@user_video_engagement@) f
UNION ALL
SELECT 'Negative watch time', CAST(COUNT(*) FILTER (WHERE totalWatchTime < 0) AS BIGINT) FROM (@user_video_engagement@) f
